-- uses: stage_deliveries
SELECT strftime(full_date, '%Y%m%d')::INTEGER AS date_key, full_date,
       day(full_date)::INTEGER AS day, dayname(full_date) AS day_name,
       (dayofweek(full_date) + 1)::INTEGER AS day_of_week, dayofyear(full_date)::INTEGER AS day_of_year,
       weekofyear(full_date)::INTEGER AS week_of_year,
       month(full_date)::INTEGER AS month, monthname(full_date) AS month_name,
       quarter(full_date)::INTEGER AS quarter, year(full_date)::INTEGER AS year,
       isodow(full_date) > 5 AS is_weekend, false AS is_holiday, year AS fiscal_year, quarter AS fiscal_quarter,
       effective_date, DATE '9999-12-31' AS expiry_date, true AS is_current
FROM (SELECT delivery_time::DATE AS full_date, min(extract_date) AS effective_date FROM stage_deliveries GROUP BY ALL)
WHERE full_date IS NOT NULL
