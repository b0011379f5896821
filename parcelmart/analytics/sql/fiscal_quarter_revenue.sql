-- The fiscal year begins in July.
-- uses: load_fact_delivery
SELECT fiscal_year, fiscal_quarter, day_kind, count(DISTINCT date_key) AS days, count(*) AS deliveries,
       coalesce(sum(total_delivery_cost), 0)::DECIMAL(18, 2) AS revenue,
       (round(100::HUGEINT * revenue / days)::BIGINT * 0.01)::DECIMAL(18, 2) AS revenue_per_day
FROM (
    SELECT *, if(month < 7, year, year + 1) AS fiscal_year, [3, 4, 1, 2][quarter(delivery_time)] AS fiscal_quarter,
           CASE WHEN delivery_time::DATE IN (SELECT holiday_date FROM holidays) THEN 'HOLIDAY'
                WHEN isodow(delivery_time) > 5 THEN 'WEEKEND' ELSE 'WORKDAY' END AS day_kind
    FROM load_fact_delivery
)
GROUP BY fiscal_year, fiscal_quarter, day_kind
