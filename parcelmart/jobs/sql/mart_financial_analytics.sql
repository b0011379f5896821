-- DuckDB divides in doubles, so amounts are divided as cents, where a tie is exact.
-- uses: labeled_facts
SELECT analysis_dimension, label AS dimension_key, label AS dimension_name, year, month,
       ceil(month / 3)::INTEGER AS quarter, 'MONTHLY' AS period_type,
       count(*) AS total_deliveries,
       count(*) FILTER (delivery_status = 'Delivered') AS completed_deliveries,
       sum(total_delivery_cost)::DECIMAL(18, 2) AS total_revenue,
       sum(base_cost)::DECIMAL(18, 2) AS base_revenue,
       (total_revenue - base_revenue)::DECIMAL(18, 2) AS additional_charges,
       (round(100::HUGEINT * total_revenue / total_deliveries)::BIGINT * 0.01)::DECIMAL(15, 2) AS revenue_per_delivery,
       (sum(fuel_cost) + sum(toll_cost) + sum(insurance_cost))::DECIMAL(18, 2) AS total_cost,
       sum(fuel_cost)::DECIMAL(18, 2) AS fuel_cost,
       sum(toll_cost)::DECIMAL(18, 2) AS toll_cost,
       sum(insurance_cost)::DECIMAL(18, 2) AS insurance_cost,
       (round(100::HUGEINT * total_cost / total_deliveries)::BIGINT * 0.01)::DECIMAL(15, 2) AS cost_per_delivery,
       (total_revenue - total_cost)::DECIMAL(18, 2) AS gross_profit,
       round((100 * gross_profit::DECIMAL(30, 2) / nullif(greatest(total_revenue, 0), 0))::DECIMAL(38, 10), 2)::DOUBLE
           AS gross_margin_pct,
       gross_profit AS operating_profit, gross_margin_pct AS operating_margin_pct,
       gross_profit AS ebitda, gross_margin_pct AS ebitda_margin_pct,
       count(DISTINCT (customer_id, customer_version)) AS customer_count,
       (round(100::HUGEINT * total_revenue / customer_count)::BIGINT * 0.01)::DECIMAL(18, 2) AS avg_customer_value
FROM labeled_facts
WHERE is_current AND label IS NOT NULL
GROUP BY analysis_dimension, label, year, month
