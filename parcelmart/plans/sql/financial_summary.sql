-- uses: mart_financial_analytics
SELECT analysis_dimension, dimension_name, year, month,
       total_revenue, total_cost, gross_profit, gross_margin_pct, revenue_per_delivery
FROM mart_financial_analytics
WHERE year = 2025
