-- uses: mart_financial_analytics
SELECT now.analysis_dimension, now.dimension_key, now.year, now.month, now.total_revenue,
       round((100 * (now.total_revenue - before.total_revenue)::DECIMAL(30, 2)
              / nullif(greatest(before.total_revenue, 0), 0))::DECIMAL(38, 10), 2)::DOUBLE AS revenue_growth_pct,
       round((100 * (now.total_deliveries - before.total_deliveries)::DECIMAL(30, 2)
              / nullif(greatest(before.total_deliveries, 0), 0))::DECIMAL(38, 10), 2)::DOUBLE AS volume_growth_pct,
       round((100 * (now.total_cost - before.total_cost)::DECIMAL(30, 2)
              / nullif(greatest(before.total_cost, 0), 0))::DECIMAL(38, 10), 2)::DOUBLE AS cost_growth_pct,
       round((100 * now.total_revenue::DECIMAL(30, 2)
              / nullif(greatest(sum(now.total_revenue) OVER market, 0), 0))::DECIMAL(38, 10), 2)::DOUBLE AS market_share_pct
FROM mart_financial_analytics now
LEFT JOIN mart_financial_analytics before
       ON before.analysis_dimension = now.analysis_dimension AND before.dimension_key = now.dimension_key
      AND make_date(before.year, before.month, 1) + INTERVAL 1 MONTH = make_date(now.year, now.month, 1)
WINDOW market AS (PARTITION BY now.analysis_dimension, now.year, now.month)
