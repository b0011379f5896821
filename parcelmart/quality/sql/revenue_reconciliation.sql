-- uses: labeled_facts
-- uses: mart_customer_analytics, mart_delivery_performance, mart_resource_performance, mart_financial_analytics
WITH shown (scope, deliveries, revenue) AS (
    SELECT 'DAILY', sum(total_deliveries), sum(total_revenue) FROM mart_delivery_performance
    UNION ALL SELECT 'CUSTOMER', sum(total_deliveries), sum(total_spent) FROM mart_customer_analytics
    UNION ALL SELECT resource_type, sum(total_deliveries), sum(total_revenue) FROM mart_resource_performance GROUP BY ALL
    UNION ALL SELECT analysis_dimension, sum(total_deliveries), sum(total_revenue) FROM mart_financial_analytics GROUP BY ALL
), unlabeled (scope, deliveries, revenue) AS (
    SELECT analysis_dimension, count(*), sum(total_delivery_cost) FROM labeled_facts WHERE is_current AND label IS NULL GROUP BY ALL
), scopes AS (
    SELECT unnest(['DAILY', 'CUSTOMER', 'DRIVER', 'VEHICLE', 'PROVINCE', 'CUSTOMER_TYPE', 'REGION']) AS scope,
           count(*) AS fact_deliveries, coalesce(sum(total_delivery_cost), 0)::DECIMAL(18, 2) AS fact_revenue
    FROM load_fact_delivery
)
-- What is neither shown nor unlabeled must be what lies on expired versions.
SELECT scope, fact_deliveries,
       coalesce(shown.deliveries, 0)::BIGINT AS mart_deliveries,
       fact_deliveries - mart_deliveries - coalesce(unlabeled.deliveries, 0) AS expired_deliveries,
       coalesce(unlabeled.deliveries, 0) AS unlabeled_deliveries,
       fact_revenue,
       coalesce(shown.revenue, 0)::DECIMAL(18, 2) AS mart_revenue,
       (fact_revenue - mart_revenue - coalesce(unlabeled.revenue, 0))::DECIMAL(18, 2) AS expired_revenue,
       coalesce(unlabeled.revenue, 0)::DECIMAL(18, 2) AS unlabeled_revenue
FROM scopes LEFT JOIN shown USING (scope) LEFT JOIN unlabeled USING (scope)
