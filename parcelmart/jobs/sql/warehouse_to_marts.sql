-- uses: mart_customer_analytics, mart_delivery_performance, mart_resource_performance, mart_financial_analytics
SELECT mart, row_count, coalesce(deliveries, 0)::BIGINT AS deliveries, coalesce(completed, 0)::BIGINT AS completed,
       coalesce(revenue, 0)::DECIMAL(18, 2) AS revenue
FROM (
    SELECT 'mart_customer_analytics', count(*), sum(total_deliveries), sum(completed_deliveries), sum(total_spent)
    FROM mart_customer_analytics
    UNION ALL
    SELECT 'mart_delivery_performance', count(*), sum(total_deliveries), sum(completed_deliveries), sum(total_revenue)
    FROM mart_delivery_performance
    UNION ALL
    SELECT 'mart_resource_performance', count(*), sum(total_deliveries), sum(completed_deliveries), sum(total_revenue)
    FROM mart_resource_performance
    UNION ALL
    SELECT 'mart_financial_analytics', count(*), sum(total_deliveries), sum(completed_deliveries), sum(total_revenue)
    FROM mart_financial_analytics
) totals (mart, row_count, deliveries, completed, revenue)
