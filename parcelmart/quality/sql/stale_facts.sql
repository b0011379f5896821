-- uses: load_fact_delivery, latest_deliveries
SELECT delivery_id, load_date, source.extract_date AS last_listed_on,
       array_to_string(list_filter(
           ['customer_id', 'driver_id', 'vehicle_id', 'route_id', 'package_id', 'warehouse_id',
            'pickup_time', 'departure_time', 'arrival_time', 'delivery_time', 'distance_km', 'fuel_used_liters',
            'base_cost', 'fuel_cost', 'toll_cost', 'insurance_cost', 'total_delivery_cost', 'payment_method',
            'payment_status', 'delivery_status', 'on_time_flag', 'damaged_flag', 'returned_flag'],
           lambda name: (to_json(fact) ->> name) IS DISTINCT FROM (to_json(source) ->> name)), ',') AS changed_columns,
       fact.delivery_status AS stored_status, source.delivery_status AS latest_status,
       (coalesce(source.total_delivery_cost, 0) - coalesce(fact.total_delivery_cost, 0))::DECIMAL(18, 2)
           AS revenue_difference
FROM load_fact_delivery fact JOIN latest_deliveries source USING (delivery_id)
WHERE source.extract_date > load_date AND changed_columns <> ''
