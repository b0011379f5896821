SELECT unnest(['dim_customer', 'dim_driver', 'dim_vehicle', 'dim_route', 'dim_package', 'dim_warehouse',
               'dim_date', 'fact_delivery']) AS table_name
