"""Registry of jobs and reports that need only an extract directory, keyed by name. Each takes (spark, source_dir)."""

from parcelmart.analytics import (
    backlog,
    customers,
    deliveries,
    finance,
    fleet,
    network,
    summaries,
    utilization,
)
from parcelmart.jobs import (
    corrections,
    erasure,
    facts,
    incremental,
    ingest,
    marts,
    nightly,
    publish,
    restate,
    rollback,
    stage,
    warehouse,
)
from parcelmart.jobs import dimensions as dimension_loads
from parcelmart.learning import forecast, inactivity, segments, trips
from parcelmart.plans import dashboard, dimensions, staging
from parcelmart.quality import (
    constraints,
    documents,
    freshness,
    histories,
    keys,
    profile,
    reconciliation,
    rules,
)
from parcelmart.streaming import history, landing, matching, performance, pickups

_BACKFILLS = (
    ingest.ingest_json_sources,
    ingest.ingest_database_sources,
    stage.raw_to_staging,
    warehouse.staging_to_warehouse,
    marts.warehouse_to_marts,
    nightly.nightly_load,
    publish.publish_to_database,
    incremental.incremental_mart_refresh,
    corrections.upsert_deliveries,
    corrections.dim_customer_with_deletes,
    restate.restate_fact_table,
    rollback.rollback_warehouse_load,
    erasure.erase_customer_data,
)

_TABLES = (
    ingest.ingest_vehicle_responses,
    ingest.ingest_package_documents,
    staging.stage_customers,
    staging.stage_drivers,
    staging.stage_vehicles,
    staging.stage_packages,
    staging.stage_routes,
    staging.stage_warehouses,
    staging.stage_deliveries,
    dimension_loads.load_dim_customer,
    dimension_loads.load_dim_driver,
    dimension_loads.load_dim_vehicle,
    dimension_loads.load_dim_route,
    dimension_loads.load_dim_package,
    dimension_loads.load_dim_warehouse,
    dimension_loads.load_dim_date,
    dimensions.customer_change_detection,
    dimensions.assign_surrogate_keys,
    warehouse.load_fact_delivery,
    facts.fact_rejects,
    marts.mart_customer_analytics,
    marts.mart_delivery_performance,
    marts.mart_resource_performance,
    marts.mart_financial_analytics,
    dashboard.executive_summary,
    dashboard.top_performers,
    dashboard.financial_summary,
)

_CHECKS = (
    keys.duplicate_key_check,
    keys.referential_check,
    constraints.column_constraint_check,
    constraints.conversion_loss_report,
    rules.delivery_rule_audit,
    documents.document_count_check,
    documents.vehicle_schema_drift,
    reconciliation.revenue_reconciliation,
    freshness.stale_facts,
    freshness.fact_load_delay,
    histories.dimension_churn,
    profile.staging_column_profile,
)

_ANALYSES = (
    customers.customer_totals_all_versions,
    customers.preferred_payment_methods,
    customers.customer_cohort_retention,
    customers.loyalty_transitions,
    customers.top_customers_by_province,
    customers.duplicate_customer_groups,
    deliveries.delivery_performance_periods,
    deliveries.holiday_calendar,
    deliveries.package_damage_rates,
    deliveries.point_in_time_lookup,
    finance.financial_growth_and_share,
    finance.financial_whole_history,
    finance.fiscal_quarter_revenue,
    finance.receivables_aging,
    fleet.resource_rank_and_hours,
    fleet.rolling_on_time_rate,
    fleet.fleet_compliance,
    fleet.driver_double_bookings,
    fleet.fuel_use_outliers,
    utilization.resource_utilization_rate,
    utilization.planned_time_utilization,
    backlog.open_delivery_backlog,
    network.route_performance,
    network.fastest_province_paths,
    network.warehouse_daily_load,
    summaries.approx_active_counts,
    summaries.approx_duration_percentiles,
    summaries.approx_heavy_hitters,
)

_MODELS = (
    trips.predict_delivery_duration,
    trips.predict_late_delivery,
    inactivity.predict_customer_inactivity,
    segments.customer_segments,
    forecast.forecast_daily_volume,
)

_STREAMS = (
    landing.stream_delivery_ingest,
    performance.stream_daily_performance,
    history.stream_customer_history,
    pickups.stream_hourly_pickups,
    pickups.stream_driver_shifts,
    matching.stream_delivery_package_match,
)

REPORTS = {
    report.__name__: report
    for report in (*_BACKFILLS, *_TABLES, *_CHECKS, *_ANALYSES, *_MODELS, *_STREAMS)
}

# Streaming jobs that can run in a dedicated directory and resume from it after a restart.
STREAM_JOBS = {
    "delivery_ingest": landing.DeliveryLanding,
    "daily_performance": performance.DailyPerformance,
    "customer_history": history.CustomerHistory,
    "hourly_pickups": pickups.HourlyPickups,
    "driver_shifts": pickups.DriverShifts,
    "delivery_package_match": matching.PackageMatch,
}
