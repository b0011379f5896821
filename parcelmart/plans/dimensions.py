"""Transformations for the SCD Type 2 dimensions and the date dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set

from parcelmart.functions.columns import (
    concat_matching_labels,
    aliased_columns,
    with_audit_columns,
)
from parcelmart.functions.times import END_OF_TIME, date_key, is_weekend
from parcelmart.model.entities import CUSTOMERS, PACKAGES, Entity
from parcelmart.model.warehouse import AGE_COLUMNS, DIMENSION_TABLES
from parcelmart.operators.history import versions
from parcelmart.operators.numbering import number_ranges_by_day, number_rows
from parcelmart.plans.staging import filter_with_id, stage_extracts
from parcelmart.sources.extracts import Extracts

_OPEN_FROM_EXTRACT_DATE = (
    "extract_date AS effective_date",
    f"{END_OF_TIME} AS expiry_date",
    "true AS is_current",
)


def as_dimension_rows(df: DataFrame, entity: Entity) -> DataFrame:
    """Conform versions to the dimension schema, adding the age as of the effective date where applicable."""
    if age := AGE_COLUMNS.get(entity):
        df = df.withColumn(age.name, F.expr(age.expression))
    return DIMENSION_TABLES[entity].conform(df)


def open_versions(records: DataFrame) -> DataFrame:
    """Convert staged records to current versions, effective from their extract date."""
    return with_audit_columns(records.selectExpr("*", *_OPEN_FROM_EXTRACT_DATE))


def expired(records: DataFrame, **updates: str) -> DataFrame:
    """Return the `stored` version matched to each record, expired as of the record's extract date."""
    updates = {
        "expiry_date": "extract_date",
        "is_current": "false",
        "updated_at": "current_timestamp()",
        **updates,
    }
    unchanged_columns = f"stored.* EXCEPT ({', '.join(updates)})"
    return records.where("stored IS NOT NULL").selectExpr(
        unchanged_columns, *(f"{expr} AS {name}" for name, expr in updates.items())
    )


def build_history(snapshots: DataFrame, entity: Entity) -> DataFrame:
    """Build the SCD Type 2 history from staged daily snapshots, without surrogate keys."""
    return versions(
        snapshots.drop("source_file"), entity.id, "extract_date", entity.tracked
    )


def with_surrogate_keys(history: DataFrame, entity: Entity) -> DataFrame:
    """Assign surrogate keys in the same order as the nightly merges: by effective date, then business key."""
    return number_rows(history, ["effective_date", entity.id], entity.key)


def build_keyed_history(
    snapshots: DataFrame, entity: Entity, include_attributes: bool = True
) -> DataFrame:
    """Combine `build_history` and `with_surrogate_keys` in one shuffle by range-partitioning on the business key."""
    history = build_history(snapshots.repartitionByRange(entity.id), entity)
    projected = (
        history
        if include_attributes
        else history.drop(*(field.name for field in entity.attributes))
    )
    return number_ranges_by_day(projected, "effective_date", [entity.id], entity.key)


def delivery_dates(deliveries: DataFrame) -> DataFrame:
    """Return each distinct delivery date as `full_date`, with the earliest `extract_date` it appears in."""
    return (
        deliveries.where("delivery_time IS NOT NULL")
        .groupBy(*aliased_columns(full_date="to_date(delivery_time)"))
        .agg(*aliased_columns(extract_date="min(extract_date)"))
    )


def as_date_rows(dates: DataFrame) -> DataFrame:
    """Build date dimension rows from the output of `delivery_dates`."""
    return with_audit_columns(
        dates.selectExpr(
            f"{date_key('full_date')} AS date_key",
            "full_date",
            "day(full_date) AS day",
            "date_format(full_date, 'EEEE') AS day_name",
            "dayofweek(full_date) AS day_of_week",
            "dayofyear(full_date) AS day_of_year",
            "weekofyear(full_date) AS week_of_year",
            "month(full_date) AS month",
            "date_format(full_date, 'MMMM') AS month_name",
            "quarter(full_date) AS quarter",
            "year(full_date) AS year",
            f"{is_weekend('full_date')} AS is_weekend",
            "false AS is_holiday",
            "year(full_date) AS fiscal_year",
            "quarter(full_date) AS fiscal_quarter",
            *_OPEN_FROM_EXTRACT_DATE,
        )
    )


def with_company_calendar(
    dates: DataFrame, holidays: DataFrame, fiscal_start_month: int
) -> DataFrame:
    """Populate the holiday flag and fiscal periods, replacing the defaults stored in the date dimension.

    A fiscal year is named after the calendar year in which it ends.
    """
    fiscal_date_expr = f"add_months(full_date, {(13 - fiscal_start_month) % 12})"
    holiday_dates = holidays.selectExpr(
        "holiday_date AS full_date", "true AS listed"
    ).distinct()
    return (
        dates.drop("is_holiday", "fiscal_year", "fiscal_quarter")
        .join(holiday_dates, "full_date", "left")
        .selectExpr(
            "* EXCEPT (listed)",
            "listed IS NOT NULL AS is_holiday",
            f"year({fiscal_date_expr}) AS fiscal_year",
            f"quarter({fiscal_date_expr}) AS fiscal_quarter",
        )
    )


def detect_changes(
    snapshots: DataFrame, entity: Entity, extract_dates: DataFrame
) -> DataFrame:
    """For each extract date, classify every id seen so far as NEW, CHANGED (with the changed columns), SAME or MISSING.

    `extract_dates` holds the `extract_date` values to report on. Each staged row is exploded over the
    dates until the id's next snapshot, which avoids a cross join of ids and dates.
    """
    window = f"OVER (PARTITION BY {entity.id} ORDER BY extract_date)"
    changed_columns = concat_matching_labels(
        {column: f"NOT ({column} <=> before.{column})" for column in entity.tracked}
    )
    covered_days = "filter(run_days, day -> day >= staged_on AND (next_staged_on IS NULL OR day < next_staged_on))"
    change_type = """CASE WHEN extract_date > staged_on THEN 'MISSING'
                     WHEN is_first THEN 'NEW'
                     WHEN differences <> '' THEN 'CHANGED'
                     ELSE 'SAME' END"""
    return (
        snapshots.selectExpr(
            "*",
            f"lag(struct({', '.join(entity.tracked)})) {window} AS before",
            f"lead(extract_date) {window} AS next_staged_on",
        )
        .select(
            entity.id,
            "next_staged_on",
            *aliased_columns(
                staged_on="extract_date",
                is_first="before IS NULL",
                differences=changed_columns,
            ),
            extract_dates.agg(collect_set("extract_date")).scalar().alias("run_days"),
        )
        .selectExpr("*", f"explode({covered_days}) AS extract_date")
        .selectExpr(
            "extract_date", entity.id, f"{change_type} AS change", "differences"
        )
        .selectExpr(
            "* EXCEPT (differences)",
            "CASE WHEN change = 'CHANGED' THEN differences END AS changed_columns",
        )
    )


def customer_change_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify customers as new, changed, unchanged or missing in each daily extract."""
    extracts = Extracts(spark, source_dir)
    return detect_changes(
        stage_extracts(extracts, CUSTOMERS),
        CUSTOMERS,
        filter_with_id(extracts.records(CUSTOMERS), CUSTOMERS),
    )


def assign_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign gapless surrogate keys to package versions, continuing the sequence across extract dates."""
    packages = build_history(
        stage_extracts(Extracts(spark, source_dir), PACKAGES), PACKAGES
    ).select("package_id", "effective_date")
    return with_surrogate_keys(packages, PACKAGES).select(
        "package_id", "effective_date", "package_key"
    )
