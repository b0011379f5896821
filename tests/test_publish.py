"""Tests for publishing over JDBC to an in-process Derby database and to bulk load files verified with DuckDB."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pytest

from parcelmart.functions.columns import AUDIT_COLUMNS
from parcelmart.jobs.marts import MartStore
from parcelmart.jobs.nightly import Locations, bootstrap, run_nightly_pipeline
from parcelmart.jobs.publish import LAYERS, TARGET_PREFIX, publish, publish_to_database
from parcelmart.jobs.warehouse import Warehouse
from parcelmart.model.entities import CUSTOMERS
from parcelmart.model.marts import CUSTOMER_MART, PERFORMANCE_MART
from parcelmart.model.spec import Field, TableSpec, text
from parcelmart.sinks.base import PLACEHOLDER, PublishStats
from parcelmart.sinks.bulk_files import SCRIPT_NAME, BulkFileSink
from parcelmart.sinks.jdbc import JdbcSink
from parcelmart.sources.database import SETTING_PREFIX, Database
from parcelmart.sources.dialects import get_dialect
from tests.awkward import EDGE_CASE_TEXTS
from tests.comparison import assert_same_rows
from tests.records import (
    DAY_1,
    DAY_2,
    make_customer,
    make_delivery,
    make_driver,
    create_df,
    make_master_data,
    values,
    write_extracts,
)

NOTES_SPEC = TableSpec(
    "notes",
    (Field("id", "int", required=True), text("note", None)),
    primary_key=("id",),
)

FIRST_DAY_RECORDS = [
    *make_master_data(DAY_1),
    make_customer(DAY_1, "wordy", customer_name="x" * 201, gender="x" * 21),
    make_delivery(DAY_1, "1"),
    make_delivery(DAY_1, "2", customer_id="wordy"),
    make_delivery(DAY_1, "refused", payment_method="x" * 51),
]


@pytest.fixture
def locations(spark, tmp_path) -> Locations:
    paths = Locations.under(str(tmp_path))
    bootstrap(write_extracts(spark, tmp_path / "extracts", FIRST_DAY_RECORDS), paths)
    return paths


def load_into_duckdb(folder: Path) -> duckdb.DuckDBPyConnection:
    """Run a load script in DuckDB, translating psql copy commands to DuckDB syntax."""
    options = """auto_detect false, header false, allow_quoted_nulls false, quote '"', escape '"', """
    script = (folder / SCRIPT_NAME).read_text()
    script = re.sub(
        r"\\copy ([\w.]+) FROM '(.+)' WITH \((.+)\)",
        rf"COPY \1 FROM '{folder}/\2' ({options}\3);",
        script,
    )
    connection = duckdb.connect()
    connection.execute(script)
    return connection


def test_jdbc_publishes_incrementally_with_placeholders_for_rejected_versions(
    spark, configure, database, locations, tmp_path
):
    def publish_and_get_stats() -> dict[str, PublishStats]:
        report_rows = values(
            publish(spark, locations), "table_name", *PublishStats._fields
        )
        return {name: PublishStats(*counts) for name, *counts in report_rows}

    for layer in LAYERS:
        configure(f"{SETTING_PREFIX}.{layer}.url", database.url)
    first_stats = publish_and_get_stats()
    assert first_stats["stg_customer"] == first_stats[CUSTOMER_MART.name] == (1, 0, 1)
    assert (first_stats["dim_customer"], first_stats["fact_delivery"]) == (
        (2, 1, 0),
        (2, 0, 1),
    )
    rejected_df = spark.read.parquet(f"{locations.outbox}/held_back/fact_delivery")
    assert values(rejected_df, "delivery_id", "refused_for") == [
        ("refused", "payment_method")
    ]
    assert values(
        spark.read.parquet(f"{locations.outbox}/held_back/dim_customer"),
        "customer_name",
    ) == ["x" * 201]

    second_day_records = [
        make_customer(DAY_2, province="South"),
        make_delivery(DAY_2, "3"),
    ]
    run_nightly_pipeline(
        write_extracts(spark, tmp_path / "extracts", second_day_records),
        locations,
        [DAY_2],
    )
    Warehouse(spark, locations.warehouse).dimensions[CUSTOMERS].table.compact(
        at_commits=2
    )
    second_stats = publish_and_get_stats()
    assert [
        second_stats[name] for name in ("dim_customer", "dim_driver", "fact_delivery")
    ] == list(map(PublishStats, (2, 0, 1)))
    assert values(
        database.read(dbtable="dwh.dim_customer"),
        "customer_name",
        "gender",
        "province",
        "is_current",
    ) == [
        (PLACEHOLDER, None, "North", True),
        ("Ada", None, "North", False),
        ("Ada", None, "South", True),
    ]
    assert values(database.read(dbtable="dwh.fact_delivery"), "delivery_id") == [
        "1",
        "2",
        "3",
    ]
    assert values(database.read(dbtable="staging.stg_delivery"), "delivery_id") == ["3"]
    assert values(database.read(dbtable="v_top_performers"), "resource_name") == [
        "Acme Van",
        "Bo",
    ]
    with pytest.raises(Exception, match="foreign key"):
        database.execute(["DELETE FROM dwh.dim_customer"])


def test_published_and_rejected_fact_counts_reconcile_with_daily_mart(
    spark, data_dir, tmp_path
):
    report_df = publish_to_database(spark, str(data_dir / "sf0.01"), str(tmp_path))
    fact_stats = report_df.where("table_name = 'fact_delivery'").first()
    daily_df = MartStore(spark, str(tmp_path / "marts")).read(PERFORMANCE_MART)
    assert fact_stats.published_rows + fact_stats.held_back_rows == sum(
        values(daily_df, "total_deliveries")
    )
    rejected_df = spark.read.parquet(
        str(tmp_path / "outbox" / "held_back" / "fact_delivery")
    )
    assert (
        rejected_df.where("length(payment_method) > 50").count()
        == fact_stats.held_back_rows
    )


def test_published_views_match_dashboard_views(spark, configure, tmp_path):
    today = date.today()
    paths = Locations.under(str(tmp_path))
    records = [
        *make_master_data(today),
        make_customer(today, "silent"),
        *(make_driver(today, str(id)) for id in range(25)),
    ]
    for days_ago in (0, 30, 31, 91):
        overrides = (
            {"customer_id": "silent", "driver_id": "9"} if days_ago == 91 else {}
        )
        records.append(
            make_delivery(
                today,
                str(days_ago),
                str(today - timedelta(days=days_ago)),
                on_time_flag=days_ago,
                **overrides,
            )
        )
    bootstrap(write_extracts(spark, tmp_path / "extracts", records), paths)
    configure(f"{TARGET_PREFIX}.marts.product", "postgresql")
    publish(spark, paths, ["marts"])
    with load_into_duckdb(Path(paths.outbox, "marts")) as connection:
        assert connection.sql("FROM v_executive_summary").fetchall() == [
            (today, 1, 20, 50, 26, 1, 2, 1)
        ]
        for view in MartStore(spark, paths.marts).register_views(today):
            assert_same_rows(
                connection.sql(f"FROM {view}").fetchall(),
                spark.table(view).drop("position").collect(),
            )


def test_mysql_load_files_use_case_sensitive_collation(spark, tmp_path):
    spec = replace(
        NOTES_SPEC,
        fields=(*NOTES_SPEC.fields, Field("done", "boolean")),
        indexes=(("done",),),
    )
    df = create_df(
        spark, spec.schema, [(1, 'NULL "\\N"', True), (2, None, False)]
    ).coalesce(1)
    BulkFileSink(
        spark, str(tmp_path), str(tmp_path / "held_back"), product="mysql"
    ).replace({spec: df})
    [part_file] = (tmp_path / "notes").glob("part-*")
    assert part_file.read_text() == '1,"NULL ""\\N""",1\n2,NULL,0\n'
    ddl, transaction = (tmp_path / SCRIPT_NAME).read_text().split("BEGIN;\n")
    assert ddl.endswith(
        "INDEX notes_by_done (`done`)\n) DEFAULT CHARSET=utf8mb4 COLLATE=utf8mb4_0900_bin;\n"
    )
    assert transaction.startswith(
        f"DELETE FROM notes;\nLOAD DATA LOCAL INFILE 'notes/{part_file.name}' INTO TABLE notes "
    )


def test_failed_replace_preserves_existing_rows(spark, database, tmp_path):
    sink = JdbcSink(database, str(tmp_path))
    sink.replace({NOTES_SPEC: create_df(spark, NOTES_SPEC.schema, [(1, "old")])})
    with pytest.raises(Exception, match="duplicate key"):
        sink.replace(
            {
                NOTES_SPEC: create_df(
                    spark, NOTES_SPEC.schema, [(2, "one"), (2, "another")]
                )
            }
        )
    assert values(database.read(dbtable=NOTES_SPEC.name)) == [(1, "old")]
    sink.replace(
        {
            NOTES_SPEC: create_df(
                spark, NOTES_SPEC.schema, [(2, "sent twice"), (2, "sent twice")]
            )
        }
    )
    assert values(database.read(dbtable=NOTES_SPEC.name)) == [(2, "sent twice")]


def test_large_table_is_loaded_in_batches_within_one_transaction(
    spark, database, tmp_path
):
    sink = JdbcSink(database, str(tmp_path), "dwh", statement_rows=4)
    notes = [(id, "old") for id in range(30)]
    sink.replace({NOTES_SPEC: create_df(spark, NOTES_SPEC.schema, notes + notes[:5])})
    assert values(database.read(dbtable="dwh.notes")) == notes
    with pytest.raises(Exception, match="duplicate key"):
        sink.replace(
            {
                NOTES_SPEC: create_df(
                    spark,
                    NOTES_SPEC.schema,
                    [*((id, "new") for id in range(30)), (7, "another")],
                )
            }
        )
    assert values(database.read(dbtable="dwh.notes")) == notes


def test_load_files_populate_star_schema_with_key_constraints(spark, locations):
    assert values(
        publish(spark, locations, ["warehouse"]).select("target").distinct()
    ) == ["FILES"]
    facts_df = (
        Warehouse(spark, locations.warehouse)
        .facts.read()
        .where("delivery_id < '3'")
        .drop(*AUDIT_COLUMNS)
    )
    with load_into_duckdb(Path(locations.outbox, "warehouse")) as connection:
        loaded_facts = connection.sql(
            f"SELECT {', '.join(facts_df.columns)} FROM dwh.fact_delivery ORDER BY ALL"
        )
        assert loaded_facts.fetchall() == values(facts_df)


def test_load_files_round_trip_strings_and_distinguish_empty_from_null(spark, tmp_path):
    notes = list(enumerate([None, *EDGE_CASE_TEXTS]))
    BulkFileSink(spark, str(tmp_path), str(tmp_path / "held_back")).replace(
        {NOTES_SPEC: create_df(spark, NOTES_SPEC.schema, notes)}
    )
    with load_into_duckdb(tmp_path) as connection:
        assert connection.sql("FROM notes ORDER BY id").fetchall() == notes


def test_credentials_are_read_from_config_and_hidden_in_repr(spark, configure):
    # The URL and password are dummy values; no connection is opened.
    configure(f"{SETTING_PREFIX}.marts.url", "jdbc:mysql://db.example.org/marts")
    configure(f"{SETTING_PREFIX}.marts.password", "made-up")
    database = Database.configured(spark, "marts")
    assert database.options == {"password": "made-up"} and "made-up" not in repr(
        database
    )
    assert Database.configured(spark, "staging") is None
    [ddl] = get_dialect(database.url).create(CUSTOMER_MART)
    assert (
        "`customer_name` VARCHAR(200) NOT NULL" in ddl
        and "PRIMARY KEY (`customer_key`)" in ddl
    )
    assert ddl.count("INDEX ") == len(CUSTOMER_MART.indexes) and ddl.endswith(
        "COLLATE=utf8mb4_0900_bin"
    )
