"""A sink that publishes tables over JDBC.

Spark writes each table in turn to an `_incoming` staging table over at most `numPartitions` connections.
A single transaction then moves the rows into the target tables, which are never dropped and so keep their
types, keys and indexes. Readers see either the old or the new state, and a failed run is safe to retry.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from parcelmart.model.spec import TableSpec, fields, qualify_name, text
from parcelmart.model.views import views_for_tables
from parcelmart.sinks.base import PublishStats, quarantine_invalid_rows
from parcelmart.sources.database import Database
from parcelmart.storage.table import Table

# Control table with the last published commit of each stored table. Updated in the same transaction as the data.
PUBLISHED_COMMITS = TableSpec(
    "published_commits",
    (
        text("table_name", 50, required=True),
        *fields("bigint", "last_commit", "rollbacks"),
    ),
    primary_key=("table_name",),
)

# Staging table column that assigns each row to a chunk. Each chunk is loaded by its own INSERT.
_LOAD_CHUNK_COLUMN = "load_portion"


@dataclass(frozen=True)
class JdbcSink:
    """Writes to a database that all executors can reach, creating the `schema`, tables and views if missing.

    Staged rows are hashed by primary key into chunks of about `statement_rows`, so that no insert sorts a whole table.
    """

    database: Database
    held_back_dir: str
    schema: str = ""
    name: str = "JDBC"
    statement_rows: int = 1_000_000

    def replace(
        self, tables: Mapping[TableSpec, DataFrame]
    ) -> dict[TableSpec, PublishStats]:
        self._create(tables)
        stats_by_table = {
            spec: self._send(spec, df, spec.name, tables) for spec, df in tables.items()
        }
        self._apply(stats_by_table, self._deletions(tables))
        return stats_by_table

    def catch_up(
        self, tables: Mapping[TableSpec, Table], rollback_count: int = 0
    ) -> dict[TableSpec, PublishStats]:
        """Publish new commits incrementally, or do a full reload if there was a rollback since the last publish."""
        database = self.database
        dialect = self.database.dialect
        control_table = PUBLISHED_COMMITS.within(self.schema).name
        self._create([PUBLISHED_COMMITS, *tables])
        control_rows = database.read(dbtable=control_table).collect()
        published_commits = {
            row.table_name: row.last_commit
            for row in control_rows
            if row.rollbacks == rollback_count
        }
        statements = (
            []
            if len(published_commits) == len(control_rows)
            else self._deletions([PUBLISHED_COMMITS, *tables])
        )
        # Read the fact commits first, so that a concurrent load cannot put facts ahead of their dimensions.
        latest_commits = {spec: tables[spec].last_commit() for spec in reversed(tables)}
        stats_by_table = {}
        for spec, table in tables.items():
            last_published = published_commits.get(spec.name)
            target = spec.within(self.schema)
            if last_published == latest_commits[spec]:
                continue
            df = table.read(after=last_published, before=latest_commits[spec] + 1)
            stats_by_table[spec] = self._send(
                spec, df, f"{spec.name}/commit={latest_commits[spec]}", tables
            )
            if last_published is not None and table.replaces_rows(after=last_published):
                database.execute(
                    [dialect.index(_incoming_table_name(target), spec.primary_key)]
                )
                statements.append(
                    dialect.update_known(target, _incoming_table_name(target))
                )
            statements.append(
                f"DELETE FROM {control_table} WHERE {dialect.quoted('table_name')} = '{spec.name}'"
            )
            statements.append(
                f"INSERT INTO {control_table} VALUES ('{spec.name}', {latest_commits[spec]}, {rollback_count})"
            )
        self._apply(stats_by_table, statements)
        return {spec: stats_by_table.get(spec, PublishStats()) for spec in tables}

    def _send(
        self,
        spec: TableSpec,
        df: DataFrame,
        quarantine_subdir: str,
        tables: Collection[TableSpec],
    ) -> PublishStats:
        valid_df, stats = quarantine_invalid_rows(
            df, spec, tables, f"{self.held_back_dir}/{quarantine_subdir}"
        )
        staging_table = _incoming_table_name(spec.within(self.schema))
        num_chunks = self._portions(stats)
        chunked_df = valid_df.withColumn(
            _LOAD_CHUNK_COLUMN, pmod(xxhash64(*spec.primary_key), lit(num_chunks))
        )
        self.database.overwrite(chunked_df.hint("rebalance"), staging_table)
        if num_chunks > 1:
            self.database.execute(
                [self.database.dialect.index(staging_table, [_LOAD_CHUNK_COLUMN])]
            )
        return stats

    def _portions(self, stats: PublishStats) -> int:
        return stats.published_rows // self.statement_rows + 1

    def _deletions(self, tables: Collection[TableSpec]) -> list[str]:
        return [
            f"DELETE FROM {spec.within(self.schema).name}" for spec in reversed(tables)
        ]

    def _apply(
        self,
        stats_by_table: Mapping[TableSpec, PublishStats],
        pre_statements: list[str],
    ) -> None:
        """Run `pre_statements` and insert the staged rows in one transaction, then drop the staging tables."""
        dialect = self.database.dialect
        targets = {
            spec.within(self.schema): stats for spec, stats in stats_by_table.items()
        }
        insert_statements = [
            dialect.insert_missing(
                target,
                _incoming_table_name(target),
                f"{dialect.quoted(_LOAD_CHUNK_COLUMN)} = {chunk}",
            )
            for target, stats in targets.items()
            for chunk in range(self._portions(stats))
        ]
        self.database.execute([*pre_statements, *insert_statements])
        self.database.execute(
            f"DROP TABLE {_incoming_table_name(target)}" for target in targets
        )

    def _create(self, tables: Collection[TableSpec]) -> None:
        database = self.database
        dialect = self.database.dialect
        if self.schema and not database.has_schema(self.schema):
            database.execute([dialect.create_schema(self.schema)])
        for target in (spec.within(self.schema) for spec in tables):
            if not database.has_table(target.name):
                database.execute(dialect.create(target))
        for view in views_for_tables(tables):
            if not database.has_table(qualify_name(view.name, self.schema)):
                database.execute([dialect.create_view(view, self.schema)])


def _incoming_table_name(spec: TableSpec) -> str:
    return f"{spec.name}_incoming"
