"""A sink that exports CSV files and a script to bulk load them into PostgreSQL, MySQL or MariaDB.

Use it for databases that the cluster cannot reach, and for initial loads, where COPY is far faster
than inserts. The executors write the files in parallel. Running `psql -f load.sql` or
`mysql --local-infile < load.sql` in a copy of the output directory replaces the tables in one transaction.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from parcelmart.model.spec import Field, TableSpec
from parcelmart.model.views import views_for_tables
from parcelmart.session import map_concurrently
from parcelmart.sinks.base import PublishStats, quarantine_invalid_rows
from parcelmart.sources.dialects import DIALECTS
from parcelmart.storage import files
from parcelmart.storage.table import Table

SCRIPT_NAME = "load.sql"


class Loader(NamedTuple):
    """A database's CSV bulk load command, its null marker and the type that booleans are written as."""

    command: str
    null: str
    truth_type: str


_MYSQL_LOADER = Loader(
    "LOAD DATA LOCAL INFILE '{file}' INTO TABLE {table} CHARACTER SET utf8mb4 "
    """FIELDS TERMINATED BY ',' OPTIONALLY ENCLOSED BY '"' ESCAPED BY '';""",
    null="NULL",
    truth_type="int",
)
LOADERS = {
    "postgresql": Loader(
        "\\copy {table} FROM '{file}' WITH (FORMAT csv)", null="", truth_type="boolean"
    ),
    "mysql": _MYSQL_LOADER,
    "mariadb": _MYSQL_LOADER,
}


@dataclass(frozen=True)
class BulkFileSink:
    """Writes `<folder>/<table>/part-*` and `<folder>/load.sql`."""

    spark: SparkSession
    folder: str
    held_back_dir: str
    schema: str = ""
    product: str = "postgresql"
    name: str = "FILES"

    def replace(
        self, tables: Mapping[TableSpec, DataFrame]
    ) -> dict[TableSpec, PublishStats]:
        def export_table(spec: TableSpec) -> PublishStats:
            valid_df, stats = quarantine_invalid_rows(
                tables[spec], spec, tables, f"{self.held_back_dir}/{spec.name}"
            )
            lines_df = valid_df.selectExpr(_csv_line(spec, LOADERS[self.product]))
            lines_df.write.mode("overwrite").text(f"{self.folder}/{spec.name}")
            return stats

        stats_by_table = map_concurrently(self.spark, export_table, tables)
        files.write_text(
            self.spark, f"{self.folder}/{SCRIPT_NAME}", self._script(tables)
        )
        return stats_by_table

    def catch_up(
        self, tables: Mapping[TableSpec, Table], rollback_count: int = 0
    ) -> dict[TableSpec, PublishStats]:
        """Export the tables in full, since this sink cannot know what the database has already loaded."""
        return self.replace({spec: table.read() for spec, table in tables.items()})

    def _script(self, tables: Collection[TableSpec]) -> str:
        """Build the load script. DDL precedes the transaction because it causes an implicit commit in MySQL."""
        dialect = DIALECTS[self.product]
        targets = {spec: spec.within(self.schema) for spec in tables}
        ddl_statements = [dialect.create_schema(self.schema)] if self.schema else []
        ddl_statements += [
            statement
            for target in targets.values()
            for statement in dialect.create(target)
        ]
        ddl_statements += [
            dialect.create_view(view, self.schema) for view in views_for_tables(tables)
        ]
        delete_statements = [
            f"DELETE FROM {target.name}" for target in reversed(targets.values())
        ]
        lines = [
            f"{statement};"
            for statement in (*ddl_statements, "BEGIN", *delete_statements)
        ]
        for spec, target in targets.items():
            for part_file in files.names(
                self.spark, f"{self.folder}/{spec.name}", "part-*"
            ):
                lines.append(
                    LOADERS[self.product].command.format(
                        table=target.name, file=f"{spec.name}/{part_file}"
                    )
                )
        return "\n".join([*lines, "COMMIT;", ""])


def _csv_line(spec: TableSpec, loader: Loader) -> str:
    """Build a CSV line expression. Loaders need quoted strings and unquoted nulls; Spark's CSV writer cannot do both."""

    def format_field(field: Field) -> str:
        if field.type == "string":
            return f"""'"' || replace({field.name}, '"', '""') || '"' """
        return (
            f"string({loader.truth_type}({field.name}))"
            if field.type == "boolean"
            else f"string({field.name})"
        )

    return f"array_join(array({', '.join(map(format_field, spec.fields))}), ',', '{loader.null}')"
