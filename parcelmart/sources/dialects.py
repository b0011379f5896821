"""SQL dialects that generate the DDL and DML to create and load the declared tables in a relational database."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from parcelmart.model.spec import Field, TableSpec, qualify_name
from parcelmart.model.views import (
    PUNCTUALITY_WINDOW_DAYS,
    TOP_PERFORMERS_LIMIT,
    ViewSpec,
)


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL syntax. The defaults are for PostgreSQL.

    Set `casts_text` for databases where Spark writes strings as CLOBs, which cannot be compared, and
    `indexes_in_table` for those without CREATE INDEX IF NOT EXISTS. `table_options` is appended to every CREATE TABLE.
    """

    quote: str = '"'
    unlimited_text: str = "TEXT"
    timestamp: str = "TIMESTAMP"
    if_absent: str = " IF NOT EXISTS"
    or_replace: str = " OR REPLACE"
    casts_text: bool = False
    indexes_in_table: bool = False
    table_options: str = ""
    days_ago: str = "CURRENT_DATE - INTERVAL '{}' DAY"
    this_year: str = "EXTRACT(YEAR FROM CURRENT_DATE)"
    first_rows: str = "LIMIT {}"

    def quoted(self, *columns: str) -> str:
        return ", ".join(f"{self.quote}{column}{self.quote}" for column in columns)

    def column_type(self, field: Field) -> str:
        if field.type == "string":
            return (
                f"VARCHAR({field.max_length})"
                if field.max_length
                else self.unlimited_text
            )
        type_mapping = {
            "double": "DOUBLE PRECISION",
            "timestamp": self.timestamp,
            "timestamp_ntz": self.timestamp,
        }
        return type_mapping.get(field.type, field.type.upper())

    def create(self, table: TableSpec) -> list[str]:
        """Build the DDL statements that create a table with its column types, keys and indexes."""
        definitions = [
            f"{self.quoted(field.name)} {self.column_type(field)}{' NOT NULL' if field.required else ''}"
            for field in table.fields
        ]
        definitions.append(f"PRIMARY KEY ({self.quoted(*table.primary_key)})")
        for parent in table.parents:
            foreign_key = self.quoted(*parent.primary_key)
            definitions.append(
                f"FOREIGN KEY ({foreign_key}) REFERENCES {parent.name} ({foreign_key})"
            )
        index_statements = [
            self.index(table.name, columns)
            for columns in table.indexes
            if not self.indexes_in_table
        ]
        if self.indexes_in_table:
            definitions += [
                f"INDEX {_index_name(table.name, index)} ({self.quoted(*index)})"
                for index in table.indexes
            ]
        body = ",\n    ".join(definitions)
        return [
            f"CREATE TABLE{self.if_absent} {table.name} (\n    {body}\n){self.table_options}",
            *index_statements,
        ]

    def create_schema(self, name: str) -> str:
        return f"CREATE SCHEMA{self.if_absent} {name}"

    def create_view(self, view: ViewSpec, schema: str) -> str:
        query = view.query.replace('"', self.quote).format(
            *(qualify_name(mart.name, schema) for mart in view.marts),
            period_start=self.days_ago.format(PUNCTUALITY_WINDOW_DAYS),
            this_year=self.this_year,
            top_only=self.first_rows.format(TOP_PERFORMERS_LIMIT),
        )
        return f"CREATE{self.or_replace} VIEW {qualify_name(view.name, schema)} AS\n{query}"

    def index(self, table_name: str, columns: Sequence[str]) -> str:
        name = _index_name(table_name, columns)
        if_not_exists = "" if self.indexes_in_table else self.if_absent
        return f"CREATE INDEX{if_not_exists} {name} ON {table_name} ({self.quoted(*columns)})"

    def insert_missing(
        self, table: TableSpec, staging_table: str, condition: str
    ) -> str:
        """Build an INSERT for staged rows with new keys that match `condition`. DISTINCT deduplicates task retries."""
        values = ", ".join(self._value(staging_table, field) for field in table.fields)
        return (
            f"INSERT INTO {table.name} ({self.quoted(*table.columns)}) SELECT DISTINCT {values} FROM {staging_table} "
            f"WHERE {condition} AND NOT EXISTS (SELECT 1 FROM {table.name} WHERE {self._same_key(table, staging_table)})"
        )

    def update_known(self, table: TableSpec, staging_table: str) -> str:
        """Build an UPDATE that overwrites the rows whose keys are in `staging_table`, without relying on MERGE."""
        match_clause = (
            f"FROM {staging_table} WHERE {self._same_key(table, staging_table)}"
        )
        assignments = ", ".join(
            f"{self.quoted(field.name)} = (SELECT DISTINCT {self._value(staging_table, field)} {match_clause})"
            for field in table.fields
            if field.name not in table.primary_key
        )
        return f"UPDATE {table.name} SET {assignments} WHERE EXISTS (SELECT 1 {match_clause})"

    def _value(self, staging_table: str, field: Field) -> str:
        column = f"{staging_table}.{self.quoted(field.name)}"
        return (
            f"CAST({column} AS {self.column_type(field)})"
            if self.casts_text and field.type == "string"
            else column
        )

    def _same_key(self, table: TableSpec, staging_table: str) -> str:
        keys = [field for field in table.fields if field.name in table.primary_key]
        return " AND ".join(
            f"{table.name}.{self.quoted(key.name)} = {self._value(staging_table, key)}"
            for key in keys
        )


def _index_name(table_name: str, columns: Sequence[str]) -> str:
    return f"{table_name.rpartition('.')[2]}_by_{'_'.join(columns)}"


def _mysql_dialect(collation: str) -> Dialect:
    """Build a MySQL dialect. The default collation ignores case, accents and trailing spaces, so keys could collide."""
    options = f" DEFAULT CHARSET=utf8mb4 COLLATE={collation}"
    return Dialect(
        "`", "LONGTEXT", "DATETIME(6)", indexes_in_table=True, table_options=options
    )


DIALECTS = {
    "postgresql": Dialect(),
    "mysql": _mysql_dialect("utf8mb4_0900_bin"),
    "mariadb": _mysql_dialect("utf8mb4_nopad_bin"),
    "derby": Dialect(
        unlimited_text="VARCHAR(32672)",
        if_absent="",
        or_replace="",
        casts_text=True,
        days_ago="DATE({{fn TIMESTAMPADD(SQL_TSI_DAY, -{}, CURRENT_DATE)}})",
        this_year="YEAR(CURRENT_DATE)",
        first_rows="FETCH FIRST {} ROWS ONLY",
    ),
}


def get_dialect(url: str) -> Dialect:
    """Return the dialect for `jdbc:<product>:...`. Unknown products get the default; its ANSI quoting suffices for reads."""
    return DIALECTS.get(url.split(":")[1], Dialect())
