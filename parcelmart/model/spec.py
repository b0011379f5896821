"""Types and helpers for defining table schemas."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

MEASURE_TYPE = "decimal(10,2)"
MONEY_TYPE = "decimal(15,2)"
MONEY_TOTAL_TYPE = "decimal(18,2)"


@dataclass(frozen=True)
class Field:
    """A column definition. `max_length` and `required` are constraints used in validation and database publishing."""

    name: str
    type: str
    max_length: int | None = None
    required: bool = False
    source_type: str = "string"


def text(name: str, max_length: int | None, required: bool = False) -> Field:
    """Define a string column. Its length is unbounded if `max_length` is None."""
    return Field(name, "string", max_length, required)


def fields(
    data_type: str, *names: str, required: bool = False, source_type: str = "string"
) -> tuple[Field, ...]:
    """Define multiple columns of the same type."""
    return tuple(
        Field(name, data_type, required=required, source_type=source_type)
        for name in names
    )


def qualify_name(name: str, schema: str) -> str:
    """Qualify a table or view name with the database schema, if one is given."""
    return f"{schema}.{name}" if schema else name


def schema_ddl(columns: Iterable[Field]) -> str:
    return ", ".join(f"{field.name} {field.type}" for field in columns)


@dataclass(frozen=True)
class TableSpec:
    """A table's columns, keys and indexes. It has a foreign key to the primary key of each table in `parents`."""

    name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...]
    indexes: tuple[tuple[str, ...], ...] = ()
    parents: tuple[TableSpec, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return schema_ddl(self.fields)

    def within(self, schema: str) -> TableSpec:
        """Return a copy with schema-qualified names for this table and its parents."""
        parents = tuple(parent.within(schema) for parent in self.parents)
        return replace(self, name=qualify_name(self.name, schema), parents=parents)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({field.name} AS {field.type}) AS {field.name}"
                for field in self.fields
            )
        )
