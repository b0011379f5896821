"""Point-in-time referential integrity checks that avoid shuffling every row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from parcelmart.functions.columns import aliased_columns, union_all
from parcelmart.operators.lookup import KEY_COUNT_COLUMN, lookup
from parcelmart.operators.screen import split_by_keys
from parcelmart.storage.scratch import materialized


def find_unknown_references(
    df: DataFrame,
    known_ids: Mapping[str, DataFrame],
    id_column: str,
    date_column: str,
    census: DataFrame,
) -> DataFrame:
    """Find rows with a foreign key that does not exist as of the row's date.

    Returns `id_column`, `date_column` and the failing column names as `unknown`. Null foreign keys are ignored.
    `known_ids` maps each foreign key column to a DataFrame with one row per id and its `first_seen` date.
    `census` must be a plain scan containing at least all rows of `df`. Each id in it is checked once against its
    earliest reference date, and only the ids that fail are then checked row by row.
    All foreign key columns must have the same type.
    """

    def find_suspect_ids(column: str) -> DataFrame:
        aggregates = aliased_columns(
            _named_on=f"min({date_column})", **{KEY_COUNT_COLUMN: "count(*)"}
        )
        referenced_ids = (
            census.where(f"{column} IS NOT NULL").groupBy(column).agg(*aggregates)
        )
        failing_ids = referenced_ids.join(known_ids[column], column, "left").where(
            "first_seen IS NULL OR _named_on < first_seen"
        )
        return failing_ids.selectExpr(
            f"'{column}' AS _column",
            f"{column} AS _value",
            "first_seen",
            KEY_COUNT_COLUMN,
        )

    suspect_ids = materialized(union_all(map(find_suspect_ids, known_ids)), dense=True)
    join_keys = ["_column", "_value"]
    stack_args = ", ".join(f"'{column}', {column}" for column in known_ids)
    references = df.selectExpr(
        id_column,
        date_column,
        f"stack({len(known_ids)}, {stack_args}) AS (_column, _value)",
    )
    candidates, _ = split_by_keys(
        references.where("_value IS NOT NULL"), suspect_ids.select(*join_keys)
    )
    is_unknown = f"first_seen IS NULL OR {date_column} < first_seen"
    violations = lookup(
        candidates,
        suspect_ids,
        join_keys,
        how="inner",
        where=is_unknown,
        spread_by=[id_column],
        census=suspect_ids,
    )
    return violations.groupBy(id_column, date_column).agg(
        *aliased_columns(unknown="collect_set(_column)")
    )
