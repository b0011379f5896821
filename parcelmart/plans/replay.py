"""Rebuild the warehouse from all extracts in a single pass instead of through nightly incremental loads.

A new dimension version starts whenever a staged row differs from the previous one, and a delivery is
loaded on the first date it is complete. The result matches the nightly loads without repeating the
work for each extract date.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from parcelmart.functions.columns import union_all
from parcelmart.functions.times import END_OF_TIME
from parcelmart.model.entities import DELIVERIES, DIMENSIONS, Entity
from parcelmart.operators.dedup import first_per_key
from parcelmart.operators.lookup import Lookup, fits_broadcast, key_hash, lookups
from parcelmart.operators.numbering import with_unique_ids
from parcelmart.operators.references import find_unknown_references
from parcelmart.operators.screen import split_by_keys, split_possible_duplicates
from parcelmart.plans.dimensions import build_history, build_keyed_history
from parcelmart.plans.facts import complete_facts, with_missing_dimensions
from parcelmart.plans.staging import (
    as_staged,
    cast_attributes,
    deduplicate_per_day,
    first_seen_dates,
    stage_extracts,
)
from parcelmart.plans.star import Attributes, StarSchema
from parcelmart.session import map_concurrently
from parcelmart.sources.extracts import Extracts
from parcelmart.storage.scratch import materialized

# Below this many delivery records, the extra scans to isolate rows that need a join cost more than they save.
LONG_HISTORY_RECORDS = 50_000


class ReplayedStarSchema(StarSchema):
    """Star schema that resolves surrogate keys and attributes in one lookup, so no dimension is joined twice.

    For long histories, dimensions that contribute no columns are not joined; distinct IDs are validated instead.
    `records` limits the delivery records to replay (default: all) and must contain all or none of each delivery's records.
    """

    def __init__(
        self,
        extracts: Extracts,
        dimensions: Mapping[Entity, DataFrame],
        records: DataFrame | None = None,
    ):
        super().__init__(dimensions)
        self.extracts = extracts
        self._given_records = records

    @cached_property
    def records(self) -> DataFrame:
        return (
            self.extracts.records(DELIVERIES)
            if self._given_records is None
            else self._given_records
        )

    @cached_property
    def is_long(self) -> bool:
        table = self.extracts.table(DELIVERIES)
        return not fits_broadcast(table) and table.count() >= LONG_HISTORY_RECORDS

    @cached_property
    def deliveries(self) -> DataFrame:
        """Staged deliveries for all extract dates."""
        return as_staged(self._first_of_day, DELIVERIES)

    @cached_property
    def _first_of_day(self) -> DataFrame:
        return deduplicate_per_day(self.records, DELIVERIES, in_place=True)

    def facts_with(self, attributes: Attributes) -> DataFrame:
        unused_id_cols = [
            entity.id
            for entity in DIMENSIONS
            if entity.id not in attributes.get(entity, ())
        ]
        splits = self._looked_up_parts(attributes, repeats_together=True)
        facts, *unique_facts = (
            complete_facts(split).drop(*unused_id_cols) for split in splits
        )
        # After lookups against multiple large dimensions, the rows are already partitioned by this hash.
        return union_all(
            [
                first_per_key(
                    facts, [key_hash("delivery_id"), "delivery_id"], ["load_date"]
                ),
                *unique_facts,
            ]
        )

    def facts_with_ids(self, *entities: Entity) -> DataFrame:
        """Return facts with business IDs taken from the delivery records, avoiding a dimension version lookup."""
        keyless_star = ReplayedStarSchema(self.extracts, {}, self.records)
        return keyless_star.facts_with({entity: [entity.id] for entity in entities})

    def looked_up(self, attributes: Attributes) -> DataFrame:
        """Return each staged delivery with its lookup results and `missing` dimensions as of its extract date."""
        return union_all(self._looked_up_parts(attributes, repeats_together=False))

    def _looked_up_parts(
        self, attributes: Attributes, repeats_together: bool
    ) -> list[DataFrame]:
        """Return `looked_up` as splits: the joined rows, followed by any that skip the join and its shuffle.

        With `repeats_together`, the first split contains all rows of deliveries staged on multiple dates.
        """
        dim_lookups, match_exprs, known_ids, temp_cols = [], {}, {}, ["unknown"]
        for entity in DIMENSIONS:
            columns = [
                column for column in attributes.get(entity, ()) if column != entity.id
            ]
            if entity in self.dimensions:
                versions = self.dimensions[entity]
                columns = [entity.key, *columns]
            elif columns:
                versions = build_history(stage_extracts(self.extracts, entity), entity)
            elif self.is_long:
                known_ids[entity.id] = first_seen_dates(self.extracts, entity)
                exists_expr = f"array_contains(unknown, '{entity.id}') IS NOT TRUE AND extract_date < {END_OF_TIME}"
                match_exprs[entity] = f"if({exists_expr}, {entity.id}, NULL)"
                continue
            else:
                # Only each ID's first-seen date is needed, which avoids reading and comparing its attributes.
                lifetime_exprs = (
                    "first_seen AS effective_date",
                    f"{END_OF_TIME} AS expiry_date",
                )
                versions = first_seen_dates(self.extracts, entity).selectExpr(
                    entity.id, *lifetime_exprs
                )
            match_exprs[entity], expiry_col = (
                entity.version,
                f"_{entity.singular}_expiry",
            )
            validity_exprs = (
                f"effective_date AS {entity.version}",
                f"expiry_date AS {expiry_col}",
            )
            as_of_condition = (
                f"{entity.version} <= extract_date AND extract_date < {expiry_col}"
            )
            dim_lookups.append(
                Lookup(
                    versions.selectExpr(entity.id, *columns, *validity_exprs),
                    entity.id,
                    as_of_condition,
                )
            )
            temp_cols += [entity.version, expiry_col]
        key_scan = cast_attributes(self.records, DELIVERIES)
        splits = [
            lookups(
                self.deliveries, dim_lookups, "delivery_id", "extract_date", key_scan
            )
        ]
        if known_ids:
            unknown_refs = find_unknown_references(
                self.deliveries, known_ids, "delivery_id", "extract_date", key_scan
            )
            unknown_refs = materialized(unknown_refs, dense=True)
            splits = (
                [_join_unknown_references(splits[0], unknown_refs)]
                if dim_lookups
                else self._set_apart(unknown_refs, repeats_together)
            )
        return [
            with_missing_dimensions(split, match_exprs).drop(*temp_cols)
            for split in splits
        ]

    def _set_apart(
        self, unknown: DataFrame, include_duplicates: bool
    ) -> list[DataFrame]:
        """Split deliveries into those that may have `unknown` IDs and the rest, casting each row only in its own split."""
        records = self._first_of_day
        ids = unknown.select("delivery_id")
        splits = (
            split_possible_duplicates(records, ids.columns, also=ids)
            if include_duplicates
            else split_by_keys(records, ids)
        )
        candidates, remaining = (as_staged(split, DELIVERIES) for split in splits)
        return [
            _join_unknown_references(candidates, unknown),
            remaining.selectExpr("*", "CAST(NULL AS array<string>) AS unknown"),
        ]


def _join_unknown_references(deliveries: DataFrame, unknown: DataFrame) -> DataFrame:
    """Left join `unknown` with the ID hash as the only equi-join key, to share a shuffle with `lookups` and deduplication."""
    unknown_refs = unknown.withColumnsRenamed(
        {"delivery_id": "_id", "extract_date": "_day"}
    )
    exact_match = "delivery_id >= _id AND delivery_id <= _id AND extract_date >= _day AND extract_date <= _day"
    join_condition = expr(
        f"{key_hash('delivery_id')} = {key_hash('_id')} AND {exact_match}"
    )
    return deliveries.join(unknown_refs, join_condition, "left").drop("_id", "_day")


def scan_delivery_keys(extracts: Extracts) -> DataFrame:
    """Scan all delivery records without deduplication so that lookups can detect skewed keys."""
    return cast_attributes(extracts.records(DELIVERIES), DELIVERIES)


def replay_dimension(
    extracts: Extracts, entity: Entity, attributes: bool = True
) -> DataFrame:
    """Rebuild an entity's SCD Type 2 history with the same surrogate keys that the nightly loads assign.

    If `attributes` is false, attributes still drive change detection but are not stored with the versions.
    """
    return build_keyed_history(
        stage_extracts(extracts, entity, in_place=True), entity, attributes
    )


def replay(
    extracts: Extracts, *entities: Entity, records: DataFrame | None = None
) -> ReplayedStarSchema:
    """Rebuild the facts and the given dimensions as one plan. Surrogate keys are unique but may not match the warehouse."""

    def build_dimension(entity: Entity) -> DataFrame:
        history = build_history(stage_extracts(extracts, entity), entity)
        return with_unique_ids(history, [entity.id, "effective_date"], entity.key)

    return ReplayedStarSchema(
        extracts, {entity: build_dimension(entity) for entity in entities}, records
    )


def replay_with_warehouse_keys(
    extracts: Extracts, *entities: Entity, attributes: bool = True
) -> ReplayedStarSchema:
    """Replay with dimensions keyed and materialized first, for results that expose keys or read a large dimension twice."""
    dimensions = map_concurrently(
        extracts.spark,
        lambda entity: replay_dimension(extracts, entity, attributes),
        entities,
    )
    return ReplayedStarSchema(extracts, dimensions)
