"""Star schema interface for marts and reports, backed by stored tables or replayed from the extracts."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from parcelmart.model.entities import Entity
from parcelmart.operators.lookup import Lookup, chained_lookups, fits_broadcast, lookups
from parcelmart.storage.scratch import materialized

# Maps each dimension to the SQL expressions to select from it.
Attributes = Mapping[Entity, Sequence[str]]


class StarSchema(ABC):
    """A fact table and the full history of the `dimensions` it references by surrogate key."""

    def __init__(self, dimensions: Mapping[Entity, DataFrame]):
        self.dimensions = dimensions

    @abstractmethod
    def facts_with(self, attributes: Attributes) -> DataFrame:
        """Return facts enriched with attributes of the dimension versions they reference, current or expired."""

    @cached_property
    def facts(self) -> DataFrame:
        return self.facts_with({})

    def facts_with_ids(self, *entities: Entity) -> DataFrame:
        """Return facts with the given entities' business IDs, for reports that do not need surrogate keys."""
        return self.facts_with({entity: [entity.id] for entity in entities})

    def current(self, entity: Entity) -> DataFrame:
        return self.dimensions[entity].where("is_current")

    def materialized(self, *columns: str) -> StarSchema:
        """Materialize the given fact columns and the surrogate keys for reports that read them multiple times."""
        key_cols = [entity.key for entity in self.dimensions]
        return StoredStarSchema(
            materialized(self.facts.selectExpr(*key_cols, *columns)), self.dimensions
        )

    def with_status_aliases(self, aliases: Mapping[str, str]) -> StarSchema:
        """Map source-specific delivery statuses to the values the marts use, e.g. Completed to Delivered."""
        return StoredStarSchema(
            self.facts.replace(dict(aliases), subset=["delivery_status"]),
            self.dimensions,
        )

    def on_current_versions(self, *entities: Entity) -> StarSchema:
        """Remap surrogate keys to the current version of each business ID, so the marts include historical facts."""
        current_key_exprs = {
            entity: [
                f"max(if(is_current, {entity.key}, NULL)) OVER (PARTITION BY {entity.id}) AS _{entity.key}"
            ]
            for entity in entities
        }
        facts = self.facts_with(current_key_exprs).drop(
            *(entity.key for entity in entities)
        )
        rename_map = {f"_{entity.key}": entity.key for entity in entities}
        return StoredStarSchema(facts.withColumnsRenamed(rename_map), self.dimensions)


class StoredStarSchema(StarSchema):
    """Star schema backed by a fact table that joins to its dimensions on surrogate keys."""

    def __init__(self, facts: DataFrame, dimensions: Mapping[Entity, DataFrame]):
        super().__init__(dimensions)
        self._facts = facts

    def facts_with(self, attributes: Attributes) -> DataFrame:
        dim_lookups = [
            Lookup(self.dimensions[e].selectExpr(e.key, *columns), e.key)
            for e, columns in attributes.items()
        ]
        broadcast_lookups, shuffle_lookups = [], []
        for lookup in dim_lookups:
            (
                broadcast_lookups if fits_broadcast(lookup.table) else shuffle_lookups
            ).append(lookup)
        # Attributes widen the fact rows, so run broadcast joins last to reduce the amount of data shuffled.
        if len(shuffle_lookups) > 1:
            joined = chained_lookups(
                lookups(self._facts, shuffle_lookups, "delivery_id"),
                broadcast_lookups,
                "delivery_id",
                self._facts,
            )
        else:
            joined = chained_lookups(
                self._facts,
                [*shuffle_lookups, *broadcast_lookups],
                "delivery_id",
                self._facts,
            )
        return joined.selectExpr(
            *self._facts.columns,
            *(column for lookup in dim_lookups for column in lookup.added),
        )
