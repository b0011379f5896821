"""Detect personal data (PII) with strict rules, then with context patterns bootstrapped from the corpus.

Rule matches are the seeds. Their surrounding words become patterns, and patterns and identifiers form a
bipartite graph. A pattern's confidence comes from the distinct identifiers it matches; an identifier takes the
confidence of its best trusted pattern. Alternating these steps finds identifiers that no rule covers, such as a
national phone number after "call us on", which in turn yield new patterns (Brin, 1998; Agichtein and Gravano, 2000).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from parcelmart.functions.columns import aliased_columns
from parcelmart.llm.identifiers import find_mentions
from parcelmart.llm.workers import row_udf, text_or_empty
from parcelmart.operators.lookup import lookup
from parcelmart.storage.scratch import materialized, measured

_MENTIONS_SCHEMA = "array<struct<kind: string, start: long, end: long, value: string, patterns: array<string>>>"
# Compare identifiers by digest to keep the graph's rows small.
_INSTANCE_KEY_TEMPLATE = "unhex(md5(lower({})))"


@dataclass(frozen=True)
class BootstrapConfig:
    """Bootstrapping settings. Pattern confidence is sum(identifier confidence) / (identifier count + `doubt`).

    With the defaults, a pattern needs five seeds to accept one unknown identifier. Confidence decays with each
    hop from the seeds, and `passes`, which must be at least one, is the maximum number of hops.
    """

    least_confidence: float = 0.6
    doubt: float = 2.0
    passes: int = 3


class PersonalDataResult(NamedTuple):
    """`documents` holds the id, `rule_spans` and `learned_spans`; `patterns` holds the trusted patterns for review."""

    documents: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    seeds: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> PersonalDataResult:
    """Find spans of e-mail addresses, IP addresses, card and phone numbers, and any additional kinds in `seeds`.

    `seeds` lists known identifiers as `kind` and `value`. Texts are scanned once; only the graph is iterated.
    A learned identifier is flagged wherever it occurs. Duplicate texts add no evidence, and ties between
    kinds go to the one that sorts last alphabetically.

    Returns one row per input row, including null and duplicate ids. A null or empty text has no spans,
    and other columns are ignored.
    """
    mentions_udf = row_udf(
        docs.sparkSession, lambda text: list(find_mentions(text)), _MENTIONS_SCHEMA
    )
    raw_mentions = docs.select(
        col(id_column).alias("id"),
        mentions_udf(text_or_empty(text_column)).alias("mentions"),
    )
    hash_template = f"transform(mentions, m -> struct(m.kind, m.start, m.end, m.patterns, {_INSTANCE_KEY_TEMPLATE} AS instance))"
    doc_mentions = materialized(
        raw_mentions.selectExpr("id", f"{hash_template.format('m.value')} AS mentions")
    )
    # Ids may be null or duplicated, so add a hash of the whole row to use as a join key.
    doc_mentions = doc_mentions.selectExpr("*", "xxhash64(id, mentions) AS row")
    occurrences = doc_mentions.selectExpr("id", "row", "inline(mentions)")

    all_seeds = occurrences.select("instance", "kind")
    if seeds is not None:
        all_seeds = all_seeds.union(
            seeds.selectExpr(_INSTANCE_KEY_TEMPLATE.format("value"), "kind")
        )
    all_seeds = (
        all_seeds.dropna().groupBy("instance").agg(*aliased_columns(kind="max(kind)"))
    )
    graph = materialized(
        occurrences.selectExpr("instance", "explode(patterns) AS pattern").distinct()
    )
    identifiers, patterns = _propagate_confidence(
        graph, materialized(all_seeds.selectExpr("*", "1d AS confidence")), bootstrap
    )

    candidates = occurrences.where("kind IS NULL").selectExpr(
        "id AS owner", "row AS place", "instance", "start", "end"
    )
    learned_spans = lookup(
        candidates, identifiers, ["instance"], spread_by=["place"], how="inner"
    ).groupBy("owner", "place")
    learned_spans = learned_spans.agg(
        *aliased_columns(learned="sort_array(collect_set(struct(kind, start, end)))")
    )
    documents = doc_mentions.join(
        learned_spans, expr("id <=> owner AND row = place"), "left"
    ).selectExpr(
        "id",
        "transform(filter(mentions, m -> m.kind IS NOT NULL), m -> struct(m.kind, m.start, m.end))",
        "coalesce(learned, array())",
    )
    return PersonalDataResult(
        documents.toDF(id_column, "rule_spans", "learned_spans"), patterns
    )


def _propagate_confidence(
    graph: DataFrame, seeds: DataFrame, bootstrap: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted identifiers and patterns after bootstrapping, each with a `kind` and a `confidence`."""
    identifiers = seeds
    for _ in range(bootstrap.passes):
        patterns = materialized(_select_trusted_patterns(graph, identifiers, bootstrap))
        matches = lookup(
            graph, patterns, ["pattern"], spread_by=["instance"], how="inner"
        )
        best_matches = matches.groupBy("instance").agg(
            *aliased_columns(best="max(struct(confidence, kind))")
        )
        learned = best_matches.join(seeds, "instance", "left_anti").select(
            "instance", "best.kind", "best.confidence"
        )
        learned, metrics = measured(learned)
        if not metrics["rows"]:
            break
        identifiers = seeds.union(learned)
    return identifiers, patterns


def _select_trusted_patterns(
    graph: DataFrame, identifiers: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    # Decimal sums are order-independent, which keeps results deterministic for patterns at the threshold.
    by_kind = lookup(graph, identifiers, ["instance"], spread_by=["pattern"]).groupBy(
        "pattern", "kind"
    )
    by_kind = by_kind.agg(
        *aliased_columns(
            fillers="count(*)", evidence="sum(CAST(confidence AS DECIMAL(7, 6)))"
        )
    )
    pattern_scores = by_kind.groupBy("pattern").agg(
        *aliased_columns(
            kind="max(struct(evidence, kind)).kind",
            confidence=f"max(evidence) / (sum(fillers) + {bootstrap.doubt}d)",
            identifiers="sum(fillers)",
        )
    )
    return pattern_scores.where(col("confidence") >= bootstrap.least_confidence)
