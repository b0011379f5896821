"""Atomic appends and upserts on plain Parquet.

Each commit is a regular Spark write to its own folder, `generation=G/commit=N`, and becomes visible
once Spark writes the success marker. An interrupted write is therefore invisible, and the retry
overwrites it. Write cost scales with the changed rows, not the table size. Concurrent writers are
not supported.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from parcelmart.model.spec import TableSpec
from parcelmart.operators.dedup import semi_join_keys
from parcelmart.session import empty_frame
from parcelmart.storage import files

# A keyed table is compacted once it reaches this many commits.
COMPACT_AT_COMMITS = 30

_COMMIT_SUCCESS_PATTERN = re.compile(rf"commit=(\d+)/{files.SUCCESS_MARKER}$")


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table. Commits append rows or, if `key` is set, replace earlier rows with the same key."""

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    @classmethod
    def keyed(cls, spark: SparkSession, folder: str, spec: TableSpec) -> Table:
        """Build a table from `spec` that upserts on its primary key."""
        return cls(spark, f"{folder}/{spec.name}", spec.schema, key=spec.primary_key)

    def last_commit(self) -> int | None:
        return max(self._commits()[1], default=None)

    def exists(self) -> bool:
        return self.last_commit() is not None

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.commit(empty_frame(self.spark, self.schema))

    def changes(self, after: int | None = None, before: int | None = None) -> DataFrame:
        """Return all rows written between two commits, including superseded ones, with their `commit` ID."""
        df = self._scan(*self._commits(after, before))
        df = df.selectExpr(
            "* EXCEPT (origin, commit)", "coalesce(origin, commit) AS commit"
        )
        return df if after is None else df.where(f"commit > {after}")

    def read(
        self,
        after: int | None = None,
        before: int | None = None,
        keys: DataFrame | None = None,
        where: str = "true",
    ) -> DataFrame:
        """Read the table. A missing table reads as empty.

        `before` selects the snapshot before that commit, and `after` the changes since that commit. `keys`
        contains some or all key columns; only matching rows are deduplicated and returned.
        `where` prunes partitions and must cover every partition that may have contained those keys.
        """
        df = self.changes(after, before).where(where)
        if keys is not None:
            df = semi_join_keys(df, keys)
        return (
            self._newest(df) if len(self._commits(after, before)[1]) > 1 else df
        ).drop("commit")

    def replaces_rows(self, after: int) -> bool:
        """Return whether commits later than `after` may supersede earlier rows."""
        return bool(self.key)

    def commit(self, df: DataFrame) -> int:
        """Write `df` as a new commit and return its row count."""
        if self.key:
            self.compact()
        generation, commit_ids = self._commits()
        return self._write(
            df, self._folder(generation, max(commit_ids, default=-1) + 1)
        )

    def commit_once(self, df: DataFrame, commit_id: int) -> None:
        """Commit `df` idempotently under a caller-supplied, increasing ID, such as a batch ID."""
        generation, commit_ids = self._commits()
        if commit_id > max(commit_ids, default=-1):
            self._write(df, self._folder(generation, commit_id))

    def compact(self, at_commits: int = COMPACT_AT_COMMITS) -> None:
        """Rewrite a table with at least `at_commits` commits as a new single-commit generation for cheaper reads.

        Each row keeps its original commit ID in `origin`. Active readers continue to use the previous
        generation, whose cleanup is left to the storage retention policy.
        """
        generation, commit_ids = self._commits()
        if len(commit_ids) >= at_commits:
            latest_df = self._newest(self.changes()).withColumnRenamed(
                "commit", "origin"
            )
            self._write(
                self._in_few_files(latest_df),
                self._folder(generation + 1, commit_ids[-1]),
            )

    def replace_all(self, df: DataFrame) -> int:
        """Overwrite the table with `df` as a new generation and return the row count."""
        generation, commit_ids = self._commits()
        return self._write(
            df, self._folder(generation + 1, max(commit_ids, default=-1) + 1)
        )

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        if not self.key:
            return changes_df
        commit_rank = expr(
            f"rank() OVER (PARTITION BY {', '.join(self.key)} ORDER BY commit DESC)"
        )
        return (
            changes_df.withColumn("_newest", commit_rank)
            .where("_newest = 1")
            .drop("_newest")
        )

    def _in_few_files(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", *self.partition_by)

    def _write(self, df: DataFrame, folder: str) -> int:
        return files.overwrite(df, folder, *self.partition_by, dense=True)["rows"]

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, origin bigint, commit bigint"

    def _scan(self, generation: int, commit_ids: list[int]) -> DataFrame:
        if not commit_ids:
            return empty_frame(self.spark, self._stored_schema)
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", f"{self.path}/generation={generation}"
        )
        return reader.parquet(
            *(self._folder(generation, commit_id) for commit_id in commit_ids)
        )

    def _folder(self, generation: int, commit_id: int) -> str:
        return f"{self.path}/generation={generation}/commit={commit_id}"

    def _commits(
        self, after: int | None = None, before: int | None = None
    ) -> tuple[int, list[int]]:
        """Return the latest generation and the sorted IDs of its completed commits, ignoring older generations."""
        generations = (
            int(name.partition("=")[2])
            for name in files.names(self.spark, self.path, "generation=*")
        )
        for generation in sorted(generations, reverse=True):
            markers = files.glob_paths(
                self.spark,
                self.path,
                f"generation={generation}/commit=*/{files.SUCCESS_MARKER}",
            )
            if commit_ids := sorted(
                int(_COMMIT_SUCCESS_PATTERN.search(marker)[1]) for marker in markers
            ):
                later_ids = [
                    commit_id
                    for commit_id in commit_ids
                    if after is None or commit_id > after
                ]
                return generation, [
                    commit_id
                    for commit_id in later_ids
                    if before is None or commit_id < before
                ]
        return 0, []
