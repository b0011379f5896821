"""A table partitioned by year and month that supports appends and overwrites of whole months."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from parcelmart.storage import files
from parcelmart.storage.table import Table

MONTH_KEY_EXPR = "year * 100 + month"


def in_months(months: Collection[int]) -> str:
    """Build a partition-pruning predicate for the given months (yyyyMM)."""
    return (
        f"{MONTH_KEY_EXPR} IN ({', '.join(map(str, sorted(months)))})"
        if months
        else "false"
    )


@dataclass(frozen=True)
class MonthlyTable(Table):
    """A table whose commits list the months they replace in a manifest file.

    The manifest is written first and takes effect only once the commit completes.
    """

    partition_by: tuple[str, ...] = ("year", "month")

    def commit(self, df: DataFrame, replacing: Collection[int] = ()) -> int:
        """Append `df`, superseding all earlier rows for the months in `replacing`."""
        generation, commit_ids = self._commits()
        manifest_path = f"{self.path}/generation={generation}/_replaces_{max(commit_ids, default=-1) + 1}"
        if replacing or files.exists(self.spark, manifest_path):
            files.write_text(self.spark, manifest_path, " ".join(map(str, replacing)))
        return super().commit(df)

    def replaces_rows(self, after: int) -> bool:
        """Return whether any commit later than `after` may have replaced months.

        Compaction discards this information, so a compacted commit is assumed to have done so.
        """
        generation, commit_ids = self._commits()
        return (
            generation > 0
            and commit_ids[0] > after
            or any(self._replacements(*self._commits(after)).values())
        )

    def _scan(self, generation: int, commit_ids: list[int]) -> DataFrame:
        df = super()._scan(generation, commit_ids)
        for commit_id, months in self._replacements(generation, commit_ids).items():
            df = df.where(f"NOT (commit < {commit_id} AND {in_months(months)})")
        return df

    def _replacements(
        self, generation: int, commit_ids: list[int]
    ) -> dict[int, list[int]]:
        manifest_paths = files.glob_paths(
            self.spark, self.path, f"generation={generation}/_replaces_*"
        )
        return {
            commit_id: list(
                map(int, files.read_text(self.spark, manifest_path).split())
            )
            for manifest_path in manifest_paths
            if (commit_id := int(manifest_path.rpartition("_")[2])) in commit_ids
        }
