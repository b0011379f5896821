"""Track warehouse load status in one marker file per run date, so that incomplete loads are detected."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from parcelmart.storage import files


class OutOfOrderError(ValueError):
    """Raised when a run date is loaded after a later one, or before an earlier one has finished."""


@dataclass(frozen=True)
class LoadProgress:
    """Per-date status markers: empty during the load, then "finished", and possibly "restated" or "undone" later."""

    spark: SparkSession
    folder: str

    def days(self) -> Iterator[date]:
        """Return the dates whose load has started and was not rolled back, in descending order."""
        file_names = reversed(files.names(self.spark, f"{self.folder}/days", "[0-9]*"))
        return (
            run_date
            for run_date in map(date.fromisoformat, file_names)
            if self.state(run_date) != "undone"
        )

    def state(self, run_date: date) -> str:
        return files.read_text(self.spark, f"{self.folder}/days/{run_date}")

    def mark(self, run_date: date, state: str) -> None:
        if self.state(run_date) != "restated":
            files.write_text(self.spark, f"{self.folder}/days/{run_date}", state)

    def start(self, run_date: date) -> None:
        """Mark a load as started. Dates must be loaded in order, but the latest may be rerun."""
        latest_date = next(self.days(), run_date)
        if latest_date > run_date:
            raise OutOfOrderError(
                f"the warehouse is loaded up to {latest_date}; work {run_date} in as a late extract"
            )
        self.require_settled(but_for=run_date)
        self.mark(run_date, "")

    def require_settled(self, but_for: date | None = None) -> None:
        if rollback_date := self.unfinished_rollback():
            raise OutOfOrderError(
                f"the rollback from {rollback_date} on was stopped; finish it first"
            )
        if (latest_date := next(self.days(), but_for)) != but_for and not self.state(
            latest_date
        ):
            raise OutOfOrderError(
                f"the load of {latest_date} was stopped; finish it first"
            )

    def rollbacks(self) -> int:
        return len(files.names(self.spark, f"{self.folder}/rollbacks", "[0-9]*"))

    def unfinished_rollback(self) -> date | None:
        """Return the first run date covered by an interrupted rollback, if there is one."""
        marker = files.read_text(
            self.spark, f"{self.folder}/rollbacks/{self.rollbacks()}"
        )
        return date.fromisoformat(marker) if marker else None

    def start_rollback(self, from_date: date) -> None:
        files.write_text(
            self.spark,
            f"{self.folder}/rollbacks/{self.rollbacks() + 1}",
            str(from_date),
        )

    def finish_rollback(self) -> None:
        files.write_text(self.spark, f"{self.folder}/rollbacks/{self.rollbacks()}", "")
