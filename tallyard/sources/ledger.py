"""Track a job's completed load dates so that no load is repeated or silently skipped."""

from __future__ import annotations

import datetime
from collections.abc import Iterator, Mapping

from pyspark.sql import SparkSession

from tallyard.sources.storage import list_paths, make_folder


class LateLoadError(ValueError):
    """Raised when input arrives for a date on or before the last completed load date."""


class LoadLedger:
    """Records each completed load as an empty marker folder named after its date and input size.

    ``afresh`` starts a new ``generation`` with no completed loads.
    """

    def __init__(self, spark: SparkSession, folder: str, afresh: bool = False):
        self.spark = spark
        generations = [
            int(path.rpartition("/")[2]) for path in list_paths(spark, folder, "[0-9]*")
        ]
        self.generation = max(generations, default=0) + afresh
        self._folder = f"{folder}/{self.generation}"
        make_folder(spark, self._folder)

    def finished(self) -> dict[datetime.date, int]:
        """Return the recorded input size of each completed load, keyed by date."""
        markers = (
            path.rpartition("/")[2].split("_")
            for path in list_paths(self.spark, self._folder, "*_*")
        )
        return {datetime.date.fromisoformat(day): int(size) for day, size in markers}

    def due(self, input_sizes: Mapping[datetime.date, int]) -> Iterator[datetime.date]:
        """Yield pending load dates, oldest first. Each is marked complete when the caller advances the iterator.

        ``input_sizes`` maps each date to its current row or byte count. If any date on or before the last
        completed one is new or has changed, nothing is loaded and a ``LateLoadError`` lists those dates.
        """
        completed_sizes = self.finished()
        last_completed = max(completed_sizes, default=datetime.date.min)
        pending_dates = sorted(
            day for day, size in input_sizes.items() if completed_sizes.get(day) != size
        )
        if late_dates := [
            day.isoformat() for day in pending_dates if day <= last_completed
        ]:
            raise LateLoadError(
                f"input for {', '.join(late_dates)} landed after the load of {last_completed}; rebuild to take it in"
            )
        for day in pending_dates:
            yield day
            make_folder(self.spark, f"{self._folder}/{day}_{input_sizes[day]}")
