"""Resumable backfill job that scores historical trips and writes them to the lake one month at a time."""

import logging
import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, lit

from tripsieve.forest.model import Forest
from tripsieve.functions.times import month_start
from tripsieve.operators import detection, validation
from tripsieve.schema import SCORED_TRIP_SCHEMA, Schema
from tripsieve.sources import folders, lake, splits
from tripsieve.streaming.runs import run_concurrently

log = logging.getLogger(__name__)

HISTORY_SCHEMA: Schema = {
    "row_id": "bigint",
    **SCORED_TRIP_SCHEMA,
    "pickup_month": "date",
}

_FINISHED_MARKER = "finished"
_NULL_MONTH_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Backfill:
    """Backfills a lake partitioned by month and payment type, with per-month rejects and status markers.

    Months are identified by their first day, e.g. ``2025-01-01``.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._spark = spark
        self.lake_path = f"{base_path}/lake"
        self.rejects_path = f"{base_path}/rejects"
        self._ledger_path = f"{base_path}/months"

    def read(self) -> DataFrame:
        return lake.read(self._spark, self.lake_path, HISTORY_SCHEMA)

    def pending_months(self, trips: DataFrame) -> list[str]:
        """Return the pickup months not yet marked as finished, oldest first."""
        months = (
            trips.select(month_start(col("pickup_datetime")).cast("string"))
            .dropna()
            .distinct()
            .collect()
        )
        return sorted(
            month
            for (month,) in months
            if folders.read_text(self._spark, self._note(month)) != _FINISHED_MARKER
        )

    def run(
        self, trips: DataFrame, forest: Forest, max_months: int | None = None
    ) -> list[str]:
        """Score all pending months, or the oldest ``max_months``, and return the months processed.

        Trips with a null pickup time have no month, so their rejects partition is overwritten on every run.
        """
        self._write_rejects(
            trips.filter("pickup_datetime IS NULL"), _NULL_MONTH_PARTITION
        )
        months = self.pending_months(trips)[:max_months]
        self.write_months(trips, forest, months)
        return months

    def write_months(
        self, trips: DataFrame, forest: Forest, months: Sequence[str]
    ) -> None:
        """Overwrite each month's trips and rejects, marking it as finished before starting the next."""
        if not all(
            re.fullmatch(r"\+?\d{4,}-(0[1-9]|1[0-2])-01", month) for month in months
        ):
            raise ValueError(
                f"Name each month by its first day, as in 2025-01-01, not {months}"
            )
        for month in months:
            # Mark the month as in progress so the next run retries it if this one is interrupted.
            folders.write_text(self._spark, self._note(month), "begun")
            # A plain range predicate lets the scan skip files from other months.
            start, end = (
                add_months(lit(month).cast("date"), offset).cast("timestamp_ntz")
                for offset in (0, 1)
            )
            month_df = trips.filter(
                (col("pickup_datetime") >= start) & (col("pickup_datetime") < end)
            )
            write_tasks = partial(self._write_trips, month_df, forest, month), partial(
                self._write_rejects, month_df, month
            )
            run_concurrently(self._spark, write_tasks)
            folders.write_text(self._spark, self._note(month), _FINISHED_MARKER)
            log.info("Finished %s", month)

    def _write_trips(self, trips: DataFrame, forest: Forest, month: str) -> None:
        scored_df = detection.score_trips(
            splits.spread(validation.filter_valid_trips(trips), ["row_id"]), forest
        )
        writer = lake.create_writer(
            scored_df.select("row_id", *SCORED_TRIP_SCHEMA)
        ).option("partitionOverwriteMode", "static")
        writer.save(f"{self.lake_path}/pickup_month={month}", mode="overwrite")

    def _write_rejects(self, trips: DataFrame, month: str) -> None:
        validation.filter_invalid_trips(trips).write.parquet(
            f"{self.rejects_path}/pickup_month={month}", mode="overwrite"
        )

    def _note(self, month: str) -> str:
        return f"{self._ledger_path}/{month}"
