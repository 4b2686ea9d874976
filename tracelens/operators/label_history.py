"""Labels of executions that arrive day by day.

An execution recorded as anomalous becomes normal once an identical one has
been seen as normal. Each day is compared with what is stored instead of
resolving all days again: its anomalous executions with the features known as
normal, and earlier anomalous ones with the features that are new today. Of
the stored tables only rows that today's features concern take part in more
than one join, and features are stored as a digest of 16 bytes.

Tables under the history's folder have one part per day, written once:
``executions`` (all of them, with the label they arrived with), ``normal``
(features first seen as normal that day) and ``changes``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracelens.operators.sampling import feature_key
from tracelens.streaming.batches import committed_attempts, read_batches, write_batch

KEY = StructType().add("file_name", "string").add("row_no", "long")
EXECUTIONS = StructType([*KEY]).add("response", "integer").add("features", "binary").add("arrived_on", "date")
NORMAL = StructType().add("features", "binary")
CHANGES = StructType([*KEY]).add("arrived_on", "date").add("changed_on", "date")
EPOCH = date(1970, 1, 1)


class LabelHistory:
    """The stored executions under ``folder`` and their current labels."""

    def __init__(self, folder: str):
        self.folder = folder

    def _read(self, spark: SparkSession, table: str, schema: StructType, before: int | None = None) -> DataFrame:
        return read_batches(spark, f"{self.folder}/{table}", schema, before)

    def take_in(self, day: date, arrivals: DataFrame, features: Sequence[str]) -> None:
        """Stores one day's executions (file_name, row_no, response and ``features`` without
        gaps) and the label changes that they cause. Days come in order; a day
        that was taken in completely before changes nothing."""
        spark, number = arrivals.sparkSession, (day - EPOCH).days
        done = committed_attempts(spark, f"{self.folder}/changes")
        if any(f"/batch_id={number}/" in path for path in done):
            return
        digest = F.unhex(F.substring(F.sha2(feature_key(arrivals, features), 256), 1, 32))
        today = arrivals.select("file_name", "row_no", "response", digest.alias("features"), F.lit(day).alias("arrived_on")).persist(StorageLevel.MEMORY_AND_DISK)
        known = self._read(spark, "normal", NORMAL, before=number).join(
            today.where("response IN (0, 1)").select("features").distinct(), "features", "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
        new = today.where("response = 1").select("features").distinct().join(known, "features", "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
        earlier = self._read(spark, "executions", EXECUTIONS, before=number).where("response = 0").join(new, "features", "left_semi")
        own = today.where("response = 0").join(known.unionByName(new), "features", "left_semi")
        changes = earlier.unionByName(own).select("file_name", "row_no", "arrived_on", F.lit(day).alias("changed_on"))
        write_batch(today, f"{self.folder}/executions", number)
        write_batch(new, f"{self.folder}/normal", number)
        write_batch(changes, f"{self.folder}/changes", number)  # last, so that it marks the day as complete
        for table in (new, known, today):
            table.unpersist()

    def changes(self, spark: SparkSession) -> DataFrame:
        """Executions that became normal, with the days of their arrival and change."""
        return self._read(spark, "changes", CHANGES)

    def current(self, spark: SparkSession) -> DataFrame:
        """All executions with their current labels."""
        changed = self.changes(spark).select("file_name", "row_no", F.lit(1).alias("_now"))
        stored = self._read(spark, "executions", EXECUTIONS)
        return stored.join(changed, ["file_name", "row_no"], "left").select("file_name", "row_no", F.coalesce("_now", "response").alias("response"), "arrived_on")
