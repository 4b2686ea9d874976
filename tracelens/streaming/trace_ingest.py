"""Streaming ingest of delivered trace lines, with optional scoring and hourly counts.

Lines (``file_name, line_no, captured_at, landed_at, line``) arrive in landing
files. Each micro-batch gives its lines the header of their file, from this
batch or from the ``headers`` table of earlier ones, assesses them exactly as
the batch ingest does and appends them to ``parsed``. Lines whose header has
not landed go to ``waiting``.

Redeliveries and repeated row numbers may be batches apart. Readers settle them:
of each line the earliest landed delivery counts, of each row number the
earliest valid line, and waiting lines are parsed by the header that landed
since. So every result equals the batch ingest over the lines landed so far,
whatever the batch boundaries and however often the job is stopped and
restarted. A batch reads the headers of all earlier files, but not their lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType)

from tracelens.operators import ingest
from tracelens.operators.metrics import confusion_aggregates
from tracelens.operators.models import LinearWeights, predict_class
from tracelens.streaming.batches import read_batches, write_batch

HEADER_SCHEMA = StructType([StructField("file_name", StringType()), StructField("header", StringType())])
LINE_SCHEMA = StructType([StructField("file_name", StringType()), StructField("line_no", LongType()),
                          StructField("captured_at", TimestampNTZType()), StructField("landed_at", TimestampNTZType()),
                          StructField("line", StringType())])
#: Typed values of every line; ``reason`` is null for valid rows, 'header' for headers,
#: and ``line`` is kept for bad lines only.
PARSED_SCHEMA = StructType(
    [StructField("file_name", StringType()), StructField("row_no", LongType())]
    + [StructField(c, ingest.column_type(c)) for c in (ingest.LABEL, *ingest.COUNTERS)]
    + [StructField("landed_at", TimestampNTZType()), StructField("captured_at", TimestampNTZType()),
       StructField("line_no", LongType()), StructField("reason", StringType()), StructField("line", StringType()),
       StructField("prediction", DoubleType())])


def start_of_hour(time: Column) -> Column:
    """A time without zone cut to its hour, whatever the session's time zone."""
    return time - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(time), F.extract(F.lit("SECOND"), time))


@dataclass
class TraceIngestJob:
    """Folder and options of one streaming ingest job."""

    folder: str
    weights: LinearWeights | None = None
    late_after_hours: float = 48

    def table(self, name: str) -> str:
        return f"{self.folder}/{name}"

    # -------------------------------------------------------------- one batch
    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Parse one batch of delivered lines and write its outputs."""
        batch = batch.select(*LINE_SCHEMA.fieldNames()).persist()
        known = read_batches(batch.sparkSession, self.table("headers"), HEADER_SCHEMA, before=batch_id)
        files = ingest.file_headers(batch).join(known.withColumnRenamed("header", "_known"), "file_name", "left").select(
            "file_name", "_blocks", F.col("_known").isNotNull().alias("_old"),
            F.coalesce("_known", F.when(ingest.names_columns(F.col("header")), F.col("header"))).alias("header")).persist()
        ready = files.where(F.col("header").isNotNull())
        write_batch(ready.where(~F.col("_old")).select("file_name", "header"), self.table("headers"), batch_id)
        write_batch(self.parse(batch, ready.drop("_old")), self.table("parsed"), batch_id)
        write_batch(batch.join(files.where(F.col("header").isNull()), "file_name", "left_semi"), self.table("waiting"), batch_id)
        files.unpersist()
        batch.unpersist()

    def parse(self, lines: DataFrame, headers: DataFrame) -> DataFrame:
        """Typed values, faults and (with a model) predictions of lines whose file is in ``headers``."""
        assessed = ingest.assess(ingest.with_headers(ingest.earliest_deliveries(lines), headers))
        reason = F.when(F.col("is_header"), F.lit("header")).otherwise(F.col("reason"))
        values = ingest.typed_values(assessed.withColumn("reason", reason), "reason", "line")
        if self.weights is None:
            return values.withColumn("prediction", F.lit(None).cast("double"))
        filled = {f"_f_{c}": F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)) for c in self.weights.features}
        return values.withColumns(filled).withColumn("prediction", predict_class(self.weights.margin(list(filled)))).drop(*filled)

    # ------------------------------------------------------------- the query
    def start(self, lines: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Start the stream over a streaming DataFrame of delivered lines."""
        writer = lines.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    # --------------------------------------------------------------- results
    def _lines(self, spark: SparkSession) -> DataFrame:
        """The earliest delivery of every line landed so far, parsed."""
        waiting = read_batches(spark, self.table("waiting"), LINE_SCHEMA)
        known = read_batches(spark, self.table("headers"), HEADER_SCHEMA).withColumnRenamed("header", "_known")
        headers = ingest.file_headers(waiting).join(known, "file_name", "left") \
            .select("file_name", "_blocks", F.coalesce("_known", "header").alias("header"))
        parsed = read_batches(spark, self.table("parsed"), PARSED_SCHEMA).unionByName(self.parse(waiting, headers))
        rank = F.row_number().over(Window.partitionBy("file_name", "line_no").orderBy("landed_at", "line"))
        return parsed.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")

    def _rows(self, spark: SparkSession) -> DataFrame:
        return ingest.first_rows(self._lines(spark).where(F.col("reason").isNull()))

    def typed(self, spark: SparkSession) -> DataFrame:
        """The typed trace rows landed so far."""
        return self._rows(spark).select("file_name", "row_no", ingest.LABEL, *ingest.COUNTERS, "landed_at")

    def quarantined(self, spark: SparkSession) -> DataFrame:
        """The bad lines landed so far."""
        return self._lines(spark).where(F.col("reason") != "header").select("file_name", "line_no", "reason", "line")

    def scores(self, spark: SparkSession) -> DataFrame:
        """Confusion counts of the saved model per file kind."""
        rows = self._rows(spark).where(F.col(ingest.LABEL).isNotNull())
        return rows.groupBy(ingest.file_kind(F.col("file_name")).alias("kind")).agg(
            *confusion_aggregates(F.col(ingest.LABEL).cast("double"), F.col("prediction")))

    def _on_time(self) -> Column:
        delay = F.timestamp_diff("MICROSECOND", F.col("captured_at"), F.col("landed_at"))
        return delay <= F.lit(int(self.late_after_hours * 3_600_000_000))

    def timeliness(self, spark: SparkSession) -> DataFrame:
        """Per hour of capture and label, the rows that landed in time and those that landed late."""
        on_time = self._on_time()
        return self._rows(spark).groupBy(start_of_hour(F.col("captured_at")).alias("hour"), ingest.LABEL).agg(
            F.count_if(on_time).alias("rows"), F.count_if(~on_time).alias("late_rows"))

    def hourly(self, spark: SparkSession, timeliness: DataFrame | None = None) -> DataFrame:
        """Rows per hour of capture and label, without those that landed late. A stored
        ``timeliness`` saves going through all rows again."""
        counts = self.timeliness(spark) if timeliness is None else timeliness
        return counts.where(F.col("rows") > 0).select("hour", ingest.LABEL, "rows")

    def late_rows(self, spark: SparkSession, timeliness: DataFrame | None = None) -> DataFrame:
        """How many rows landed too late for the hourly counts."""
        counts = self.timeliness(spark) if timeliness is None else timeliness
        return counts.agg(F.coalesce(F.sum("late_rows"), F.lit(0)).alias("late_rows"))


def read_landing(spark: SparkSession, landing: str, schema: StructType, max_files_per_trigger: int = 1) -> DataFrame:
    """A stream over the Parquet files of a landing folder, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing))


def load_weights(spark: SparkSession, path: str) -> LinearWeights:
    """Load a linear model stored as a ``(term, weight)`` table; 'intercept' is the intercept."""
    rows = spark.read.parquet(path).collect()
    weights = {r["term"]: r["weight"] for r in rows}
    intercept = weights.pop("intercept", 0.0)
    order = [c for c in ingest.COUNTERS if c in weights] + [t for t in weights if t not in ingest.COUNTERS]
    return LinearWeights(tuple(order), tuple(float(weights[t]) for t in order), float(intercept))


def save_weights(spark: SparkSession, weights: LinearWeights, path: str) -> None:
    """Store a linear model as a ``(term, weight)`` table (fails if ``path`` exists)."""
    weights.table(spark).write.mode("errorifexists").parquet(path)
