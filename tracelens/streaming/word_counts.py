"""Running word counts over a stream of text lines.

The counts live in Spark's streaming state store (checkpointed with the
query), so a restart continues them without reading a line twice. Each
micro-batch emits the words it changed with their new running totals
(update mode); the sink stores those rows per batch, and the current count of
a word is its latest (largest) total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tracelens.operators.text import words
from tracelens.streaming.batches import read_batches, write_batch

UPDATES_SCHEMA = StructType([StructField("word", StringType()), StructField("count", LongType())])


def start_word_counts(lines: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start counting non-empty space-separated tokens of a streaming ``line`` column."""
    counts = words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{folder}/updates", batch_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The latest running count of every word seen so far."""
    updates = read_batches(spark, f"{folder}/updates", UPDATES_SCHEMA)
    return updates.groupBy("word").agg(F.max("count").alias("count"))
