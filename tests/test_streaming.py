"""Streaming jobs end where the batch jobs do, across stops, restarts and re-run batches."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import row_multiset
from tracelens.operators import impute, ingest, text
from tracelens.operators.metrics import confusion_aggregates
from tracelens.operators.models import LinearWeights, score_logistic
from tracelens.sources.tables import read_table
from tracelens.streaming import trace_ingest, word_counts


def land_in_parts(lines, landing, parts):
    days = [r[0] for r in lines.select(F.to_date("landed_at")).distinct().orderBy(1).collect()]
    size = -(-len(days) // parts)
    for i in range(parts):
        for day in days[i * size:(i + 1) * size]:
            lines.where(F.to_date("landed_at") == day).coalesce(1).write.mode("append").parquet(landing)
        yield


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_trace_stream_equals_batch_ingest_after_restarts(spark, data_root, scale, tmp_path):
    lines = read_table(spark, f"{data_root}/{scale}", "trace_file_lines")
    weights = LinearWeights(ingest.COUNTERS, tuple([0.01] * 8 + [-0.1] * 8))
    job = trace_ingest.TraceIngestJob(str(tmp_path / "job"), weights=weights)
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    for _ in land_in_parts(lines, landing, 3):
        stream = trace_ingest.read_landing(spark, landing, lines.schema, max_files_per_trigger=2)
        job.start(stream, checkpoint).awaitTermination()
    assert_equals_batch(spark, job, lines, weights)


def assert_equals_batch(spark, job, lines, weights):
    """Rows, quarantine, scores and hourly counts of the stream, against the batch ingest."""
    typed, quarantine = ingest.ingest(lines)
    same_rows(job.typed(spark), typed)
    same_rows(job.quarantined(spark), quarantine)
    filled = impute.fill_zero(typed.where("response is not null"), list(ingest.COUNTERS))
    scored = score_logistic(filled, weights).withColumn("kind", ingest.file_kind(F.col("file_name")))
    same_rows(job.scores(spark), scored.groupBy("kind").agg(*confusion_aggregates(F.col("response"), F.col("prediction"))))

    rows = ingest.first_rows(ingest.typed_values(ingest.assessed_lines(lines).where("not is_header and reason is null"))).collect()
    on_time = [(r.captured_at.replace(minute=0, second=0, microsecond=0), r.response) for r in rows
               if r.landed_at - r.captured_at <= timedelta(hours=48)]
    assert {(r.hour, r.response): r["rows"] for r in job.hourly(spark).collect()} == Counter(on_time)
    assert job.late_rows(spark).first()[0] == len(rows) - len(on_time)


def same_rows(got, expected):
    assert row_multiset(got.collect()) == row_multiset(expected.select(*got.columns).collect())


def test_late_header_and_repeated_row_numbers_under_another_time_zone(spark, tmp_path):
    def delivery(file_name, hour, *lines):
        return [(file_name, no, datetime(2024, 3, 10, 1, 30), datetime(2024, 3, 10, hour), line) for no, line in lines]

    batches = [
        delivery("a/bug_1.csv", 3, (2, "1,0,5"), (3, "2,1,x"), (4, ",1,7")),
        delivery("a/bug_1.csv", 4, (1, ",response,n_syscall"), (5, "1,1,6"), (6, "3,1,9\r")) + delivery("b.csv", 4, (1, "1,2"), (2, "3")),
        delivery("a/bug_1.csv", 5, (7, "3,0,1"), (2, "1,1,1"), (8, ",response,n_syscall"), (9, "4,1,99999999999")),
    ]
    frames = [spark.createDataFrame(rows, trace_ingest.LINE_SCHEMA) for rows in batches]
    weights = LinearWeights(ingest.COUNTERS, tuple([0.01] * 16))
    job = trace_ingest.TraceIngestJob(str(tmp_path), weights=weights)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for i, frame in enumerate(frames):
            job.process_batch(frame, i)
        assert {(r.row_no, r.n_syscall) for r in job.typed(spark).collect()} == {(1, 5), (3, 9)}
        assert_equals_batch(spark, job, frames[0].union(frames[1]).union(frames[2]), weights)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_word_count_stream_equals_batch_counts(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "log_lines")
    landing, folder, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    half = lines.agg(F.percentile_approx("line_no", 0.5)).first()[0]
    for part in (lines.where(F.col("line_no") <= half), lines.where(F.col("line_no") > half)):
        part.write.mode("append").parquet(landing)
        stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        word_counts.start_word_counts(stream, folder, checkpoint).awaitTermination()
    got = word_counts.current_word_counts(spark, folder)
    expected = text.word_counts(lines)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_replayed_batches_count_once(spark, sf001, tmp_path):
    # A batch replayed after a crash gets the same input again; it must not
    # add rows, whichever of its attempts readers pick.
    lines = read_table(spark, sf001, "trace_file_lines")
    cut = lines.agg(F.percentile_approx(F.unix_micros(F.col("landed_at").cast("timestamp")), 0.5)).first()[0]
    first = lines.where(F.unix_micros(F.col("landed_at").cast("timestamp")) <= cut)
    second = lines.where(F.unix_micros(F.col("landed_at").cast("timestamp")) > cut)
    weights = LinearWeights(ingest.COUNTERS, tuple([0.01] * 16))
    job = trace_ingest.TraceIngestJob(str(tmp_path / "job"), weights=weights)
    job.process_batch(first, 0)
    job.process_batch(second, 1)
    once = sorted(job.scores(spark).collect())
    job.process_batch(first, 0)
    job.process_batch(second, 1)
    typed_batch, _ = ingest.ingest(lines)
    got = job.typed(spark)
    assert got.count() == typed_batch.count()
    assert got.exceptAll(typed_batch.select(*got.columns)).count() == 0
    assert sorted(job.scores(spark).collect()) == once


def test_hours_and_late_rows_follow_from_one_stored_pass(spark, tmp_path):
    captured = datetime(2024, 3, 10, 1, 30)
    lines = [(1, 1, ",response,n_syscall"), (2, 1, "1,0,5"), (3, 48, "2,0,6"), (4, 49, "3,0,7"), (5, 49, "4,1,7")]
    rows = [("a.csv", no, captured, captured + timedelta(hours=delay), line) for no, delay, line in lines]
    job = trace_ingest.TraceIngestJob(str(tmp_path))
    job.process_batch(spark.createDataFrame(rows, trace_ingest.LINE_SCHEMA), 0)
    timeliness = spark.createDataFrame(job.timeliness(spark).collect(), "hour timestamp_ntz, response int, rows long, late_rows long")
    assert [tuple(r) for r in job.hourly(spark, timeliness).collect()] == [(datetime(2024, 3, 10, 1), 0, 2)]
    assert job.late_rows(spark, timeliness).first()[0] == 2
