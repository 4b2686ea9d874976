"""Typed traces from delivered raw CSV lines.

Input: one row per delivered line (``file_name, line_no, captured_at,
landed_at, line``), in any order, with redeliveries and repeats. Each file is
parsed by its own header, the file's line with the smallest ``line_no``
(first field empty, then column names). Column names are canonicalised
(lower case, '.' to '_'), so ``Temp_C`` and ``net.tx_bytes`` land in
``temp_c`` and ``net_tx_bytes``.

Per line: a trailing carriage return is removed and every field is trimmed
of spaces; ``''`` and ``NA`` are null. A line equal to its header (a repeated
header) is dropped. Any other line is data: its first field is the row
number, the rest map to the header's names. A data line is quarantined with
a reason when its field count differs from the header's ('field_count') or a
non-null field is not a number of its column's kind ('not_numeric'; decimals
for cpu_ms, mem_kb and temp_c, where ``nan`` counts as a number,
integers elsewhere, and the row number must be present).

Deliveries: each (file, line_no) is assessed in its earliest landed delivery;
each (file, row number) appears once in the typed table, from its earliest
landed valid line.

Everything is column expressions over arrays plus three aggregations (the
earliest delivery per line, the header per file, the earliest line per row);
lines are dealt out by file and block of line numbers, so a file holding a
large share of all lines is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType

from tracelens.functions.numeric import DECIMAL_PATTERN, INTEGER_PATTERN

# The counters a typed trace row carries, in output order.
COUNTERS = ("n_syscall", "n_malloc", "n_free", "stack_depth", "cpu_ms", "irq_count", "mem_kb", "n_lock",
            "retry_count", "ctx_switches", "page_faults", "net_tx_bytes", "net_rx_bytes", "temp_c",
            "wd_kicks", "queue_len")
LABEL = "response"
# Counters holding decimals; all other columns hold integers.
DECIMAL_COLUMNS = ("cpu_ms", "mem_kb", "temp_c")
# Integer counters wide enough to need 64 bits.
BIGINT_COLUMNS = ("net_tx_bytes", "net_rx_bytes")
NULL_TOKENS = ("", "NA")
# Line numbers that are parsed together.
BLOCK = 4096


def file_kind(file_name: Column) -> Column:
    """'bug' when the file name's last path part starts with 'bug_', else 'normal'."""
    base = F.element_at(F.split(file_name, "/"), -1)
    return F.when(base.startswith("bug_"), F.lit("bug")).otherwise(F.lit("normal"))


#: Counters and the label stored as 32-bit integers.
INT_COLUMNS = tuple(c for c in (LABEL, *COUNTERS) if c not in DECIMAL_COLUMNS and c not in BIGINT_COLUMNS)


def _integer_ok(f: Column, kind: str) -> Column:
    """Whether a field is an integer that fits its column."""
    return f.rlike(INTEGER_PATTERN) & f.try_cast(kind).isNotNull()


def column_type(name: str) -> DataType:
    if name in DECIMAL_COLUMNS:
        return DoubleType()
    if name in BIGINT_COLUMNS:
        return LongType()
    return IntegerType()


def canonical_name(c: Column) -> Column:
    """Lower case, '.' replaced by '_'."""
    return F.lower(F.regexp_replace(c, r"\.", "_"))


def without_cr(c: Column) -> Column:
    return F.regexp_replace(c, "\r$", "")


def clean_fields(c: Column) -> Column:
    """Fields of a line: trailing CR removed, split on every comma, each trimmed."""
    return F.transform(F.split(without_cr(c), ",", -1), lambda f: F.trim(f))


def header_names(header_fields: Column) -> Column:
    """Canonical column names after the first (row-number) field."""
    return F.transform(F.slice(header_fields, 2, 1 << 30), canonical_name)


def _is_null_token(f: Column) -> Column:
    return f.isin(*NULL_TOKENS)


def _decimal_ok(f: Column) -> Column:
    """Whether a field is ``nan`` or a decimal within the range of a double."""
    return (F.lower(f) == "nan") | f.rlike(DECIMAL_PATTERN) & (F.abs(f.try_cast("double")) < F.lit(float("inf")))


def _block() -> Column:
    return F.floor(F.col("line_no") / F.lit(BLOCK))


def earliest_deliveries(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): its earliest landed delivery, with its ``_block``.

    Lines are dealt out by file and block, which is also how their headers reach
    them, so the text is shuffled once.
    """
    dealt = lines.select("file_name", "line_no", "captured_at", "landed_at", "line", _block().alias("_block")) \
        .repartition("file_name", "_block")
    rank = F.row_number().over(Window.partitionBy("file_name", "_block", "line_no").orderBy("landed_at", "line"))
    return dealt.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def file_headers(lines: DataFrame) -> DataFrame:
    """Per file: ``header`` (its smallest-line_no line, CR removed) and the ``_blocks`` it has."""
    first = F.min_by(F.col("line"), F.struct("line_no", "landed_at", "line"))
    return lines.groupBy("file_name").agg(without_cr(first).alias("header"), F.collect_set(_block()).alias("_blocks"))


def names_columns(line: Column) -> Column:
    """Whether a line can be a header: no row number, and a name in every other field."""
    fields = clean_fields(line)
    named = F.forall(F.slice(fields, 2, 1 << 30), lambda f: ~(_is_null_token(f) | _decimal_ok(f)))
    return fields[0].isin("", '""') & (F.size(fields) > 1) & named


def header_layout(headers: DataFrame) -> DataFrame:
    """Per file, everything parsing needs from its ``header`` text, computed once per
    file: cleaned header fields, which columns hold decimals, and for every
    output column the 1-based position of its field in a data line (0 when
    the file lacks it; a repeated name keeps its first position)."""
    hfields = clean_fields(F.col("header"))
    with_fields = headers.select("*", hfields.alias("_hfields"))
    names = header_names(F.col("_hfields"))
    layout = with_fields.select("*", names.alias("_names"))
    return layout.select(
        "*", F.transform("_names", lambda n: F.when(n.isin(*DECIMAL_COLUMNS), "decimal").when(
            n.isin(*INT_COLUMNS), "int").otherwise("bigint")).alias("_kinds"),
        *[(F.array_position("_names", F.lit(c)) + F.when(F.array_contains("_names", F.lit(c)), 1).otherwise(0))
          .cast("int").alias(f"_p_{c}") for c in (LABEL, *COUNTERS)]).drop("_names")


def assess(with_layout: DataFrame) -> DataFrame:
    """Give each line (with its file's ``header_layout`` columns) an assessment.

    Adds ``fields``, ``is_header`` and ``reason`` (null for a valid data line
    or a repeated header); keeps the layout's position columns.
    """
    staged = with_layout.select("*", clean_fields(F.col("line")).alias("fields"))
    values = F.slice(F.col("fields"), 2, 1 << 30)
    value_ok = F.zip_with(values, F.col("_kinds"), lambda f, kind: _is_null_token(f) | F.when(kind == "decimal", _decimal_ok(f))
                          .when(kind == "int", _integer_ok(f, "int")).otherwise(_integer_ok(f, "bigint")))
    row_no_ok = _integer_ok(F.col("fields")[0], "bigint")
    is_header = F.col("fields") == F.col("_hfields")
    count_ok = F.size("fields") == F.size("_hfields")
    all_ok = F.forall(value_ok, lambda ok: F.coalesce(ok, F.lit(False))) & row_no_ok
    reason = (F.when(is_header, F.lit(None).cast("string"))
               .when(~count_ok, F.lit("field_count"))
               .when(~all_ok, F.lit("not_numeric")))
    positions = [f"_p_{c}" for c in (LABEL, *COUNTERS)]
    return staged.select("file_name", "line_no", "captured_at", "landed_at", "line", "header", "fields",
                         *positions, is_header.alias("is_header"), reason.alias("reason"))


def with_headers(firsts: DataFrame, headers: DataFrame) -> DataFrame:
    """Attach each file's header layout to its earliest deliveries, block by block, so
    that a long file spreads over many tasks. Files without a header are dropped."""
    layouts = header_layout(headers).withColumn("_block", F.explode("_blocks")).drop("_blocks")
    return firsts.join(layouts, ["file_name", "_block"]).drop("_block")


def assessed_lines(lines: DataFrame) -> DataFrame:
    """Earliest deliveries of every line, assessed against their file's header."""
    return assess(with_headers(earliest_deliveries(lines), file_headers(lines)))


def quarantine(assessed: DataFrame) -> DataFrame:
    """Bad lines: ``file_name, line_no, reason, line`` (raw text)."""
    return assessed.where(~F.col("is_header") & F.col("reason").isNotNull()) \
                 .select("file_name", "line_no", "reason", "line")


def typed_values(assessed: DataFrame, *extra: str) -> DataFrame:
    """Row number, label and counters of each line as numbers, with both times, ``line_no``
    and the columns named in ``extra``. Each value is looked up at the position that its
    file's layout gives."""
    def value(name: str) -> Column:
        text = F.get("fields", F.col(f"_p_{name}") - 1)
        for token in NULL_TOKENS:
            text = F.nullif(text, F.lit(token))
        return text.try_cast(column_type(name)).alias(name)

    return assessed.select("file_name", F.col("fields")[0].try_cast("bigint").alias("row_no"), value(LABEL),
                           *[value(c) for c in COUNTERS], "landed_at", "captured_at", "line_no", *extra)


def first_rows(rows: DataFrame) -> DataFrame:
    """One of the valid rows with the same (file_name, row_no): the earliest landed, then the smallest line_no."""
    first = F.row_number().over(Window.partitionBy("file_name", "row_no").orderBy("landed_at", "line_no"))
    return rows.withColumn("_first", first).where(F.col("_first") == 1).drop("_first")


def is_valid() -> Column:
    """Whether an assessed line is a valid data line."""
    return ~F.col("is_header") & F.col("reason").isNull()


def typed_rows(values: DataFrame) -> DataFrame:
    """Typed trace rows from the ``typed_values`` of valid data lines, one per (file_name, row_no)."""
    return first_rows(values).select("file_name", "row_no", LABEL, *COUNTERS, "landed_at")


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every line's typed values and assessment; its text is kept only if it is bad."""
    assessed = assessed_lines(lines).withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    return typed_values(assessed, "is_header", "reason", "line")


def ingest(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(typed, quarantined)`` from delivered lines."""
    assessed = assessed_lines(lines)
    return typed_rows(typed_values(assessed.where(is_valid()))), quarantine(assessed)


def layout_catalog(lines: DataFrame) -> DataFrame:
    """Per file: header text, its column names as given (trimmed, case kept), their
    number, how many files share exactly this header, and distinct deliveries."""
    per_file = lines.groupBy("file_name").agg(
        without_cr(F.min_by(F.col("line"), F.struct("line_no", "landed_at", "line"))).alias("header"),
        F.count_distinct("landed_at").alias("deliveries"))
    cols = F.slice(F.transform(F.split(F.col("header"), ",", -1), lambda f: F.trim(f)), 2, 1 << 30)
    shared = per_file.groupBy("header").agg(F.count(F.lit(1)).alias("layout_files"))
    catalog = per_file.join(shared, "header")
    return catalog.select("file_name", "header", cols.alias("columns"), F.size(cols).alias("n_columns"),
                          "layout_files", "deliveries")


def schema_drift(lines: DataFrame) -> DataFrame:
    """Per canonical counter name: raw spellings, files and layouts carrying it,
    and the smallest and largest 1-based position in those headers."""
    per_file = lines.groupBy("file_name").agg(
        without_cr(F.min_by(F.col("line"), F.struct("line_no", "landed_at", "line"))).alias("header"))
    names = per_file.select("file_name", "header", F.posexplode(
        F.slice(F.transform(F.split(F.col("header"), ",", -1), lambda f: F.trim(f)), 2, 1 << 30)).alias("pos", "raw"))
    return names.groupBy(canonical_name(F.col("raw")).alias("canonical")).agg(
        F.sort_array(F.collect_set("raw")).alias("spellings"),
        F.count_distinct("file_name").alias("files"),
        F.count_distinct("header").alias("layouts"),
        (F.min("pos") + 1).cast("int").alias("position_min"),
        (F.max("pos") + 1).cast("int").alias("position_max"))


def delivery_audit(lines: DataFrame) -> DataFrame:
    """Per file: distinct lines, deliveries, exact repeated rows, first landing,
    delay from capture in hours and whether it exceeds a day."""
    distinct_rows = lines.distinct().groupBy("file_name").agg(F.count(F.lit(1)).alias("_distinct"))
    per_file = lines.groupBy("file_name").agg(
        F.count_distinct("line_no").alias("lines"), F.count_distinct("landed_at").alias("deliveries"),
        F.count(F.lit(1)).alias("_rows"), F.min("landed_at").alias("first_landed"),
        F.min("captured_at").alias("_captured"))
    joined = per_file.join(distinct_rows, "file_name")
    delay = F.timestamp_diff("MICROSECOND", F.col("_captured"), F.col("first_landed")) / F.lit(3_600_000_000.0)
    return joined.select("file_name", "lines", "deliveries",
                         (F.col("_rows") - F.col("_distinct")).alias("repeated_rows"), "first_landed",
                         delay.alias("delay_hours"), (delay > 24).alias("late"))
