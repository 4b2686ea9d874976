"""Corpus jobs over the named tables of a data folder.

Each job is called as ``job(spark, data_dir)``. Token ids, shards and removed
text are returned as counts and digests, which show whether two runs agree;
the operations themselves return the real thing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm import byte_bpe, languages, main_text, mixing, periodic, phrase_index, quality, repeats, sharding, simhash, toxicity, whitening
from tracelens.sources.tables import read_table

#: Names the folder of tokenizer files in jobs that are given none.
TOKENIZER_DIR = "TOKENIZER_DIR"
SHARDS = 16
#: Weights that sources have in turn, and the size of the mix against all documents.
MIX_WEIGHTS, MIX_SHARE = (5, 2, 1), 1.5


def token_digests(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Number and digests of the token ids of every document, and of the bytes decoded from them."""
    ranks = byte_bpe.rank_file(tokenizer or os.environ[TOKENIZER_DIR])
    return byte_bpe.encoding_digests(read_table(spark, data_dir, "documents"), ranks)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in a ten-word passage of the benchmark, and the items found."""
    found = phrase_index.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document in a uniform shuffle into shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality.quality_verdicts(read_table(spark, data_dir, "documents")).drop("row")


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that repeat a string of 100 bytes from earlier in the corpus."""
    found = repeats.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = main_text.extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document, learned from three quarters of them."""
    return languages.language_predictions(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    return toxicity.toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def looped_text(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in every document of (doc_id, text), and digests of the text without their repeats."""
    found = periodic.find_runs(docs.select("doc_id", "text")).withColumn("run", periodic.strongest_run())
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "run.start", "run.length", "run.period",
                        F.floor(1000 * F.col("run.length") / F.col("run.period")).alias("exponent_milli"),
                        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
                        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 strongest components of every embedding, scaled to variance 1; a row for each component."""
    found = whitening.whiten(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    parts = F.transform("whitened", lambda value, i: F.struct((i + 1).alias("component"), value.alias("whitened"), F.get("explained", i).alias("explained")))
    return found.select("vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error", F.inline(parts)).select(
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes that weighs the sources."""
    rows = read_table(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count().alias("size"))
    return mixing.mix_sources(rows, MIX_WEIGHTS, MIX_SHARE).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
