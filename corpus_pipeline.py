"""From raw documents to token ids: the stages of a training corpus.

Each stage takes (spark, docs, data_dir), where docs has the columns of the
documents table, and returns the documents it keeps in the same form; the last
one returns token ids. ``run`` writes each stage's result to the shared job
folder and hands it to the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm import byte_bpe, phrase_index, quality, repeats, simhash
from tracelens.llm.jobs import TOKENIZER_DIR
from tracelens.llm.tables import written
from tracelens.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the documents that pass the quality rules."""
    return quality.passing_documents(docs).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return simhash.near_duplicate_groups(docs.select(*COLUMNS), carry=True).filter("first").select(*COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has; a document that was nothing else goes."""
    found = repeats.remove_repeats(docs.select(*COLUMNS), whole_characters=True)
    found = found.filter("n_removed = 0 or octet_length(kept) > 0").withColumn("text", F.col("kept").cast("string"))
    return found.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the documents without a passage of the benchmark."""
    return phrase_index.clean_documents(docs, read_table(spark, data_dir, "benchmark")).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document."""
    return byte_bpe.encode_texts(docs.select("doc_id", "text"), byte_bpe.rank_file(os.environ[TOKENIZER_DIR])).select("doc_id", "token_ids")


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark passages", drop_benchmark_passages),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, applied to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
