"""Finding test passages in a training corpus with a positional inverted index.

The index holds, for every word that a test set uses, each place where the
corpus has it. A phrase of the test set is looked up by its two rarest words:
their lists, moved back by the words' offsets in the phrase, meet where the
phrase can start. Only those places are checked for the other words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelens.llm.tables import row_key, small_side, written

#: Runs of ASCII characters that belong to no word.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PHRASE_WORDS = 10
#: Stands for a text's end in the index; no word is empty.
END = ""


def words_of(text: Column) -> Column:
    """The words of a text in order, letters A-Z not yet in lower case; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def folded(word: Column) -> Column:
    """A word with A-Z in lower case; other capitals stay."""
    return F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


def phrases(items: DataFrame, item_id: str, text: str, length: int) -> DataFrame:
    """Every run of ``length`` words of each item (all words of a shorter one):
    one row (item, item_id, phrase, size, offset, word) for each word of a run.
    Equal items count once; items without words have no phrase."""
    words = (items.select(F.xxhash64(item_id, text).alias("item"), F.col(item_id).alias("item_id"), words_of(F.col(text)).alias("words"))
             .filter(F.size("words") > 0).distinct())
    size = F.least(F.lit(length), F.size("words"))
    runs = words.select("item", "item_id", size.alias("size"), "words", F.explode(F.sequence(F.lit(0), F.size("words") - size)).alias("phrase"))
    return (runs.select("item", "item_id", "phrase", "size", F.posexplode(F.slice("words", F.col("phrase") + 1, F.col("size"))).alias("offset", "word"))
            .withColumn("word", folded(F.col("word"))))


def build_index(docs: DataFrame, vocabulary: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Postings (doc, doc_id, at, term) of the words in ``vocabulary`` (column
    word) in all documents, and one posting with term 0 behind each document's
    last word. ``doc`` is a hash of id and text, so ids may be null or repeat."""
    terms = vocabulary.select("word", F.xxhash64("word").alias("term")).unionByName(
        docs.sparkSession.createDataFrame([(END, 0)], "word string, term long"))
    places = (docs.select(row_key(doc_id, text).alias("doc"), F.col(doc_id).alias("doc_id"), words_of(F.col(text)).alias("words"))
              .select("doc", "doc_id", F.posexplode(F.concat("words", F.array(F.lit(END)))).alias("at", "word")))
    places = places.withColumn("word", folded(F.col("word")))
    return written(places.join(small_side(written(terms, "phrase-terms")), "word").select("doc", "doc_id", "at", "term"), "phrase-postings")


def find_phrases(index: DataFrame, phrase_words: DataFrame, slack: int = 0) -> DataFrame:
    """Where phrases occur: rows (doc, item, item_id, phrase, start, size).

    With ``slack`` 0 the words must stand exactly as in the phrase. Otherwise a
    phrase is also found around its rarest word if each other word is at most
    ``slack`` places from where the phrase has it.
    """
    counts = index.groupBy("term").agg(F.count("*").alias("postings"))
    places = phrase_words.withColumn("term", F.xxhash64("word")).join(counts, "term")
    phrase = Window.partitionBy("item", "phrase")
    places = written(places.withColumn("found", F.count("*").over(phrase)).filter("found = size")
                     .withColumn("rank", F.row_number().over(phrase.orderBy("postings", "offset")))
                     .select("item", "item_id", "phrase", "size", "offset", "term", "rank"), "phrase-places")
    near = F.explode(F.sequence(F.lit(-slack), F.lit(slack)))
    rare = places.filter("rank <= 2").select("item", "phrase", "size", "offset", "term", "rank")
    starts = (index.join(small_side(rare), "term").withColumn("moved", near).filter("rank = 2 or moved = 0")
              .groupBy("doc", "item", "phrase", "size", (F.col("at") - F.col("offset") + F.col("moved")).alias("start"))
              .agg(F.count_distinct("rank").alias("lists")).filter(f"lists = least(2, size) and start >= -{slack}"))
    starts = written(starts.select("doc", "item", "phrase", "start"), "phrase-starts")
    expected = (starts.join(small_side(places), ["item", "phrase"]).withColumn("moved", near).filter("rank > 1 or moved = 0")
                .withColumn("at", (F.col("start") + F.col("offset") + F.col("moved")).cast("int")))
    there = index.filter("term <> 0").join(small_side(written(starts.select("doc").distinct(), "phrase-documents")), "doc", "left_semi")
    return (expected.join(there.select("doc", "at", "term"), ["doc", "at", "term"])
            .groupBy("doc", "item", "item_id", "phrase", "start", "size").agg(F.count_distinct("offset").alias("met"))
            .filter("met = size").drop("met"))


def covered_words(found: DataFrame) -> DataFrame:
    """Per document with phrases: n_hit, the words inside any of them, and
    items, the sorted ids (as strings) of the items they come from."""
    found = found.withColumn("item_id", F.coalesce(F.col("item_id").cast("string"), F.lit("")))
    before = Window.partitionBy("doc").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    stretches = found.groupBy("doc", "start").agg(F.max(F.col("start") + F.col("size")).alias("end"), F.collect_set("item_id").alias("ids"))
    stretches = stretches.withColumn("done", F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))))
    return stretches.groupBy("doc").agg(F.sum(F.greatest(F.col("end") - F.col("done"), F.lit(0))).alias("n_hit"),
                                        F.array_sort(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("items"))


def contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", length: int = PHRASE_WORDS) -> DataFrame:
    """Per document: n_words, n_hit (words inside a phrase of an item), n_items
    and items (ids of the items found, as sorted strings), contaminated.

    Every row of ``docs`` gives one row, also if its id is null or repeated.
    Null texts have no words and are clean. An item without an id marks words,
    counts as one item and is listed as an empty string.
    """
    phrase_words = written(phrases(items, item_id, item_text, length), "phrases")
    index = build_index(docs, phrase_words.select("word").distinct(), doc_id, text)
    hits = written(covered_words(find_phrases(index, phrase_words)), "phrase-hits")
    documents = index.filter("term = 0").select("doc", F.col("doc_id").alias(doc_id), F.col("at").cast("long").alias("n_words"))
    return documents.join(small_side(hits), "doc", "left").select(
        doc_id, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.greatest(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"))


def clean_documents(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                    item_text: str = "text", length: int = PHRASE_WORDS) -> DataFrame:
    """The rows of ``docs`` without a phrase of an item, unchanged."""
    phrase_words = written(phrases(items, item_id, item_text, length), "phrases")
    index = build_index(docs, phrase_words.select("word").distinct(), doc_id, text)
    hit = written(find_phrases(index, phrase_words).select("doc").distinct(), "phrase-hits")
    return docs.join(small_side(hit), row_key(doc_id, text) == hit.doc, "left_anti")
