"""Languages of documents, which may mix several.

A document's character n-grams are read as drawn from a mixture of languages,
whose n-gram frequencies are learned from labelled documents. Expectation
maximisation finds the proportions, and a language belongs to the document
only if it makes the n-grams so much likelier that a penalty is outweighed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
NGRAM, BUCKETS = 3, 1 << 15
ROUNDS = 12
#: Log-likelihood that a further language must add, times the logarithm of the number of n-grams.
PENALTY = 2.0


def ngrams(text: str) -> np.ndarray:
    """Hashed n-grams of a text's bytes in lower case, with a space at either end."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    value = np.zeros(len(data) - NGRAM + 1, np.uint32)
    for i in range(NGRAM):
        value = value * np.uint32(0x01000193) + data[i: i + len(value)]
    return (value * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def has_letter(text: str | None) -> bool:
    return any(c.isalpha() for c in text or "")


class LanguageMixture:
    """N-gram frequencies of each language, and proportions of a text."""

    def __init__(self, names: list[str], counts: np.ndarray):
        self.names = names
        smooth = counts + 0.1
        self.log = np.log(smooth / smooth.sum(axis=1, keepdims=True))

    def proportions(self, text: str | None) -> list[tuple[str, float]]:
        """Languages of a text with their shares, largest first; none without letters."""
        if not self.names or not has_letter(text):
            return []
        seen, times = np.unique(ngrams(text), return_counts=True)
        log, size = self.log[:, seen], times.sum()
        alone = log @ times
        order = [int(np.argmax(alone))]
        penalty = PENALTY * np.log(size + 1)
        share, best = self._fit(log, times)
        if best - alone[order[0]] <= penalty:
            return [(self.names[order[0]], float(share[order[0]]))]
        chosen, reached = order, alone[order[0]]
        shares = np.ones(1)
        for language in np.argsort(-share, kind="stable"):
            if language not in chosen:
                wider = [*chosen, int(language)]
                fitted, found = self._fit(log[wider], times)
                if found - reached <= penalty:
                    break
                chosen, shares, reached = wider, fitted, found
        return sorted(((self.names[i], float(s)) for i, s in zip(chosen, shares)), key=lambda x: (-x[1], x[0]))

    @staticmethod
    def _fit(log: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, float]:
        """Proportions by expectation maximisation, and their log-likelihood."""
        top = log.max(axis=0)
        likely = np.exp(log - top)
        share = np.full(len(log), 1 / len(log))
        for _ in range(ROUNDS):
            share = share * (likely @ (times / (share @ likely))) / times.sum()
        return share, float(times @ (np.log(share @ likely) + top))


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageMixture:
    """N-gram counts of all rows of ``labelled`` by language; rows without a
    text or language are left out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for body, name in zip(batch.column("text"), batch.column("lang").to_pylist()):
                sums.setdefault(name, np.zeros(BUCKETS, np.int64))
                sums[name] += np.bincount(ngrams(body.as_py()), minlength=BUCKETS)
        for name, counts in sums.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])],
                                             names=["lang", "bucket", "n"])

    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    found = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(found["lang"].unique())
    counts = np.zeros((len(names), BUCKETS))
    counts[np.searchsorted(names, found["lang"].to_numpy(str)) if names else [], found["bucket"].to_numpy(int)] = found["n"]
    return LanguageMixture(names, counts)


def detect_languages(docs: DataFrame, model: LanguageMixture, text: str = "text", out: str = "languages") -> DataFrame:
    """``docs`` without column ``text`` but with ``languages`` (array of lang
    and share, largest share first; empty for texts without letters)."""
    kept = [c for c in docs.columns if c not in (text, out)]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"lang": name, "share": share} for name, share in shared.value.proportions(t.as_py())] for t in batch.column(text)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found, kind)], names=[*kept, out])

    shape = docs.select(*kept, F.lit(None).cast("array<struct<lang: string, share: double>>").alias(out)).schema
    return docs.select(*kept, text).mapInArrow(detect, shape)


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document is kept from learning, decided by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def language_predictions(docs: DataFrame, folds: int = 4, fold: int = 2) -> DataFrame:
    """Learns from all documents outside one fold and predicts the main
    language of every document: held_out, lang_pred and its share as score.
    Texts without letters are ``und`` with score 0."""
    model = learn_languages(docs.filter(~held_out("doc_id", folds, fold)))
    found = detect_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out("doc_id", folds, fold).alias("held_out"), F.coalesce(F.get("languages", F.lit(0)).lang, F.lit(UNKNOWN)).alias("lang_pred"),
                        F.coalesce(F.get("languages", F.lit(0)).share, F.lit(0.0)).alias("score"))
