"""Toxic documents by a small convolutional network, trained in numpy.

Words are hashed to embeddings, each the sum of one for the word and one for
its beginning, which inflected and compound words share; filters over one, two and three words give a
response at each place of a text, of which the largest counts, so a single
insult in a long text is enough. What response is too much is settled
separately for each language, on all labelled documents that the training
hasn't seen, whatever their length. A document's language is taken from its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.llm.languages import held_out
from tracelens.llm.tables import written

BUCKETS, SIZE = 1 << 16, 12
WIDTHS, FILTERS = (1, 2, 3), 6
EPOCHS, BATCH, RATE = 4, 64, 0.02
#: Labelled documents to learn from at most.
LEARN_DOCUMENTS = 12_000
#: Documents a word must be in to be learned; others stay neutral.
LEAST_DOCUMENTS = 3
#: One in so many labelled documents is never learned from, so that some are left for the
#: thresholds; a language with fewer of them than SETTLE_DOCUMENTS shares the common one.
SETTLE_EVERY, SETTLE_DOCUMENTS = 4, 40
#: Logits are counted in steps of 1 / STEPS, up to LIMIT either way.
STEPS, LIMIT = 64, 50
WORDS = re.compile(rb"[a-z0-9\x80-\xff]+")
#: Bytes of a word's beginning; a word that isn't longer has no beginning of its own.
STEM = 6


def word_buckets(text: str | None) -> np.ndarray:
    """Hashed words in the first row and hashed beginnings in the second, with
    two empty words (bucket 0) at either end."""
    words = WORDS.findall((text or "").lower().encode())
    out = np.zeros((2, len(words) + 4), np.int32)
    out[0, 2:-2] = np.fromiter(map(crc32, words), np.uint32, len(words)) % (BUCKETS - 1) + 1
    stems = np.fromiter((crc32(w[:STEM], 1) if len(w) > STEM else 0 for w in words), np.uint32, len(words))
    out[1, 2:-2] = np.where(stems > 0, stems % (BUCKETS - 1) + 1, 0)
    return out


class ToxicityModel:
    """The network and word frequencies by language."""

    def __init__(self, embeddings: np.ndarray, filters: list[np.ndarray], weights: np.ndarray, bias: float):
        self.embeddings, self.filters, self.weights, self.bias = embeddings, filters, weights, bias
        self.languages = np.zeros((BUCKETS, 1), np.float32)

    def prepare(self) -> None:
        """The response of each filter to each word at each of its places."""
        self.responses = [np.stack([self.embeddings @ part for part in parts]).astype(np.float32) for parts in self.filters]

    def logit(self, words: np.ndarray) -> float:
        pooled = []
        for parts in self.responses:
            places = words.shape[1] - len(parts) + 1
            pooled.append(sum(part[row[i: i + places]] for i, part in enumerate(parts) for row in words).max(axis=0))
        return float(np.maximum(np.concatenate(pooled), 0) @ self.weights + self.bias)

    def language(self, words: np.ndarray) -> int:
        return int(np.argmax(self.languages[words[0]].sum(axis=0)))


def train(texts: list[np.ndarray], toxic: np.ndarray, seed: int = 1) -> ToxicityModel:
    """Fits the network by gradient steps on the log loss. The first value of
    each embedding starts as the word's smoothed log-odds of standing in a
    toxic document, and the first filter reads it."""
    rng = np.random.default_rng(seed)
    totals = np.array([max(1, (toxic == 0).sum()), max(1, toxic.sum())])
    inside = np.zeros((2, BUCKETS))
    for words, label in zip(texts, toxic):
        inside[label, np.unique(words)] += 1
    known = inside.sum(axis=0) >= LEAST_DOCUMENTS
    known[0] = False
    odds = np.log((inside[1] + 0.5) / (totals[1] + 1)) - np.log((inside[0] + 0.5) / (totals[0] + 1))
    embeddings = rng.normal(0, 0.05, (BUCKETS, SIZE))
    embeddings[:, 0] = np.clip(odds, -3, 6)
    embeddings[~known] = 0
    filters = [rng.normal(0, 0.1, (width, SIZE, FILTERS)) for width in WIDTHS]
    filters[0][0, :, 0] = 0
    filters[0][0, 0, 0] = 1
    weights = rng.normal(0, 0.1, FILTERS * len(WIDTHS))
    weights[0], bias = 1.0, -3.0
    squares = [np.full_like(x, 1e-2) for x in (*filters, weights)]
    row_squares, bias_square = np.full((BUCKETS, 1), 1e-2), 1e-2
    for epoch in range(EPOCHS):
        order = rng.permutation(len(texts))
        for start in range(0, len(order), BATCH):
            steps = [np.zeros_like(x) for x in (*filters, weights)]
            touched: list[tuple[np.ndarray, np.ndarray]] = []
            bias_step = 0.0
            for n in order[start:start + BATCH]:
                words = texts[n]
                vectors = embeddings[words[0]] + embeddings[words[1]]
                pooled, places = [], []
                for parts in filters:
                    size = words.shape[1] - len(parts) + 1
                    response = sum(vectors[i: i + size] @ part for i, part in enumerate(parts))
                    places.append(response.argmax(axis=0))
                    pooled.append(response.max(axis=0))
                active = np.concatenate(pooled)
                error = 1 / (1 + np.exp(-np.clip(np.maximum(active, 0) @ weights + bias, -50, 50))) - toxic[n]
                steps[-1] += error * np.maximum(active, 0)
                bias_step += error
                back = np.split(error * weights * (active > 0), len(WIDTHS))
                for k, parts in enumerate(filters):
                    for i, part in enumerate(parts):
                        at = places[k] + i
                        steps[k][i] += vectors[at].T * back[k]
                        touched += [(row[at], (part * back[k]).T) for row in words]
            for x, step, square in zip((*filters, weights), steps, squares):
                square += step * step
                x -= RATE * step / np.sqrt(square)
            bias_square += bias_step ** 2
            bias -= RATE * bias_step / np.sqrt(bias_square)
            rows, back_rows = np.concatenate([t[0] for t in touched]), np.concatenate([t[1] for t in touched])
            rows, which = np.unique(rows, return_inverse=True)
            step = np.zeros((len(rows), SIZE))
            np.add.at(step, which, back_rows)
            step[~known[rows]] = 0
            row_squares[rows] += (step ** 2).mean(axis=1, keepdims=True)
            embeddings[rows] -= RATE * step / np.sqrt(row_squares[rows])
    model = ToxicityModel(embeddings, filters, weights, bias)
    model.prepare()
    return model


def best_threshold(steps: np.ndarray, documents: np.ndarray, toxic: np.ndarray) -> float:
    """The logit that separates best by F1, in the middle of the gap around it,
    from the numbers of documents and of toxic ones at each step."""
    steps, at = np.unique(-steps, return_inverse=True)
    hits = np.cumsum(np.bincount(at, toxic))
    best = int(np.argmax(2 * hits / (np.cumsum(np.bincount(at, documents)) + hits[-1])))
    below = 1 - steps[best + 1] if best + 1 < len(steps) else -steps[best]
    return float(below - steps[best]) / 2 / STEPS


def learn_languages(model: ToxicityModel, texts: list[np.ndarray], spoken: np.ndarray) -> None:
    """Word frequencies by language."""
    names = np.unique(spoken)
    counts = np.full((BUCKETS, len(names)), 0.5)
    for words, name in zip(texts, spoken):
        np.add.at(counts[:, np.searchsorted(names, name)], words[0, 2:-2], 1)
    model.languages = np.log(counts / counts.sum(axis=0)).astype(np.float32)
    model.languages[0] = 0


def usable(labels: DataFrame) -> DataFrame:
    """One label for each document; of several, the toxic one counts."""
    return labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[ToxicityModel, pa.Array] | None:
    """A model from a bounded sample of labelled documents, chosen by a hash of
    their ids, and the ids it has learned from. Rows without an id, label or text
    teach nothing; without both labels there is no model."""
    sample = usable(labels).filter(F.pmod(F.xxhash64("doc_id", F.lit("thresholds")), F.lit(SETTLE_EVERY)) != 0)
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LEARN_DOCUMENTS)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pa.array([word_buckets(t.as_py()).ravel() for t in batch.column("text")], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "toxic", "lang")), words], names=["doc_id", "toxic", "lang", "words"])

    rows = (docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang")).filter("text is not null").join(F.broadcast(sample), "doc_id")
            .mapInArrow(hashed, "doc_id long, toxic int, lang string, words array<int>"))
    found = rows.toArrow().sort_by("doc_id")
    toxic, spoken = found["toxic"].to_numpy(), np.array(found["lang"].to_pylist(), str)
    texts = [words.values.to_numpy().reshape(2, -1) for words in found["words"]]
    if len(np.unique(toxic)) < 2:
        return None
    model = train(texts, toxic)
    learn_languages(model, texts, spoken)
    return model, found["doc_id"].combine_chunks()


def settled_thresholds(responses: DataFrame, labels: DataFrame, languages: int) -> list[float]:
    """A threshold for each language from all labelled documents that are ``unseen``."""
    step = F.floor(F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), "logit")) * STEPS).alias("step")
    counts = (responses.filter("unseen").join(usable(labels), "doc_id").groupBy("language", step)
              .agg(F.count("*").alias("documents"), F.sum("toxic").alias("toxic")).toArrow())
    language, steps, documents, toxic = (counts[c].to_numpy() for c in ("language", "step", "documents", "toxic"))
    common = best_threshold(steps, documents, toxic) if toxic.any() else 0.0
    thresholds = [common] * languages
    for i in range(languages):
        own = language == i
        if documents[own].sum() >= SETTLE_DOCUMENTS and 5 <= toxic[own].sum() < documents[own].sum():
            thresholds[i] = best_threshold(steps[own], documents[own], toxic[own])
    return thresholds


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0) -> DataFrame:
    """Learns from labelled documents outside one fold and scores the whole text
    of every document: held_out, score (0 to 1; 0.5 is the threshold of the text's
    language) and predicted (1 from 0.5 on). Null texts are scored as empty ones;
    without labels to learn from all scores are 0."""
    labels = labels.filter(~held_out("doc_id", folds, fold))
    learned = learn_toxicity(docs, labels)
    if learned is None:
        scores = docs.select("doc_id", F.lit(0.0).alias("score"))
    else:
        shared = docs.sparkSession.sparkContext.broadcast(learned)

        def respond(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model, seen = shared.value
            for batch in batches:
                ids, texts = batch.column("doc_id"), batch.column("text")
                words = [word_buckets(t.as_py()) for t in texts]
                unseen = pc.and_(pc.is_valid(texts), pc.invert(pc.is_in(ids.cast(pa.int64()), value_set=seen)))
                yield pa.RecordBatch.from_arrays([ids, pa.array(map(model.logit, words), pa.float64()), pa.array(map(model.language, words), pa.int32()), unseen],
                                                 names=["doc_id", "logit", "language", "unseen"])

        shape = docs.select("doc_id", F.lit(0.0).alias("logit"), F.lit(0).alias("language"), F.lit(True).alias("unseen")).schema
        responses = written(docs.select("doc_id", "text").mapInArrow(respond, shape), "toxicity-responses")
        thresholds = settled_thresholds(responses, labels, learned[0].languages.shape[1])
        excess = F.col("logit") - F.get(F.array(*map(F.lit, thresholds)), F.col("language"))
        scores = responses.select("doc_id", (1 / (1 + F.exp(F.greatest(F.lit(-50.0), F.least(F.lit(50.0), -excess))))).alias("score"))
    return scores.select("doc_id", held_out("doc_id", folds, fold).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
