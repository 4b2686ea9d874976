"""Near-duplicate documents by SimHash.

Documents whose fingerprints differ in few bits are linked, and linked
documents form groups. With fingerprints cut into four blocks, two that differ
in at most two bits agree in two whole blocks, so only those that share a pair
of blocks are compared: exactly, tile against tile, by exclusive-or and bit
count. Tiles in which the numbers of set bits are too far apart are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.llm.components import connected_components
from tracelens.llm.tables import small_side, written

SHINGLE_WORDS, MAX_BITS = 3, 2
HASH_SEED = 42
BLOCKS, BLOCK_BITS = 4, 16
#: Fingerprints compared as one tile, and those of a cell that one task takes.
TILE, CELL_ROWS = 512, 20_000


def fingerprint(text: str | None, words_in_shingle: int = SHINGLE_WORDS) -> int:
    """A bit is set if it is in over half of the hashes of all word shingles,
    with A-Z in lower case. A shorter text is one shingle; no words give 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shifted = (words[i:] for i in range(min(words_in_shingle, len(words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, HASH_SEED) for s in map(b" ".join, zip(*shifted))], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        part = hashes[start:start + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def close_pairs(values: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of fingerprints that differ in at most ``max_bits`` bits."""
    bits = np.bitwise_count(values).astype(np.int16)
    order = np.argsort(bits, kind="stable")
    values, bits = values[order], bits[order]
    found = [np.zeros((2, 0), np.int64)]
    for a in range(0, len(values), TILE):
        for b in range(a, len(values), TILE):
            if bits[b] - bits[min(a + TILE, len(values)) - 1] > max_bits:
                break
            left, right = np.nonzero(np.bitwise_count(values[a:a + TILE, None] ^ values[None, b:b + TILE]) <= max_bits)
            once = left + a < right + b
            found.append(np.stack([left[once] + a, right[once] + b]))
    left, right = np.concatenate(found, axis=1)
    return order[left], order[right]


def spanning_links(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` values the smallest index it is connected to."""
    root = np.arange(size)
    while True:
        before = root.copy()
        np.minimum.at(root, left, root[right])
        np.minimum.at(root, right, root[left])
        root = root[root]
        if (root == before).all():
            return root


def compare_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) among fingerprints in order of (blocks, key, tiles)."""
    keys = ["blocks", "key", "tiles"]
    kept: pa.Table | None = None

    def links(table: pa.Table) -> pa.RecordBatch:
        cells = np.stack([table.column(c).to_numpy() for c in keys])
        values = table.column("fingerprint").to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], (cells[:, 1:] != cells[:, :-1]).any(axis=0)]))
        ends = np.append(starts[1:], len(values))
        found = [np.zeros((2, 0), np.int64)]
        for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
            own = values[start:end]
            root = spanning_links(len(own), *close_pairs(own.view(np.uint64)))
            moved = root != np.arange(len(own))
            found.append(np.stack([own[moved], own[root[moved]]]))
        a, b = np.concatenate(found, axis=1)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if kept is None else pa.concat_tables([kept, table])
        cells = np.stack([table.column(c).to_numpy() for c in keys])
        cut = int(np.argmax((cells == cells[:, -1:]).all(axis=0)))  # the last cell may go on
        if cut:
            yield links(table.slice(0, cut))
        kept = table.slice(cut)
    if kept is not None:
        yield links(kept)


def close_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``MAX_BITS`` of each other,
    from distinct values in column ``fingerprint``."""
    def block(i: int):
        return F.shiftrightunsigned("fingerprint", i * BLOCK_BITS).bitwiseAND((1 << BLOCK_BITS) - 1)

    pairs = [F.struct(F.lit(n).alias("blocks"), (block(i) * (1 << BLOCK_BITS) + block(j)).alias("key"))
             for n, (i, j) in enumerate(combinations(range(BLOCKS), BLOCKS - MAX_BITS))]
    cells = fingerprints.select("fingerprint", F.explode(F.array(*pairs)).alias("cell")).select("fingerprint", "cell.*")
    large = written(cells.groupBy("blocks", "key").agg(F.count("*").alias("n")).filter(F.col("n") > CELL_ROWS), "simhash-cells")
    parts = F.coalesce(F.ceil(F.col("n") / CELL_ROWS), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), "parts").cast("int")
    dealt = (cells.join(small_side(large), ["blocks", "key"], "left").withColumn("parts", parts).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("fingerprint", "blocks", "key", (F.least("own", "other").cast("long") * F.col("parts") + F.greatest("own", "other")).alias("tiles")))
    order = ["blocks", "key", "tiles"]
    return dealt.repartition(*order).sortWithinPartitions(*order).mapInArrow(compare_cells, "a long, b long")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", carry: bool = False) -> DataFrame:
    """Each document with ``fingerprint`` (long), ``component_id`` (smallest id
    in its group) and ``first`` (true for one document of each group). With
    ``carry`` all other columns of ``docs`` come along, else only the id.

    Texts without words have fingerprint 0 and are linked like others. An id
    that is null counts as the largest; a group without ids has a null
    component_id. Repeated rows are documents of their own.
    """
    columns = [c for c in docs.columns if c.lower() not in ("fingerprint", "component_id", "first")] if carry else [doc_id]
    named = docs.select(F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"), F.col(doc_id).alias("id"),
                        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("record"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py()) for t in batch.column("text")], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("row", "id", "record")), pa.array(marks)],
                                             names=["row", "id", "record", "fingerprint"])

    shape = named.select("row", "id", "record", F.lit(0).cast("long").alias("fingerprint")).schema
    marked = written(named.mapInArrow(mark, shape), "simhash-documents")
    first = F.min(F.struct(F.col("id").isNull().alias("nameless"), "id", "row"))
    classes = written(marked.groupBy("fingerprint").agg(first.alias("first")), "simhash-classes")
    roots = connected_components(close_fingerprints(classes.select("fingerprint")))
    members = classes.join(roots, classes.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    groups = members.groupBy("root").agg(F.min("first").alias("group"))
    of_class = members.join(groups, "root").select("fingerprint", "group")
    return marked.join(of_class, "fingerprint").select(
        "record.*", "fingerprint", F.col("group.id").alias("component_id"), (F.col("row") == F.col("group.row")).alias("first"))
