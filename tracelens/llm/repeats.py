"""Removing long byte strings that a corpus has already had.

A string of ``LENGTH`` bytes is a repeat if it also starts earlier: in a
document with a smaller id, or earlier in the same one. All bytes that repeats
cover are removed.

Sorting every suffix of a corpus would move each byte many times over, so
suffixes are first sampled: each string is represented by the place of its
least hashed ``SEED``-byte substring, which equal strings share. Samples whose
substring and surroundings occur once are settled, and so are exact copies of
an earlier sample's surroundings. What is left, mostly the edges of copied
passages, is put into suffix order. There the prefix hashes of the text give
the common extension of two suffixes by binary search, so a comparison in the
merge sort takes a few steps however much the suffixes share, and neighbours
that the hashes call equal are compared byte by byte. A passage in very many
documents has more edges than one task can sort; their strings are dealt out
one by one, by a digest of all their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.llm.hashing import PrefixHashes, text_bytes, tiles
from tracelens.llm.tables import small_side, written
from tracelens.operators.running import running_total

LENGTH, SEED = 100, 32
#: Starts of strings that one sampled substring can stand for, and how many of
#: them lie before the middle. A string with its sample behind the middle
#: contains the HALF bytes before the sample as well, another one the HALF
#: bytes after it.
REACH = LENGTH - SEED + 1
HALF = REACH // 2
#: Suffixes that are sorted together, and the surroundings with the same shared
#: bytes that have so many; larger groups aren't sorted but dealt out.
SORT_TOGETHER = 500_000
CROWD = SORT_TOGETHER // HALF
#: ``place`` packs, from high to low bits, a tie-break between documents of one
#: id, a byte offset, a number of starts, and the sample's distance from the first.
PART_BITS, OFFSET_BITS, SPAN_BITS = 19, 30, 7
#: Documents without an id are numbered from here on.
NAMELESS = (1 << 63) - (1 << 44)
ADDED = ("kept", "n_bytes", "n_removed", "n_spans")


def packed(part: np.ndarray, start: np.ndarray, count: np.ndarray, ahead: np.ndarray | int = 0) -> np.ndarray:
    return (((part << OFFSET_BITS | start) << SPAN_BITS | count) << SPAN_BITS) | ahead


def unpacked(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    low = (1 << SPAN_BITS) - 1
    start = place >> 2 * SPAN_BITS
    return start >> OFFSET_BITS, start & ((1 << OFFSET_BITS) - 1), place >> SPAN_BITS & low, place & low


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Mask of the rows that differ from the row before in any key."""
    new = np.ones(len(keys[0]), bool)
    if len(new):
        new[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return new


def sampled(hashes: PrefixHashes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sampled places of a block of documents, each with the first and last
    start of the strings it stands for. ``ends``: where each byte's document ends."""
    starts = np.arange(max(0, len(ends) - LENGTH + 1))
    if not len(starts):
        return starts, starts, starts
    seeds = np.arange(len(ends) - SEED + 1)
    low = np.uint64((1 << 24) - 1)  # ties go to the first place
    order = np.full(-(-len(seeds) // REACH) * REACH, ~np.uint64(0), np.uint64)
    order[: len(seeds)] = (hashes.of(seeds, SEED) & ~low) | seeds.astype(np.uint64)
    blocks = order.reshape(-1, REACH)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = (np.minimum(behind[starts], ahead[starts + REACH - 1]) & low).astype(np.int64)
    inside = starts + LENGTH <= ends[: len(starts)]
    starts, least = starts[inside], least[inside]
    first = np.flatnonzero(run_starts(least))
    last = np.append(first[1:], len(least)) - 1
    return least[first], starts[first], starts[last]


def known_repeats(seed: np.ndarray, around: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Mask of samples whose surroundings an earlier one of the same arrays has."""
    both = seed.view(np.uint64) * np.uint64(3) + around.view(np.uint64)
    order = np.argsort(both)
    new = run_starts(both[order])
    several = order[~(new & np.append(new[1:], True))]
    several = several[np.lexsort((place[several], doc[several], around[several], seed[several]))]
    known = np.zeros(len(seed), bool)
    groups = run_starts(seed[several], around[several])
    firsts = np.maximum.accumulate(np.where(groups, np.arange(len(several)), 0))
    known[several] = (doc[several] != doc[several[firsts]]) | (place[several] != place[several[firsts]])
    return known


def sample_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc, part, text) to one row for each sample: hashes of the sampled
    substring and of all strings it stands for, document and place, and whether
    it is a known repeat. Those need no comparison, so that of a passage with
    very many copies each batch sends one on."""
    for batch in batches:
        found = [np.zeros((4, 0), np.int64)]
        data, offsets = text_bytes(batch.column("text"))
        doc, part = (batch.column(c).to_numpy() for c in ("doc", "part"))
        for start, stop in tiles(offsets, LENGTH - 1):
            rows = np.arange(np.searchsorted(offsets, start, side="right") - 1, np.searchsorted(offsets, stop))
            owner = np.repeat(rows, np.minimum(offsets[rows + 1], stop) - np.maximum(offsets[rows], start))
            hashes = PrefixHashes(data[start:stop])
            at, first, last = sampled(hashes, np.minimum(offsets[owner + 1], stop) - start)
            of = owner[first]
            place = packed(part[of], first + start - offsets[of], last - first + 1, at - first)
            found.append(np.stack([hashes.of(at, SEED).view(np.int64), hashes.of(first, last - first + LENGTH).view(np.int64), doc[of], place]))
        rows = np.concatenate(found, axis=1)
        yield pa.RecordBatch.from_arrays([*map(pa.array, rows), pa.array(known_repeats(*rows))], names=["seed", "around", "doc", "place", "known"])


def settle_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From samples in order of (known, seed, around, doc, place), those that aren't
    new: ``repeat`` true if an earlier sample has the same surroundings, false
    if only the seed recurs, so that its strings must be compared one by one."""
    held: np.ndarray | None = None  # the first sample of the last seed so far, while its seed has no other surroundings
    before = np.zeros((4, 0), np.int64)
    several = False
    for batch in batches:
        rows = np.stack([batch.column(c).to_numpy() for c in ("seed", "around", "doc", "place")])
        known = batch.column("known").to_numpy(zero_copy_only=False)
        settled, rows = rows[:, known], rows[:, ~known]
        rows = np.concatenate([before, rows], axis=1)
        new = run_starts(*rows)
        new[: before.shape[1]] = False
        new_around = run_starts(rows[0], rows[1])
        new_around[: before.shape[1]] = False
        new_seed = run_starts(rows[0])
        new_seed[: before.shape[1]] = False
        before = rows[:, -1:] if rows.shape[1] else before
        repeats = np.concatenate([settled, rows[:, new & ~new_around]], axis=1)
        firsts, heads = rows[:, new_around], new_seed[new_around]
        if held is not None and firsts.shape[1] and not heads[0]:
            several = True
        group = np.cumsum(heads)
        sizes = np.bincount(group, minlength=1)
        sizes[0] += 1  # those before the first head continue the held seed
        open_firsts = firsts[:, (sizes > 1)[group]] if firsts.shape[1] else firsts
        parts = [open_firsts]
        if held is not None and several:
            parts.append(held)
            held = None
        if heads.any():
            several = bool(sizes[-1] > 1)
            held = None if several else firsts[:, -1:]
        out = np.concatenate([repeats, *parts], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(out[2]), pa.array(out[3]), pa.array(np.arange(out.shape[1]) < repeats.shape[1])],
                                         names=["doc", "place", "repeat"])


def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around each open sample of a document (array ``open``), once for
    the strings that reach far before it and once for the others. ``shared`` is
    the hash of the bytes that all of these have in common."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        doc = batch.column("doc").to_numpy()
        for row, places in enumerate(batch.column("open")):
            text = data[offsets[row]: offsets[row + 1]]
            part, first, count, ahead = unpacked(np.unique(places.values.to_numpy()))
            at, last = first + ahead, first + count - 1
            hashes = PrefixHashes(text)
            columns = []
            for start, stop, common in ((first, np.minimum(last, at - HALF), at - HALF), (np.maximum(first, at - HALF + 1), last, at)):
                some = start <= stop
                columns.append([x[some] for x in (common, part, start, stop - start + 1, at - start)])
            common, part, start, count, ahead = np.concatenate(columns, axis=1)
            around = [text[a:b].tobytes() for a, b in zip(start, start + count + LENGTH - 1)]
            yield pa.RecordBatch.from_arrays([
                pa.array(hashes.of(common, SEED + HALF).view(np.int64)), pa.array(np.full(len(start), doc[row])),
                pa.array(packed(part, start, count, ahead)), pa.array(around, pa.binary())], names=["shared", "doc", "place", "around"])


class Suffixes:
    """Suffixes of a block of text, compared up to ``LENGTH`` bytes."""

    def __init__(self, data: np.ndarray):
        self.data = data
        self.hashes = PrefixHashes(data)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common extension of suffixes a and b."""
        same = self.hashes.of(a, LENGTH) == self.hashes.of(b, LENGTH)
        length = np.where(same, LENGTH, 0)
        rest = np.flatnonzero(~same)
        a, b = a[rest], b[rest]
        low, high = np.zeros(len(rest), np.int64), np.full(len(rest), LENGTH - 1)
        for _ in range(LENGTH.bit_length()):
            middle = (low + high + 1) >> 1
            equal = self.hashes.of(a, middle) == self.hashes.of(b, middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        length[rest] = low
        return length

    def before(self, a: np.ndarray, b: np.ndarray, equal: np.ndarray) -> np.ndarray:
        """Whether suffix a sorts before b; ``equal`` where they are the same."""
        length = self.common(a, b)
        end = np.minimum(length, LENGTH - 1)
        return np.where(length == LENGTH, equal, self.data[a + end] < self.data[b + end])

    def sort(self, starts: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Order of suffixes within each group (equal numbers side by side), by
        merging runs of 1, 2, 4, ... suffixes of all groups at once."""
        heads = np.flatnonzero(run_starts(group))
        sizes = np.diff(np.append(heads, len(group)))
        head, size = np.repeat(heads, sizes), np.repeat(sizes, sizes)
        order, width = np.arange(len(starts)), 1
        while width < sizes.max(initial=0):
            slot = np.flatnonzero(size > width)
            inside = slot - head[slot]
            own, right = inside // width * width, inside // width % 2 == 1
            other = np.where(right, own - width, own + width)
            low, high = other.copy(), np.minimum(other + width, size[slot])
            high = np.maximum(low, high)
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) >> 1
                there = starts[order[head[slot[open_]] + middle]]
                less = self.before(there, starts[order[slot[open_]]], right[open_])
                low[open_], high[open_] = np.where(less, middle + 1, low[open_]), np.where(less, high[open_], middle)
            target = head[slot] + np.minimum(own, other) + (inside - own) + (low - other)
            order[target] = order[slot]
            width *= 2
        return order

    def same_bytes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffixes have the same ``LENGTH`` bytes, read byte by byte."""
        same = np.ones(len(a), bool)
        for i in range(LENGTH):
            same &= self.data[a + i] == self.data[b + i]
        return same


def repeated_starts(shared: np.ndarray, doc: np.ndarray, place: np.ndarray, around: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Of the strings in ``around``, those that start earlier as well: documents and places."""
    offsets = np.frombuffer(around.buffers()[1], np.int32)[around.offset: around.offset + len(around) + 1].astype(np.int64)
    data = np.frombuffer(around.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]
    part, first, count, ahead = unpacked(place)
    row = np.repeat(np.arange(len(place)), count)
    step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    starts = offsets[row] - offsets[0] + step
    by = np.lexsort((ahead[row] - step, shared[row]))  # equal strings have their sample at the same distance
    row, step, starts = row[by], step[by], starts[by]
    group = np.cumsum(run_starts(shared[row], ahead[row] - step))
    suffixes = Suffixes(data)
    order = suffixes.sort(starts, group)
    row, step, starts = row[order], step[order], starts[order]
    new = run_starts(group)
    inner = np.flatnonzero(~new)
    new[inner] = ~suffixes.same_bytes(starts[inner], starts[inner - 1])
    spot = packed(part[row], first[row] + step, np.ones(len(row), np.int64))
    _, document = np.unique(doc[row], return_inverse=True)
    rank = np.empty(len(row), np.int64)
    by = np.lexsort((spot, document))
    rank[by] = np.cumsum(run_starts(document[by], spot[by]))
    heads = np.flatnonzero(new)
    earliest = np.repeat(np.minimum.reduceat(rank, heads), np.diff(np.append(heads, len(row))))
    later = rank > earliest
    return doc[row][later], spot[later]


def compare_surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated strings among surroundings in order of ``shared``."""
    waiting: list[pa.RecordBatch] = []

    def sort(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        shared, doc, place = (table.column(c).to_numpy() for c in ("shared", "doc", "place"))
        new = run_starts(shared)
        alone = new & np.append(new[1:], True)
        some = pa.array(~alone)
        found = (np.zeros(0, np.int64),) * 2
        if not alone.all():
            found = repeated_starts(shared[~alone], doc[~alone], place[~alone], pa.concat_arrays(table.column("around").filter(some).chunks))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["doc", "place"])

    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) * HALF >= SORT_TOGETHER:
            table = pa.Table.from_batches(waiting)
            shared = table.column("shared").to_numpy()
            cut = int(np.searchsorted(shared, shared[-1]))  # the last group may go on
            if cut:
                yield sort(table.slice(0, cut))
                waiting = table.slice(cut).to_batches()
    if waiting:
        yield sort(pa.Table.from_batches(waiting))


def single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Surroundings to one row for each of their strings, in the columns of
    ``sample_documents``. A 128-bit digest stands for the bytes, and of equal
    strings each batch sends one on that isn't a known repeat."""
    for batch in batches:
        doc, place = (batch.column(c).to_numpy() for c in ("doc", "place"))
        part, first, count, _ = unpacked(place)
        row = np.repeat(np.arange(len(place)), count)
        step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        digests = b"".join(blake2b(text[i: i + LENGTH], digest_size=16).digest()
                           for text, n in zip(batch.column("around").to_pylist(), count.tolist()) for i in range(n))
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T.copy()
        rows = high, low, doc[row], packed(part[row], first[row] + step, np.ones(len(row), np.int64))
        yield pa.RecordBatch.from_arrays([*map(pa.array, rows), pa.array(known_repeats(*rows))], names=["seed", "around", "doc", "place", "known"])


def settled_samples(samples: DataFrame) -> DataFrame:
    """``settle_samples`` over all samples; known repeats are spread evenly."""
    order = ["known", "seed", "around", "doc", "place"]
    return (samples.repartition(F.when(F.col("known"), F.xxhash64("doc", "place")).otherwise(F.col("seed"))).sortWithinPartitions(*order)
            .mapInArrow(settle_samples, "doc long, place long, repeat boolean"))


def numbered(docs: DataFrame) -> DataFrame:
    """Rows (id, text, record) with ``doc`` and ``part``, which order documents and tell them apart.

    A document is numbered by its id. Texts that share an id get parts in order
    of their checksums, and those that don't fit, like documents without an id,
    63 bits of a checksum above all ids."""
    digest = F.xxhash64("text")
    repeated = written(docs.filter("id IS NOT NULL").groupBy("id").count().filter("count > 1").select("id"), "repeat-ids")
    texts = docs.join(small_side(repeated), "id", "left_semi").select("id", digest.alias("digest"), F.lit(1).alias("one")).distinct()
    parts = written(running_total(texts, ["id"], "digest", {"one": "place"}).select("id", "digest", (F.col("place") - 1).alias("part")), "repeat-parts")
    named = docs.withColumn("digest", digest).join(small_side(parts), ["id", "digest"], "left").withColumn("part", F.coalesce("part", F.lit(0)))
    other = F.xxhash64("id", "text", F.lit(1))
    fits = F.col("id").isNotNull() & (F.col("part") < 1 << PART_BITS)
    return named.select(F.when(fits, F.col("id")).otherwise(F.lit(NAMELESS) + other.bitwiseAND((1 << 44) - 1)).alias("doc"),
                        F.when(fits, F.col("part")).otherwise(F.shiftrightunsigned(other, 64 - PART_BITS)).cast("long").alias("part"), "text", "record")


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", whole_characters: bool = False) -> DataFrame:
    """``docs`` without column ``text``, but with ``kept`` (binary, the bytes
    that no repeat covers), n_bytes, n_removed and n_spans (removed stretches).
    Input columns with these names are replaced.

    With ``whole_characters`` a character goes if any of its bytes does, so
    that ``kept`` is valid UTF-8. Null texts are empty. Documents without an id
    come last; documents of one id are ordered by a checksum of their texts,
    and rows equal in both count as one document. A text of 1 GB or more ends
    the job with an error.
    """
    others = [c for c in docs.columns if c.lower() not in (text.lower(), *ADDED)]
    body = F.coalesce(text, F.lit(""))
    short = F.octet_length(body) < 1 << OFFSET_BITS
    named = numbered(docs.select(F.col(doc_id).cast("long").alias("id"), F.when(short, body).otherwise(F.raise_error(F.lit("A text has 1 GB or more"))).alias("text"),
                                 F.struct(*[F.col(f"`{c}`") for c in others]).alias("record")))
    sample = "seed long, around long, doc long, place long, known boolean"
    settled = written(settled_samples(named.select("doc", "part", "text").mapInArrow(sample_documents, sample)), "repeat-samples")

    part = F.shiftright("place", OFFSET_BITS + 2 * SPAN_BITS).alias("part")
    whole = named.repartition("doc", "part")
    open_samples = settled.filter("not repeat").groupBy("doc", part).agg(F.collect_list("place").alias("open"))
    around = written(whole.join(open_samples, ["doc", "part"]).mapInArrow(surroundings, "shared long, doc long, place long, around binary"),
                     "repeat-surroundings")
    crowds = small_side(written(around.groupBy("shared").count().filter(F.col("count") > CROWD).select("shared"), "repeat-crowds"))
    compared = (around.join(crowds, "shared", "left_anti").repartition("shared").sortWithinPartitions("shared")
                .mapInArrow(compare_surroundings, "doc long, place long"))
    dealt = settled_samples(around.join(crowds, "shared", "left_semi").mapInArrow(single_strings, sample))
    found = settled.unionByName(dealt).filter("repeat").select("doc", "place").unionByName(compared)
    places = found.groupBy("doc", part).agg(F.collect_list("place").alias("places"))
    joined = whole.join(places, ["doc", "part"], "left").select("record", "text", "places")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            kept, counts = [], []
            for row, places in enumerate(batch.column("places")):
                whole_text = data[offsets[row]: offsets[row + 1]]
                if not places.is_valid:
                    kept.append(whole_text.tobytes())
                    counts.append((len(whole_text), 0, 0))
                    continue
                _, start, count, _ = unpacked(places.values.to_numpy())
                edges = np.zeros(len(whole_text) + 1, np.int64)
                np.add.at(edges, start, 1)
                np.add.at(edges, start + count + LENGTH - 1, -1)
                gone = np.cumsum(edges[:-1]) > 0
                if whole_characters:
                    firsts = np.flatnonzero((whole_text & 0xC0) != 0x80)
                    gone = np.repeat(np.logical_or.reduceat(gone, firsts), np.diff(np.append(firsts, len(gone))))
                kept.append(whole_text[~gone].tobytes())
                counts.append((len(gone), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())))
            numbers = np.array(counts, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column("record"), pa.array(kept, pa.binary()), *map(pa.array, numbers.T.copy())],
                                             names=["record", "kept", "n_bytes", "n_removed", "n_spans"])

    record = joined.schema["record"].dataType.simpleString()
    out = joined.mapInArrow(cut, f"record {record}, kept binary, n_bytes long, n_removed long, n_spans long")
    return out.select(*[F.col(f"record.`{c}`") for c in others], "kept", "n_bytes", "n_removed", "n_spans")
