"""Byte-level byte-pair encoding and decoding.

A text is cut into pieces by the split pattern and each piece is encoded on
its own. Instead of replaying merges over a whole piece, an Aho-Corasick
automaton (bytes mapped one to one to Latin-1 characters) finds all vocabulary
entries in it, and the piece is covered from left to right, longest entries
first. Two tokens may be neighbours only if merging their joined bytes gives
just these two, which is worked out once per pair and remembered. Where nothing
fits, the last token is taken back. The ids equal those of the plain merge
procedure, in time linear in the length of a piece.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from math import inf

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces, and pairs of tokens, remembered by a worker. What is forgotten only costs time;
#: what is kept occupies the worker's memory also while it waits for its next task.
REMEMBERED_PIECES, REMEMBERED_PAIRS = 200_000, 400_000
REMEMBERED_PIECE_CHARS = 64
#: Bytes of text per output batch, so that texts and their ids don't pile up.
BATCH_CHARS = 1_000_000


def rank_file(path: str) -> bytes:
    """The content of a rank file (base64 token, space, id on each line), or of
    the multilingual one if ``path`` is a folder."""
    with open(os.path.join(path, MULTILINGUAL_RANKS) if os.path.isdir(path) else path, "rb") as f:
        return f.read()


class PieceMemory(dict):
    """Ids by piece, worked out when first asked for."""

    def __init__(self, encode_piece: Callable[[bytes], tuple[int, ...]]):
        super().__init__()
        self.encode_piece = encode_piece

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = self.encode_piece(piece.encode())
        if len(piece) <= REMEMBERED_PIECE_CHARS:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        self.ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokens = {i: token for token, i in self.ids.items()}
        self.find_pieces = regex.compile(pattern).findall
        self.side_by_side: dict[int, bool] = {}
        self.remembered = PieceMemory(self.encode_piece)
        # Entries that no merge makes are used only for a piece that equals them.
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            if self.merge(token) == [token]:
                self.automaton.add_word(token.decode("latin-1"), (i, len(token)))
        self.automaton.make_automaton()

    def merge(self, piece: bytes) -> list[bytes]:
        """The merge procedure itself: join the two neighbours whose joined bytes have the
        lowest id, leftmost first, until no two make a token. Slow for long pieces."""
        none, find = inf, self.ids.get
        parts = [piece[i:i + 1] for i in range(len(piece))]
        joined = [find(piece[i:i + 2], none) for i in range(len(piece) - 1)]
        while joined:
            lowest = min(joined)
            if lowest == none:
                break
            at = joined.index(lowest)
            parts[at:at + 2] = [self.tokens[lowest]]
            del joined[at]
            if at:
                joined[at - 1] = find(parts[at - 1] + parts[at], none)
            if at < len(joined):
                joined[at] = find(parts[at] + parts[at + 1], none)
        return parts

    def _fit(self, left: int, right: int) -> bool:
        """Whether two tokens can be neighbours: their joined bytes are encoded as just these two."""
        both = left << 32 | right  # takes less memory than a tuple
        known = self.side_by_side.get(both)
        if known is None:
            if len(self.side_by_side) >= REMEMBERED_PAIRS:
                self.side_by_side.clear()
            pair = [self.tokens[left], self.tokens[right]]
            known = self.side_by_side[both] = self.merge(b"".join(pair)) == pair
        return known

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """Ids of one piece.

        A row of tokens in which all neighbours fit is the encoding of its
        bytes, and the only such row. So every place in the piece can be
        reached in one way at most, and one that was left is never tried again.
        """
        if piece in self.ids:
            return (self.ids[piece],)
        untried: list[list[tuple[int, int]]] = [[] for _ in piece]
        for last, (token, length) in self.automaton.iter(piece.decode("latin-1")):
            untried[last + 1 - length].append((token, length))  # the longest comes last
        seen = bytearray(len(piece) + 1)
        path: list[tuple[int, int]] = []
        place = 0
        while place < len(piece):
            if not untried[place]:
                place -= path.pop()[1]
                continue
            token, length = untried[place].pop()
            if not seen[place + length] and (not path or self._fit(path[-1][0], token)):
                path.append((token, length))
                place += length
                seen[place] = 1
        return tuple(token for token, _ in path)

    def encode(self, text: str) -> list[int]:
        """Ids of a text; strings of special tokens are ordinary text."""
        return list(chain.from_iterable(map(self.remembered.__getitem__, self.find_pieces(text))))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def loaded(ranks: bytes, pattern: str) -> ByteBpe:
    """One encoder for each vocabulary and worker process."""
    return ByteBpe(ranks, pattern)


def encode_texts(docs: DataFrame, ranks: bytes, text: str = "text", pattern: str = SPLIT_PATTERN,
                 ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of column ``text`` in a new column ``ids``
    (array of int; a column of that name is replaced).

    A null text is read as an empty one and gives an empty array. Rows are
    handled one by one: repeated rows, null keys and other columns are kept.
    """
    kept = [c for c in docs.columns if c != ids]
    out = docs.select(*kept, F.lit(None).cast("array<int>").alias(ids)).schema
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(shared.value, pattern)
        for batch in portions(batches, text):
            found = pa.array([bpe.encode(t) if t else [] for t in batch.column(text).to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*kept, ids])

    return docs.select(*kept).mapInArrow(encode, out)


def decode_texts(encoded: DataFrame, ranks: bytes, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """``encoded`` with the text that column ``ids`` stands for in column
    ``text`` (replaced if present; bytes that aren't UTF-8 become U+FFFD).
    A null or empty array gives an empty text."""
    kept = [c for c in encoded.columns if c != text]
    out = encoded.select(*kept, F.lit("").alias(text)).schema
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(shared.value, SPLIT_PATTERN)
        for batch in batches:
            found = [bpe.decode(i or []).decode("utf-8", "replace") for i in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], [*kept, text])

    return encoded.select(*kept).mapInArrow(decode, out)


def encoding_digests(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row the number of its tokens and SHA-256 digests of its ids
    (decimal, joined by commas) and of the bytes decoded from them, to compare
    two encodings without moving them. Null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    out = docs.select(key, F.lit(0).cast("long").alias("n_tokens"), F.lit("").alias("ids_sha256"),
                      F.lit("").alias("decoded_sha256")).schema

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(shared.value, SPLIT_PATTERN)
        decimal = {i: str(i) for i in bpe.tokens}.__getitem__
        for batch in portions(batches, text):
            rows = []
            for t in batch.column(text).to_pylist():
                ids = bpe.encode(t) if t else []
                rows.append((len(ids), sha256(",".join(map(decimal, ids)).encode()).hexdigest(),
                             sha256(bpe.decode(ids)).hexdigest()))
            counts, of_ids, of_bytes = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())],
                names=[key, "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(key, text).mapInArrow(digest, out)


def portions(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``BATCH_CHARS`` bytes of text, or one row."""
    for batch in batches:
        start = size = 0
        for row, length in enumerate(pc.binary_length(batch.column(text)).to_pylist()):
            if size and size + (length or 0) > BATCH_CHARS:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length or 0
        if batch.num_rows > start:
            yield batch.slice(start)
