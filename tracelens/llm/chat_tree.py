"""Conversations as prefix trees of tokens for training.

Conversations that begin with the same turns share them: each distinct
beginning is a node of a tree and its last turn's tokens are written once, in
depth-first order. Every node has the position ids that its tokens have in a
conversation and the stretch of the tree whose tokens may attend to it, which
are its own and those of all turns that follow it in some conversation. So a
model reads each branch as if it stood alone.

A turn is written ``<turn:ROLE>TEXT</turn>``; in roles and texts a backslash
stands before ``\\``, ``<`` and ``>``, so nothing in them can pass for a mark.
Marks and text are encoded apart, so the tokens to learn are exactly the text's.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.llm.byte_bpe import SPLIT_PATTERN, loaded
from tracelens.llm.tables import written
from tracelens.operators.running import running_total

LEARNED_ROLE = "assistant"
SPECIAL, ESCAPED = re.compile(r"[\\<>]"), re.compile(r"\\(.)", re.DOTALL)
TURN = re.compile(r"<turn:((?:[^\\<>]+|\\.)*)>((?:[^\\<>]+|\\.)*)</turn>", re.DOTALL)
#: Bytes that stand for a beginning of conversations.
ID_BYTES = 16
#: Tokens in one output batch, or one turn.
BATCH_TOKENS = 1_000_000

TURN_TOKENS = pa.schema([
    ("conv_id", pa.int64()), ("place", pa.int64()), ("tree", pa.binary()), ("node", pa.binary()), ("path", pa.binary()),
    ("position", pa.int64()), ("size", pa.int64()), ("tokens", pa.list_(pa.int32())), ("learn_from", pa.int32()), ("learn_to", pa.int32())])
TURN_COLUMNS = ("conv_id long, place long, tree binary, node binary, path binary, position long, size long, "
                "tokens array<int>, learn_from int, learn_to int")


def escape(text: str) -> str:
    return SPECIAL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def _turn_tokens(turns: DataFrame, ranks: bytes) -> DataFrame:
    """Each turn's tokens, with the beginning that it completes: its ``node``, and in
    ``path`` the nodes from the first turn on, so that paths in order are a tree depth first."""
    shared = turns.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(shared.value, SPLIT_PATTERN)
        conversation, place, path, position = None, -1, b"", 0
        rows, tokens_held = [], 0
        for batch in batches:
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                place += 1
                if conv_id is None or conv_id != conversation:
                    conversation, path, position = conv_id, b"", 0
                    place = place if conv_id is None else 0
                node = blake2b(path[-ID_BYTES:] + b"%d:" % len(role) + f"{role}{text}".encode(), digest_size=ID_BYTES).digest()
                path += node
                head, body = bpe.encode(f"<turn:{escape(role)}>"), bpe.encode(escape(text))
                tokens = [*head, *body, *bpe.encode("</turn>")]
                learned = (len(head), len(head) + len(body)) if role == LEARNED_ROLE else (None, None)
                rows.append((conv_id, place, path[:ID_BYTES], node, path, position, len(tokens), tokens, *learned))
                position += len(tokens)
                tokens_held += len(tokens)
                if tokens_held >= BATCH_TOKENS:
                    yield _batch(rows, TURN_TOKENS)
                    rows, tokens_held = [], 0
        if rows:
            yield _batch(rows, TURN_TOKENS)

    return turns.mapInArrow(encode, TURN_COLUMNS)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*rows), schema)], schema=schema)


def conversation_trees(turns: DataFrame, ranks: bytes) -> tuple[DataFrame, DataFrame]:
    """Rows (conv_id, turn, role, text) to the nodes of prefix trees and the conversations made of them.

    Nodes: ``tree`` and ``node`` (ids), ``tokens``, the place ``start`` of the
    first one in the tree, its ``position`` in a conversation, and
    ``attended_until``: the tree's tokens from ``start`` up to there, but for
    causal order, may attend to the node. ``learn_from`` and ``learn_to`` bound the
    tokens to learn (null for other roles). Conversations: ``conv_id``,
    ``place`` and ``node``, a row for each turn.

    Turns are in order of ``turn``, equal numbers in order of role and text;
    repeated rows are repeated turns. Null roles and texts are empty. A row
    without a conv_id is a conversation of its own, and keeps a ``place`` of its own.
    A node's path and the sums over it grow with the turns before it.
    """
    ordered = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                           F.coalesce("text", F.lit("")).alias("text")) \
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    formatted = written(_turn_tokens(ordered.select("conv_id", "role", "text"), ranks), "conversation-turns")

    beginnings = formatted.select("tree", "node", "path", "position", "size").dropDuplicates(["node"])
    before = F.transform(F.sequence(F.lit(1), F.octet_length("path"), F.lit(ID_BYTES)), lambda at: F.substring(F.col("path"), at, F.lit(ID_BYTES)))
    below = beginnings.select(F.explode(before).alias("node"), "size").groupBy("node").agg(F.sum("size").alias("_below"))
    placed = running_total(beginnings, ["tree"], "path", {"size": "_upto"}).withColumn("start", F.col("_upto") - F.col("size"))
    tokens = formatted.select("node", "tokens", "learn_from", "learn_to").dropDuplicates(["node"])
    nodes = placed.join(below, "node").join(tokens, "node").select(
        "tree", "node", "tokens", "start", "position", (F.col("start") + F.col("_below")).alias("attended_until"), "learn_from", "learn_to")
    return nodes, formatted.select("conv_id", "place", "node")


def read_conversations(nodes: DataFrame, conversations: DataFrame, ranks: bytes) -> DataFrame:
    """Trees back to conversations: conv_id, turns (array of role and text),
    learned (texts to learn, in order) and formatted_chars."""
    shared = nodes.sparkSession.sparkContext.broadcast(ranks)
    shape = pa.schema([("node", pa.binary()), ("role", pa.string()), ("text", pa.string()), ("learned", pa.string()), ("chars", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(shared.value, SPLIT_PATTERN)
        for batch in batches:
            rows = []
            for node, tokens, learn_from, learn_to in zip(*(column.to_pylist() for column in batch.columns)):
                formatted = bpe.decode(tokens).decode()
                role, text = TURN.fullmatch(formatted).groups()
                learned = None if learn_from is None else unescape(bpe.decode(tokens[learn_from:learn_to]).decode())
                rows.append((node, unescape(role), unescape(text), learned, len(formatted)))
            if rows:
                yield _batch(rows, shape)

    texts = nodes.select("node", "tokens", "learn_from", "learn_to") \
        .mapInArrow(read, "node binary, role string, text string, learned string, chars long")
    own = F.when(F.col("conv_id").isNull(), F.col("place")).alias("_own")
    turn = F.struct("place", "role", "text", "learned", "chars")
    whole = conversations.join(texts, "node").groupBy("conv_id", own).agg(F.sort_array(F.collect_list(turn)).alias("_turns"), F.sum("chars").alias("formatted_chars"))
    return whole.select("conv_id", F.transform("_turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"),
                        F.array_compact(F.col("_turns.learned")).alias("learned"), "formatted_chars")


def round_trip_digests(turns: DataFrame, ranks: bytes) -> DataFrame:
    """What a reader of the trees gets back of each conversation, as counts and
    SHA-256 digests: n_turns, turns_sha256 (role, line break, text, line break
    per turn), loss_chars and loss_sha256 (texts to learn), formatted_chars."""
    each = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read_conversations(*conversation_trees(turns, ranks), ranks).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(each, ""), 256).alias("turns_sha256"),
        F.char_length(F.array_join("learned", "")).cast("long").alias("loss_chars"),
        F.sha2(F.array_join("learned", ""), 256).alias("loss_sha256"), "formatted_chars")
