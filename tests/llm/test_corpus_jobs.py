"""Each corpus job over a small data folder against a plain-Python version, and each stage of the pipeline."""

from __future__ import annotations

import os
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
import tiktoken

import corpus_pipeline
from tests.llm.test_corpus_operations import phrase_hits, removed_bytes
from tracelens.llm import byte_bpe, jobs, simhash

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark, sf001) -> dict[int, str | None]:
    return {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}


def table(spark, folder, name) -> list:
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def digest(data: bytes | str) -> str:
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def by_id(df) -> dict:
    rows = df.collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: tuple(r[1:]) for r in rows}


def test_token_digests(spark, sf001, texts):
    ranks = byte_bpe.ByteBpe(byte_bpe.rank_file(os.environ["TOKENIZER_DIR"])).ids
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = {doc: plain.encode_ordinary(text or "") for doc, text in texts.items()}
    want = {doc: (len(own), digest(",".join(map(str, own))), digest(texts[doc] or "")) for doc, own in ids.items()}
    assert by_id(jobs.token_digests(spark, sf001)) == want


def test_benchmark_overlap(spark, sf001, texts):
    found = phrase_hits(texts, {r.item_id: r.text for r in table(spark, sf001, "benchmark")})
    want = {doc: (words, hit, len(items), digest(",".join(items)), hit > 0) for doc, (words, hit, items) in found.items()}
    assert by_id(jobs.benchmark_overlap(spark, sf001)) == want


def test_shard_plan(spark, sf001, texts):
    found = by_id(jobs.shard_plan(spark, sf001))
    assert {doc: row[:3] for doc, row in found.items()} == {
        doc: (len((text or "").encode()) + 1, crc32((text or "").encode()), "rows") for doc, text in texts.items()}
    sizes = Counter(row[3] for row in found.values())
    assert set(sizes) == set(range(16)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {row[3:5] for row in found.values()} == {(shard, slot) for shard, n in sizes.items() for slot in range(n)}


def test_repeated_text(spark, sf001, texts):
    order = sorted(texts)
    kept = dict(zip(order, removed_bytes([texts[doc] for doc in order])))
    found = by_id(jobs.repeated_text(spark, sf001))
    size = {doc: len((text or "").encode()) for doc, text in texts.items()}
    assert {doc: (*row[:2], row[3]) for doc, row in found.items()} == {doc: (size[doc], size[doc] - len(kept[doc]), digest(kept[doc])) for doc in order}
    assert all((row[2] > 0) == (row[1] > 0) for row in found.values())


def test_quality_report(spark, sf001, texts):
    found = {r.doc_id: r for r in jobs.quality_report(spark, sf001).collect()}
    assert set(found) == set(texts)
    for doc, text in texts.items():
        words = WORDS.findall(text or "")
        runs = list(zip(words, words[1:], words[2:]))
        often = Counter(runs)
        repeated = len({i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)})
        lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
        row = found[doc]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), repeated)
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 50 or 100 * repeated > 50 * len(words))
        assert not (row.base_failed and row.kept)
    assert sum(r.kept for r in found.values()) >= 0.8 * sum(not r.base_failed for r in found.values())


def test_near_duplicates(spark, sf001, texts):
    marks = {doc: simhash.fingerprint(text) for doc, text in texts.items()}
    group = {doc: doc for doc in texts}
    changed = True
    while changed:
        least = {doc: min(group[other] for other in texts if (marks[doc] ^ marks[other]).bit_count() <= 2) for doc in texts}
        changed, group = least != group, least
    assert by_id(jobs.near_duplicates(spark, sf001)) == {doc: (f"{marks[doc]:016x}", group[doc]) for doc in texts}


def test_fingerprints_count_bits_of_all_shingles():
    import xxhash
    for text in ("one two three four Five five", "One", "", "a b c " * 40):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_page_texts(spark, sf001):
    """The given pages mark their article; its blocks are what tags other than inline ones separate."""
    import html
    found = by_id(jobs.page_texts(spark, sf001))
    pages = table(spark, sf001, "pages")
    assert set(found) == {p.page_id for p in pages}
    for page in pages:
        url, text, n_chars = found[page.page_id]
        source = html.unescape(re.sub(r"<[^>]*>", " ", page.html or ""))
        assert url == page.url and n_chars == len(text)
        assert "".join(text.split()) == "" or all(word in source for word in text.split()[:50])
        assert not text or page.html.count("<article") == 0 or html.unescape(re.search(r"<h1[^>]*>(.*?)</h1>", page.html, re.S)[1]).split() == text.split("\n")[0].split()


def test_document_languages(spark, sf01):
    spoken = {r.doc_id: r.lang for r in table(spark, sf01, "documents")}
    found = by_id(jobs.document_languages(spark, sf01))
    unseen = [doc for doc, row in found.items() if row[0] and spoken[doc] is not None]
    assert all(row[0] == (crc32(str(doc).encode()) % 4 == 2) and 0 <= row[2] <= 1 for doc, row in found.items())
    assert sum(found[doc][1] == spoken[doc] for doc in unseen) >= 0.95 * len(unseen)


def test_toxic_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    toxic = {r.doc_id: r.toxic for r in table(spark, folder, "labels")}
    found = by_id(jobs.toxic_documents(spark, folder))
    assert all(row[0] == (crc32(str(doc).encode()) % 5 == 0) and row[2] == (row[1] >= 0.5) for doc, row in found.items())
    unseen = [(toxic[doc], row[2]) for doc, row in found.items() if row[0] and toxic.get(doc) is not None]
    counts = Counter(unseen)
    assert counts[1, 1] >= 0.8 * (counts[1, 0] + counts[1, 1]) and counts[0, 0] >= 0.95 * (counts[0, 0] + counts[0, 1])


@pytest.fixture(scope="module")
def stages(spark, sf001):
    """The input and the result of each stage, run one after another."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = [docs.collect()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, sf001), "stage-test")
        found.append(docs.collect())
    return found


def test_pipeline_quality_stage_keeps_unchanged_documents(spark, sf001, stages):
    kept = {r.doc_id for r in jobs.quality_report(spark, sf001).collect() if r.kept}
    assert sorted(stages[1], key=repr) == sorted((r for r in stages[0] if r.doc_id in kept), key=repr)


def test_pipeline_near_duplicate_stage_keeps_one_of_each_group(stages):
    marks = [simhash.fingerprint(r.text) for r in stages[2]]
    assert all((a ^ b).bit_count() > 2 for i, a in enumerate(marks) for b in marks[:i])
    assert set(stages[2]) <= set(stages[1])


def test_pipeline_repeat_stage_cuts_what_came_before(stages):
    rows = sorted(stages[2], key=lambda r: r.doc_id)
    want = {r.doc_id: kept for r, kept in zip(rows, removed_bytes([r.text for r in rows]))}
    found = {r.doc_id: r for r in stages[3]}
    assert {doc for doc, kept in want.items() if kept.decode(errors="ignore")} == set(found)
    assert all(r.text == want[doc].decode(errors="ignore") and r.n_chars == len(r.text) for doc, r in found.items())


def test_pipeline_benchmark_stage_drops_documents_with_passages(spark, sf001, stages):
    hits = phrase_hits({r.doc_id: r.text for r in stages[3]}, {r.item_id: r.text for r in table(spark, sf001, "benchmark")})
    assert {r.doc_id for r in stages[4]} == {doc for doc, (_, hit, _) in hits.items() if not hit}


def test_pipeline_encoding_stage_can_be_decoded(stages):
    bpe = byte_bpe.ByteBpe(byte_bpe.rank_file(os.environ["TOKENIZER_DIR"]))
    assert {r.doc_id: bpe.decode(r.token_ids).decode() for r in stages[5]} == {r.doc_id: r.text for r in stages[4]}


def test_empty_tables_give_empty_results(spark, sf001):
    from tracelens.llm import byte_bpe, chat_tree, phrase_index, toxicity
    docs, benchmark, labels, turns = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "benchmark", "labels", "conversations"))
    assert phrase_index.contamination(docs.limit(0), benchmark).count() == 0
    assert {r.n_hit for r in phrase_index.contamination(docs.limit(5), benchmark.limit(0)).collect()} == {0}
    assert chat_tree.round_trip_digests(turns.limit(0), byte_bpe.rank_file(os.environ["TOKENIZER_DIR"])).count() == 0
    assert toxicity.toxicity_scores(docs.limit(0), labels).count() == 0
