"""Corpus operations against brute-force versions and exact round trips, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tracelens.llm import (byte_bpe, chat_tree, components, languages, main_text, phrase_index, quality, repeats, sharding,
                           simhash, toxicity)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = str.maketrans(phrase_index.UPPER, phrase_index.LOWER)
DOCS = "doc_id long, text string"


def made_up_texts(seed: int, n: int, words: int = 200) -> list[str]:
    """Texts of random words that share passages, lines and runs of one letter."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(words)]

    def prose(size: int) -> str:
        return " ".join(rng.choice(vocabulary) for _ in range(size))

    passages = [prose(100) for _ in range(6)]
    parts = [lambda: prose(rng.randint(1, 60)), lambda: rng.choice(passages)[rng.randint(0, 200):][:rng.randint(50, 300)],
             lambda: passages[0][:90], lambda: "a" * rng.randint(90, 300), lambda: "ab " * rng.randint(30, 80), lambda: rng.choice(passages)]
    return ["\n".join(rng.choice(parts)() for _ in range(rng.randint(0, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return byte_bpe.rank_file(os.environ["TOKENIZER_DIR"])


def test_token_ids_equal_those_of_the_merge_procedure(ranks):
    bpe = byte_bpe.ByteBpe(ranks)
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=bpe.ids, special_tokens={})
    rng = random.Random(2)
    tokens = list(bpe.tokens.values())
    texts = ["", " ", "<|endoftext|>", "x" * 5000, "\n \t\n  é́漢字😀 it's 1234", *made_up_texts(1, 30)]
    texts += [b"".join(rng.choice(tokens) for _ in range(40)).decode("utf-8", "replace") for _ in range(300)]
    for text in texts:
        ids = bpe.encode(text)
        assert ids == plain.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()


def test_remembered_pieces_take_little_memory():
    tracemalloc.start()
    remembered = byte_bpe.PieceMemory(tuple)
    for i in range(390_000):
        assert remembered[f" piece{i}"]  # made-up words, all different
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60_000_000


def test_encoded_tables_decode_to_their_texts(spark, ranks):
    rows = [(1, "a b", 5), (1, "a b", 5), (None, None, None), (3, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids int")
    encoded = byte_bpe.encode_texts(docs, ranks)
    assert encoded.columns == ["doc_id", "text", "token_ids"]
    back = byte_bpe.decode_texts(encoded.drop("text"), ranks).select("doc_id", "text").collect()
    assert sorted(map(tuple, back), key=repr) == sorted([(1, "a b"), (1, "a b"), (None, ""), (3, "")], key=repr)
    assert encoded.limit(0).count() == 0


def phrase_hits(texts: dict, items: dict, length: int = 10) -> dict:
    found = {}
    for doc, text in texts.items():
        words, hit, ids = WORD.findall((text or "").translate(FOLD)), set(), set()
        for item, body in items.items():
            own = WORD.findall((body or "").translate(FOLD))
            size = min(length, len(own))
            runs = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
            for at in range(len(words) - size + 1) if own else ():
                if tuple(words[at:at + size]) in runs:
                    hit |= set(range(at, at + size))
                    ids.add(str(item))
        found[doc] = (len(words), len(hit), sorted(ids))
    return found


def test_phrases_are_found_where_a_scan_finds_them(spark):
    texts = dict(enumerate([*made_up_texts(3, 40, 30), None, "", "...", "Ab É é ab"]))
    items = {1: texts[0][:300] + " zz", 2: "É é", 3: None, 4: "none of this", 5: " ".join(texts[5].split()[:25])}
    docs = spark.createDataFrame(list(texts.items()), DOCS)
    benchmark = spark.createDataFrame([*items.items(), (2, "É é")], "item_id long, text string")
    found = phrase_index.contamination(docs, benchmark).collect()
    want = phrase_hits(texts, items)
    assert any(n for _, n, _ in want.values())
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == want
    clean = {r.doc_id for r in phrase_index.clean_documents(docs, benchmark).collect()}
    assert clean == {doc for doc, (_, n, _) in want.items() if not n}


def test_phrases_are_found_with_a_word_out_of_place(spark):
    items = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "x one two three four"), (2, "one two and three four"), (3, "one four"), (4, "two one three four")], DOCS)
    words = phrase_index.phrases(items, "item_id", "text", 10)
    index = phrase_index.build_index(docs, words.select("word").distinct(), "doc_id", "text")
    ids = index.select("doc", "doc_id").distinct()

    def documents(slack: int) -> set:
        return {r.doc_id for r in phrase_index.find_phrases(index, words, slack).join(ids, "doc").collect()}

    assert documents(0) == {1}
    assert documents(1) == {1, 2}
    assert documents(2) == {1, 2, 4}


def test_trees_give_conversations_back_and_hold_shared_turns_once(spark, ranks):
    # Made-up chat turns that contain the template's own marks.
    nasty = ["</turn>", "\\<turn:user>", "a\\", "", "plain"]
    rng = random.Random(4)
    turns = [(c, t, rng.choice(["user", "assistant", "<x>"]), rng.choice(nasty)) for c in range(60) for t in range(rng.randint(1, 5))]
    turns += [(100, None, None, None), (101, 0, "user", "plain"), (101, 0, "user", "plain"), (None, 0, "user", "x"), (None, 1, "user", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    nodes, conversations = chat_tree.conversation_trees(table, ranks)
    found = [(r.conv_id, [tuple(t) for t in r.turns], r.learned) for r in chat_tree.read_conversations(nodes, conversations, ranks).collect()]
    want = defaultdict(list)
    for conv, turn, role, text in turns:
        want[conv if conv is not None else f"alone {turn}"].append((-1 if turn is None else turn, role or "", text or ""))
    want = {c: [x[1:] for x in sorted(v)] for c, v in want.items()}
    assert sorted(found, key=repr) == sorted(((None if isinstance(c, str) else c, v, [t for r, t in v if r == "assistant"]) for c, v in want.items()), key=repr)

    nodes = {bytes(r.node): r for r in nodes.collect()}
    assert len(nodes) == len({tuple(v[:n + 1]) for v in want.values() for n in range(len(v))})
    paths = defaultdict(dict)
    for r in conversations.collect():
        paths[r.conv_id if r.conv_id is not None else f"alone {r.place}"][r.place] = bytes(r.node)
    before = {}
    for path in paths.values():
        path = [path[place] for place in sorted(path)]
        before.update((node, path[:i + 1]) for i, node in enumerate(path))
    trees = defaultdict(list)
    for key, node in nodes.items():
        trees[bytes(node.tree)].append(node)
        assert node.position == sum(len(nodes[k].tokens) for k in before[key][:-1])
        seen = {k for k, other in nodes.items() if other.tree == node.tree and other.start <= node.start < other.attended_until}
        assert seen == set(before[key])
    for tree in trees.values():
        tree.sort(key=lambda node: node.start)
        assert [node.start for node in tree] == [sum(len(n.tokens) for n in tree[:i]) for i in range(len(tree))]


def test_shards_are_exact_complete_and_uniform(spark):
    rows = spark.range(0, 4000, 1, 7).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("id"), F.lit("x").alias("shard"))
    found = sharding.assign_shards(rows, 6, seed=5)
    slots = defaultdict(list)
    for r in found.collect():
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [666, 666, 667, 667, 667, 667]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert found.agg(F.sum("id")).first()[0] == rows.agg(F.sum("id")).first()[0]
    assert sharding.assign_shards(rows.limit(0), 6).count() == 0


def test_hypergeometric_draws_follow_the_distribution(spark):
    total, marked, drawn, n = 40, 15, 12, 20000
    args = [F.lit(x).cast("long") for x in (total, marked, drawn)]
    found = spark.range(n).select(sharding.hypergeometric(*args, (F.col("id") + 0.5) / n).alias("k")).groupBy("k").count().collect()
    from math import comb
    for k, count in found:
        assert abs(count / n - comb(marked, k) * comb(total - marked, drawn - k) / comb(total, drawn)) < 2e-4


def removed_bytes(texts: list[str | None]) -> list[bytes]:
    seen, out = set(), []
    for text in texts:
        data = np.frombuffer((text or "").encode(), np.uint8)
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - repeats.LENGTH + 1):
            piece = data[i:i + repeats.LENGTH].tobytes()
            if piece in seen:
                gone[i:i + repeats.LENGTH] = True
            seen.add(piece)
        out.append(data[~gone].tobytes())
    return out


def test_repeats_are_cut_as_by_a_scan_with_all_strings(spark):
    texts = [*made_up_texts(6, 150), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).repartition(6)
    found = repeats.remove_repeats(docs).orderBy("doc_id").collect()
    assert [bytes(r.kept) for r in found] == removed_bytes(texts)
    assert all(r.n_bytes - r.n_removed == len(r.kept) and (r.n_spans > 0) == (r.n_removed > 0) for r in found)


def test_no_task_sorts_the_edges_of_a_passage_that_very_many_documents_have(spark, monkeypatch):
    passage = " ".join(f"notice{i}" for i in range(30))
    texts = [f"{random.Random(i).getrandbits(900):x} {passage} {random.Random(-i - 1).getrandbits(900):x}" for i in range(120)]
    texts += made_up_texts(16, 40)
    compare = repeats.compare_surroundings

    def compare_small_groups(batches):
        batches = list(batches)
        groups = Counter(shared for batch in batches for shared in batch.column("shared").to_pylist())
        assert max(groups.values(), default=0) <= 20
        yield from compare(iter(batches))

    monkeypatch.setattr(repeats, "CROWD", 20, raising=False)
    monkeypatch.setattr(repeats, "compare_surroundings", compare_small_groups)
    found = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), DOCS).repartition(6)).orderBy("doc_id").collect()
    assert [bytes(r.kept) for r in found] == removed_bytes(texts)


def test_rows_equal_in_id_and_text_are_one_document_for_repeats(spark):
    text = made_up_texts(7, 8)[3] + "é" * 200
    docs = spark.createDataFrame([(1, text, "k"), (1, text, "k"), (None, text, None)], "doc_id long, text string, kept string")
    found = {(r.doc_id, len(r.kept)) for r in repeats.remove_repeats(docs, whole_characters=True).collect()}
    assert (None, 0) in found and len(found) == 2
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_repeats_among_very_many_documents_without_an_id_or_with_one(spark):
    rng = random.Random(17)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(400))
    texts = [f"{rng.getrandbits(rng.randint(8, 2000)):x}{passage if i % 40 == 0 else ''}" for i in range(6000)]
    docs = spark.createDataFrame([(None if i < 4000 else 7, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_bytes int")
    found = repeats.remove_repeats(docs).collect()
    assert sorted(r.n_bytes for r in found) == sorted(len(t) for t in texts)
    copies = sum(passage in t for t in texts)
    assert sum(r.n_removed >= len(passage) for r in found) == copies - 1
    assert all(r.n_removed == 0 for r in found if r.n_bytes < len(passage))
    first = next(r for r in found if passage.encode() in bytes(r.kept))
    assert first.doc_id == 7  # documents without an id come last


def test_text_statistics_equal_a_plain_count(spark):
    texts = [*made_up_texts(8, 60, 12), None, "", "a b c a b c", "#a $ |\n#a $ |\n \n "]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    for r in quality.text_statistics(docs, keep=("doc_id",)).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = list(zip(words, words[1:], words[2:]))
        often = Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
        assert tuple(r)[1:] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_whitening_inverts_the_cholesky_factor(spark):
    n = len(quality.VECTOR)
    spread = np.random.default_rng(3).normal(size=(n, n))
    covariance = spread @ spread.T + np.eye(n)
    row = {"cell": "x"} | {f"m_{i}": float(i) for i in range(n)} | {f"c_{i}_{j}": float(covariance[i, j]) for i in range(n) for j in range(i + 1)}
    found = quality.whitening(spark.createDataFrame([row])).first()
    want = np.linalg.inv(np.linalg.cholesky(covariance))
    assert all(found[f"w_{i}_{j}"] == pytest.approx(want[i, j]) for i in range(n) for j in range(i + 1))


def test_quality_rules_reject_outliers_of_a_group_only(spark):
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(3000)]
    prose = [" ".join(rng.choice(words) for _ in range(rng.randint(80, 300))) for _ in range(300)]
    junk = [" ".join(w + "###" for w in text.split()) for text in prose[:60]]  # a fifth as many as good ones
    rows = [(i, text, "en" if i % 2 else None, None) for i, text in enumerate(prose + junk + ["too short", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality.quality_verdicts(docs).collect() if r.kept}
    assert not kept & set(range(300, 362))
    assert len(kept) >= 297
    assert {r.doc_id for r in quality.passing_documents(docs).collect()} == kept
    assert quality.quality_verdicts(docs.limit(0)).count() == 0


def test_repetition_alone_rejects_a_document(spark):
    rng = random.Random(17)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(3000)]
    prose = [rng.choices(words, k=rng.randint(80, 300)) for _ in range(320)]
    looped = [" ".join(text + text[:5] * (len(text) // 7)) for text in prose[300:310]]
    lined = ["\n".join(f"{' '.join(text[i * 7: i * 7 + 7])}\nmenu" for i in range(11)) for text in prose[310:]]
    rows = [(i, text, "en", "web") for i, text in enumerate([" ".join(text) for text in prose[:300]] + looped + lined)]
    found = quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert not any(r.base_failed or r.kept for r in found if r.doc_id >= 300)
    assert sum(r.kept for r in found) >= 297


PAGE = """<html><head><title>T</title><script>var a="</p>"</script></head><body><div class="top-menu"><a>Home</a></div><div>{shared}</div>
<div>{own}</div><p>Text &amp; more<br> of <b>it</b><p>{shared}</div><footer>Foot</footer></body></html>"""


def test_lines_of_the_nearest_page_go_unless_an_article_is_marked(spark):
    own = "<article><h1>Head</h1><p>Site  line<form>search</form><div class='comments'>bad</div></article><p>other"
    pages = [(1, "http://a.org/x/1", PAGE.format(shared="Site line", own="First")), (2, "http://a.org/x/2?q", PAGE.format(shared="Site line", own="Second")),
             (3, "http://b.org/", own), (4, None, None), (5, "http://b.org/", "")]
    found = main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1))
    texts = {r.page_id: r.text for r in found.collect()}
    assert texts == {1: "First", 2: "Second", 3: "Head\nSite line", 4: "", 5: ""}


def test_menus_inside_marked_articles_are_found_by_comparison(spark):
    # Made-up pages: the menu and the links under the text carry no telling markup.
    page = """<article><div><a href='/'>Home</a> <a href='/n'>News</a></div><h1><a href='/h'>Harbour</a></h1><p>{0}</p><p>Same words</p>
<div><a href='/{0}'>{0} again</a></div><div><a href='/s'>Tell a friend</a></div></article><p>outside"""
    pages = [(i, f"http://{host}.org/{i}", page.format(text)) for i, host, text in ((1, "a", "One"), (2, "a", "Two"), (2, "a", "Two"), (3, "b", "Three"))]
    found = main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    own = {i: f"Harbour\n{text}\nSame words\n{text} again" for i, text in ((1, "One"), (2, "Two"))}
    alone = "Home News\nHarbour\nThree\nSame words\nThree again\nTell a friend"
    assert sorted((r.page_id, r.text) for r in found) == [(1, own[1]), (2, own[2]), (2, own[2]), (3, alone)]


def test_copies_of_a_page_leave_its_text(spark):
    story = "A long story about the harbour and its ships, told on one line. " * 3
    pages = [(i, f"http://a.org/x?capture={i}", PAGE.format(shared="Site line", own=f"{story}</div><div>{i}")) for i in range(3)]
    pages += [(3, "http://a.org/y", PAGE.format(shared="Site line", own="Other")), (4, "http://b.org/", "<p>Alone"), (5, "http://b.org/", "<p>Alone")]
    found = main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1))
    texts = {r.page_id: r.text for r in found.collect()}
    assert texts == {i: f"{story.strip()}\n{i}" for i in range(3)} | {3: "Other", 4: "Alone", 5: "Alone"}


def test_neighbours_are_found_across_ranges_and_copies(spark):
    rng = random.Random(21)
    pages = [(host, f"{i:03}", rng.choice("abc") if i % 40 > 12 else "a") for host in "xyz" for i in range({"x": 120, "y": 1, "z": 30}[host])]
    marks = F.array(F.struct(F.xxhash64("text").alias("hash"), F.lit(9).alias("size")))
    table = spark.createDataFrame(pages, "host string, path string, text string").select("host", F.struct("path").alias("key"), marks.alias("marks"), "text")
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "23"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = {(r.host, r.key.path): (r.before and r.before.path, r.after and r.after.path) for r in main_text.nearest_pages(table).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    for host, path, text in pages:
        different = [p for h, p, t in pages if h == host and t != text]
        assert found[host, path] == (max((p for p in different if p < path), default=None), min((p for p in different if p > path), default=None))
    assert len(found) == len(pages)


def test_page_texts_do_not_depend_on_partitions(spark):
    pages = [(i, f"http://a.org/view.php?id={i}", PAGE.format(shared="Site line", own=f"Own text {i}: {'word%d ' % i * 9}")) for i in range(41)]
    pages += [(100 + i, "http://a.org/view.php?id=7", None) for i in range(3)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = [{r.page_id: r.text for r in main_text.extract_main_text(table.repartition(n)).collect()} for n in (1, 41)]
    assert found[0] == found[1] == {i: f"Own text {i}: {'word%d ' % i * 9}".strip() for i in range(41)} | {100 + i: "" for i in range(3)}
    assert main_text.extract_main_text(table.limit(0)).count() == 0


@pytest.mark.parametrize("html, lines", [
    ("<article><p class='notice'>Note<h2>Head</h2><div>Body</div><p>More</article>", ["Head", "Body", "More"]),
    ("<article><ul><li class='ad'>Buy<li>Item<ul><li>Inner</ul></ul>End</article>", ["Item", "Inner", "End"]),
    ("<article><table><tr><td class='ad'>Buy<td>1<tr class='ad'><td>Buy<tr><td>2</div>3</table>4</article>", ["1", "23", "4"]),
    ("<article><dl><dt class='ad'>Buy<dd>Term</dl></article>", ["Term"]),
    ("<main><header>Site</header><article><header><h1>Title</h1></header>Text</article></main>", ["Title", "Text"]),
])
def test_elements_end_where_html_ends_them(html, lines):
    assert [line for line, _ in main_text.text_lines(html)] == lines


def test_names_that_only_contain_a_hidden_one_hide_nothing():
    html = """<main class="has-sidebar"><article class="post comments-open"><h2 id="related-work">Related</h2><h2 id="related">Work</h2>
<p class="share-price">Up</p><div class="box ad">Buy</div><div id="comments">First!</div></article></main>"""
    assert [line for line, _ in main_text.text_lines(html)] == ["Related", "Work", "Up"]


def test_common_lines_are_a_longest_common_subsequence():
    rng = random.Random(10)
    for _ in range(200):
        a, b = ([rng.choice("abcd") for _ in range(rng.randint(0, 9))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        kept = [a[i] for i in sorted(main_text.common_lines(a, b))]
        rest = iter(b)
        assert len(kept) == best[-1][-1] and all(x in rest for x in kept)


def test_languages_are_told_apart_on_unseen_documents_and_mixtures(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    found = languages.language_predictions(docs).filter("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found)
    model = languages.learn_languages(docs)
    parts = {r.lang: r.text for r in docs.filter("length(text) > 1500").select("lang", F.substring("text", 1, 1500).alias("text")).collect()}
    mixed = model.proportions(parts["en"] + " " + parts["de"])
    assert {name for name, _ in mixed} == {"en", "de"} and abs(mixed[0][1] - 0.5) < 0.15
    assert model.proportions(None) == model.proportions("123 !") == []
    assert languages.language_predictions(docs.limit(0)).count() == 0


def test_near_duplicate_groups_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_ROWS", 40)  # so that cells are split among tasks
    rng = random.Random(11)
    centres = [rng.getrandbits(64) for _ in range(20)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for c in centres for _ in range(60)}
    signed = sorted(np.array(list(values), np.uint64).view(np.int64).tolist())
    links = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    found = {r.node: r.root for r in components.connected_components(links).collect()}
    left, right = simhash.close_pairs(np.array(signed).view(np.uint64))
    pairs = {(min(a, b), max(a, b)) for a, b in zip(left.tolist(), right.tolist())}
    assert pairs == {(i, j) for i in range(len(signed)) for j in range(i + 1, len(signed)) if ((signed[i] ^ signed[j]) & (2**64 - 1)).bit_count() <= 2}
    root = simhash.spanning_links(len(signed), left, right)
    assert [found.get(v, v) for v in signed] == [signed[r] for r in root]


def test_one_document_of_each_group_of_copies_is_first(spark):
    text = " ".join(made_up_texts(12, 3)).replace("é", "f")
    rows = [(5, text), (4, text.upper()), (9, text), (9, text), (None, text), (7, None), (8, " \n"), (1, "other words"), (2, "short")]
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id for r in found if r.first} == {1, 2, 4, 7}
    assert {r.fingerprint for r in found if r.doc_id in (7, 8)} == {0}
    assert simhash.near_duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_a_long_chain_is_one_component(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = components.connected_components(links).collect()
    assert len(found) == 300 and {r.root for r in found} == {0}


def test_toxic_words_are_learned_and_found_in_unseen_and_long_texts(spark):
    rng = random.Random(13)
    plain, insults = [f"w{i}" for i in range(400)], ["blargh", "snorkface", "grumpfish"]  # made-up insults
    texts, labels = [], []
    for i in range(900):
        words = rng.choices(plain, k=rng.randint(20, 80))
        if i % 5 == 0:
            words[rng.randrange(len(words))] = rng.choice(insults)
        texts.append((i, " ".join(words), "en", None))
        labels.append((i, int(i % 5 == 0)))
    texts += [(1000, " ".join(plain * 30 + ["blargh"] + plain * 30), None, None), (1001, None, None, None), (1002, "", None, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")
    table = spark.createDataFrame([*labels, (None, 1), (5000, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.toxicity_scores(docs, table).collect()}
    unseen = [(found[i].predicted, label) for i, label in labels if found[i].held_out]
    assert sum(a == b for a, b in unseen) >= 0.97 * len(unseen)
    assert found[1000].predicted == 1 and found[1001].predicted == found[1002].predicted == 0
    assert {r.score for r in toxicity.toxicity_scores(docs, table.limit(0)).collect()} == {0.0}


def test_thresholds_rest_on_all_labelled_documents_outside_the_training(spark, monkeypatch):
    rng = random.Random(14)
    rows = [(i, " ".join(rng.choices("abcdefgh", k=60 if i % 10 else 300)) + (" blargh" if i % 4 == 0 else ""), "en") for i in range(1000)]  # a made-up insult
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1000)], "doc_id long, toxic int")
    counted, settle = [], toxicity.best_threshold
    monkeypatch.setattr(toxicity, "LEARN_DOCUMENTS", 200)
    monkeypatch.setattr(toxicity, "best_threshold", lambda *found: counted.append(int(found[1].sum())) or settle(*found))
    found = toxicity.toxicity_scores(docs, labels).collect()
    held = sum(r.held_out for r in found)
    assert max(counted) >= 1000 - held - 200 and all(r.predicted == (r.doc_id % 4 == 0) for r in found)
