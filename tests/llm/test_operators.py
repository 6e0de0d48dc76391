"""The operators on small tables with odd rows, against brute force or answers worked out by hand."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from headway.llm import chat, language_id, mixing, secret_scan, shingles, tiling, urls, vectors
from headway.llm.components import components
from headway.llm.scratch import written

DOCS = "doc_id long, text string, source string"


def test_perspectives_swap_the_assistant_and_survive_markers(spark):
    # An invented conversation.
    turns = [(1, 0, "ann", "hi <|end|>"), (1, 1, "bob", None), (1, 1, "bob", None), (1, None, None, "late"), (2, 0, "system", "x")]
    views = chat.perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((v.speaker, v.part) for v in views) == [(s, p) for s in ("ann", "bob") for p in (0, (1 << 63) - 1)]
    ann = next(v for v in views if v.speaker == "ann" and v.part == 0)
    assert ann.text == "<|turn|>assistant<|text|>hi <||end|><|end|>\n<|turn|>user bob<|text|><|end|>\n"
    assert sum(m.n_chars for m in ann.mask) == len(ann.text)
    assert [m.learn for m in ann.mask] == [False, True, False, False]
    back = spark.createDataFrame([("<|a<||b<",)], "t string").select(chat.unescaped(chat.escaped(F.col("t")))).first()[0]
    assert back == "<|a<||b<"


def test_secrets_match_a_plain_search_and_only_new_pairs_are_scanned(spark):
    # Invented credentials.
    texts = ["é password = 'abcdefgh1' x", "token=secret: abcdefghij", "AKIA" + "B" * 12 + " " + "0af" * 12, None, "", "api_key:\nno"]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts + texts[:1])], DOCS)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.found or []] for r in secret_scan.scan_documents(docs).collect()}
    for i, text in enumerate(texts + texts[:1]):
        expected = []
        for rule in secret_scan.BASE_RULES:
            for m in re.finditer(rule.pattern, text or ""):
                if len(m.group(1 if rule.has_value else 0)) >= rule.least:
                    expected.append((rule.kind, m.start(), m.end()))
        assert found[i] == sorted(expected, key=lambda s: s[1])
    ledger = secret_scan.scan_unseen(docs)
    assert ledger.count() == 5 * len(secret_scan.RULES)  # five different texts
    assert secret_scan.scan_unseen(docs, ledger=ledger).count() == 0


def test_mixture_meets_targets_and_caps_small_sources(spark):
    rows = [(i, "w " * (i % 7 + 1), "a") for i in range(400)] + [(1000 + i, "w w", "b") for i in range(10)] + [(2000, None, None)]
    sized, plan = mixing.plan_mixture(spark.createDataFrame(rows, DOCS))
    taken = mixing.with_plan(sized, plan).groupBy("source").agg(
        F.sum(F.col("size") * mixing.copies()).alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")
    )
    taken = {r.source: r for r in taken.collect()}
    assert taken["b"].taken == taken["b"].target == 3 * taken["b"].size
    assert abs(taken["a"].taken - taken["a"].target) <= 7
    assert taken[None].taken == 0


def test_components_of_a_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 99), (5, 5)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 99: 99, 100: 99}


@pytest.mark.parametrize("leaf", [shingles.LEAF, 3])
def test_similar_documents_match_all_pairs(spark, monkeypatch, leaf):
    monkeypatch.setattr(shingles, "LEAF", leaf)
    rng = np.random.default_rng(2)
    base = [[f"w{n}" for n in rng.integers(0, 500, 60)] for _ in range(4)]
    # The last two share exactly 80% of their runs, and the smaller set may miss none.
    texts = [None, "", "a b", "A  b", "c", "a b c d e f g h i", "a b c d e f g h"]
    for words in base:
        for k in (0, 1, 1, 2, 6, 9):
            copy = list(words)
            copy[k * 5 : k * 6] = ["new"] * k
            texts.append(" ".join(copy))
    docs = [(i, t, "s") for i, t in enumerate(texts)]
    sets = [set(s.tolist()) for s in shingles.shingle_sets(texts)]
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingles.similar_documents(spark.createDataFrame(docs, DOCS)).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_phrases_shared_by_chance_join_no_groups(spark):
    pairs = [(100 * (i // 2) + run, i) for i in range(12) for run in range(12)]
    by_chance = [(5000 + i, i + j) for i in range(1, 11, 2) for j in (0, 1)]
    crowd = [(9000 + run, i) for i in range(20, 30) for run in range(32)]
    shared = spark.createDataFrame([(*row, True) for row in pairs + by_chance + crowd], "run long, same long, first boolean")
    classes = spark.createDataFrame([(i, i, 100) for i in (*range(12), *range(20, 30))], "same long, id long, n long")
    found = {r.id: r.group for r in shingles._groups(shared, classes).collect()}
    assert found == {i: i // 2 * 2 for i in range(12)} | dict.fromkeys(range(20, 30), 20)


def test_sets_of_a_large_group_are_sent_to_few_leaves(spark, monkeypatch):
    monkeypatch.setattr(shingles, "LEAF", 1)
    linked, sent = shingles._linked, []

    def counted(sets, *by):
        if "high" in by:
            sent.append(sets.count())
        return linked(sets, *by)

    monkeypatch.setattr(shingles, "_linked", counted)
    # Each set shares 18 of 20 runs with the next one, and fewer with those after that.
    rows = [(0, i, np.arange(2 * i + 1, 2 * i + 21, dtype=np.uint64).tobytes()) for i in range(40)]
    sets = written(spark.createDataFrame(rows, "group long, id long, runs binary"), "sets")
    links = shingles.link_groups(sets, lambda found: found.select("id", F.lit(0).cast("long").alias("group")))
    assert {r.component for r in components(links).collect()} == {0}
    assert sent == [40 * shingles.ACROSS]


def test_one_row_stays_of_near_copies_that_repeat_an_id(spark):
    rows = [(7, "a b c d e f", "s")] * 3 + [(7, "other words", "s"), (5, "other words", "s"), (8, None, "s"), (8, None, "s"), (9, None, "s")]
    kept = corpus_pipeline.near_duplicates(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == [(5, "other words"), (7, "a b c d e f"), (8, ""), (9, "")]


def test_contaminated_documents_and_short_items(spark):
    items = spark.createDataFrame([(1, "a b c d e f g h i j"), (2, "x y"), (3, None)], "item_id long, text string")
    docs = [(1, "q f g h i j q a b c d e q", "s"), (2, "a b c d q e f g h", "s"), (3, "q X  y q", "s"), (4, None, "s")]
    found = tiling.contaminated(spark.createDataFrame(docs, DOCS), items).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in found) == [(1, 1, 1.0), (3, 2, 1.0)]


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    x = np.repeat(rng.normal(size=(30, 8)), 4, axis=0)
    x[::2] += rng.normal(size=x[::2].shape) * 0.05
    rows = [(i, [float(v) for v in r], i % 2 if i % 9 else None) for i, r in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 8, 1), (902, [None] + [1.0] * 7, 1), (903, [float("nan")] * 8, 1), (904, [1.0], 1), (905, [], 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in vectors.link_vectors(frame).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.93
    expected = {i: sum(close[i, j] and rows[i][2] == rows[j][2] is not None for j in range(len(x)) if j != i) for i in range(len(x))}
    assert found == expected | {r[0]: 0 for r in odd}


def test_vectors_of_every_length_link_among_themselves(spark):
    rows = [(i, [1.0, 2.0, 3.0], 1) for i in range(3)] + [(10, [1.0, 2.0], 1), (11, [1.0, 2.1], 1), (12, [1.0, 2.0], 1), (20, [1.0], 1), (21, [3.0], 1), (22, [-1.0], 1)]
    found = vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    expected = {0: (2, 0), 1: (2, 0), 2: (2, 0), 10: (2, 10), 11: (2, 10), 12: (2, 10), 20: (1, 20), 21: (1, 20), 22: (0, 22)}
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected


def test_urls_follow_the_longest_rule(spark):
    cases = ["http://A.Example.org/es/x?q", "https://example.org/en/15", "http://x.com/de/", "http://notcom/fr/", "nothing", None]
    pages = spark.createDataFrame([(i, u, "<p>fine words here</p>") for i, u in enumerate(cases)], "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages).collect()}
    assert found[0] == ("a.example.org", "/es/x", "example.org/es/", "block")
    assert found[1][2:] == ("example.org/en/1", "block")
    assert found[2][2:] == ("com/de/", "block")
    assert found[3] == ("notcom", "/fr/", None, "allow")
    assert found[4] == found[5] == ("", "", None, "allow")


def test_hosts_with_far_more_junk_than_the_crawl_are_blocked(spark):
    # Invented pages: two in five of the bad domain's are junk, and one in forty of the others'.
    fine, junk = "<p>fine words here</p>", "BUY!! NOW!! WIN!! "
    hosts = [(f"www.good{i}.net", 1) for i in range(20)] + [("a.bad.net", 16), ("b.bad.net", 16)]
    rows = [(f"http://{host}/{i}", junk if i < n else fine) for host, n in hosts for i in range(40)]
    rows += [("http://new.bad.net/", None), ("http://new.good1.net/", None), ("http://other.org/", None)] + [("no url", junk)] * 9
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, html string")
    found = urls.judge_urls(pages, rules=()).groupBy("host").agg(F.collect_set("verdict").alias("v"), F.count("*").alias("n")).collect()
    assert {r.host for r in found if r.v == ["block"]} == {"a.bad.net", "b.bad.net", "new.bad.net"}
    assert sum(r.n for r in found if r.v == ["allow"]) == len(rows) - 81


def test_language_of_texts_without_letters_or_labels(spark):
    docs = spark.createDataFrame([(1, "12 !"), (2, None), (3, "words")], "doc_id long, text string")
    assert {r.lang_pred for r in language_id.identify(docs, [], None).collect()} == {"und"}


def test_stored_tables_go_through_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)]), pa.array([batch.nbytes])], ["n", "size"])

    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    found = written(texts.mapInArrow(sizes, "n long, size long"), "sizes").agg(F.sum("n"), F.max("size")).first()
    assert found[0] == 3000 and found[1] < 6 << 20
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before
