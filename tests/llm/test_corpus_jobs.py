"""Corpus operators on small made-up tables, against plain Python versions."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.llm import (decontamination, mixing, recurrent, scaled_sketch, token_counts,
                            toxicity, url_blocks, warc)

DOCS = "doc_id long, text string"
RNG = random.Random(4)
WORDS = ["".join(RNG.choice("abcdefgh") for _ in range(RNG.randrange(2, 9))) for _ in range(900)]


@pytest.fixture(autouse=True)
def own_numbers():
    """Every test draws the same numbers, whichever tests run before it."""
    RNG.seed(4)


def fresh(count):
    return " ".join(RNG.choice(WORDS) for _ in range(count))


# --- token counts

def test_sections_add_up_to_the_whole_text(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(ranks, "rb") as file:
        encoding, _ = token_counts.load_encoding(file.read())
    rows = [(1, "One é\n\n\n  two\nthree"), (2, None), (3, ""), (None, "x"), (4, fresh(3000))]
    docs = spark.createDataFrame(rows, DOCS).withColumn("start", F.lit(1))
    for rule in token_counts.RULES:
        found = token_counts.section_token_counts(docs, ranks, rule).collect()
        totals = Counter()
        for r in found:
            totals[r.doc_id] += r.n_tokens
        for doc_id, text in rows:
            assert totals[doc_id] == pytest.approx(len(encoding.encode_ordinary(text or "")))
        assert [(r.start, r.end) for r in found if r.doc_id == 1] == [(0, 6), (6, 7), (7, 8), (8, 14), (14, 19)]


def test_very_long_white_space(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(ranks, "rb") as file:
        data = file.read()
    (encoding, _), (gaps, _) = token_counts.load_encoding(data), token_counts.load_encoding(data, r"\s+")
    for text in ("a" + " " * 300_000 + "b c", "\n" * 200_000 + " x", " " * 150_000):
        assert token_counts.encode(encoding, gaps, text) == encoding.encode_ordinary(text)
    docs = spark.createDataFrame([(1, " " * 2_000_000 + "x"), (2, "a" + "\n" * 50_000 + "b")], DOCS)
    found = Counter()
    for r in token_counts.section_token_counts(docs, ranks).collect():
        found[r.doc_id] += r.n_tokens
    assert found[1] > 0 and found[2] == len(encoding.encode_ordinary("a" + "\n" * 50_000 + "b"))
    assert token_counts.section_token_counts(docs.limit(0), ranks).count() == 0


def test_rules_for_tokens_that_cross_a_boundary():
    bounds, cuts = np.array([0, 3, 7, 8]), np.array([0, 4, 8])  # the second token has one byte before 4
    assert token_counts.shares(bounds, cuts, "first").tolist() == [2, 1]
    assert token_counts.shares(bounds, cuts, "middle").tolist() == [1, 2]
    assert token_counts.shares(bounds, cuts, "split").tolist() == [1.25, 1.75]


# --- benchmark search

def test_finds_items_and_nothing_else(spark):
    items = [(i, fresh(20) + ".\n" + fresh(12)) for i in range(30)] + [(90, None), (91, " "), (None, fresh(9))]
    docs = [(i, fresh(400)) for i in range(40)] + [(90, None), (91, "")]
    for i in (3, 17, 25):
        docs[i] = (i, fresh(150 * i % 333) + " " + items[i][1].upper() + " " + fresh(70))
    half = items[5][1].split("\n")[0]
    docs.append((60, fresh(50) + " " + half))  # a question without its answer
    for size in (1000, 10):
        found = decontamination.benchmark_matches(
            spark.createDataFrame(docs + docs[3:4], DOCS), spark.createDataFrame(items, "item_id long, text string"),
            index_items=size).collect()
        assert sorted((r.doc_id, r.item_id) for r in found) == [(3, 3), (17, 17), (25, 25)]


def test_finds_short_answers_that_touch_other_text(spark):
    items = [(i, fresh(20) + f".\nzq{i} zr{i}.") for i in range(6)]
    question = items[4][1].split("\n")[0]
    docs = [(0, fresh(90) + " " + items[0][1] + "$$$ " + fresh(50)), (1, fresh(90) + "(" + items[1][1] + ")"),
            (2, items[2][1] + fresh(50)), (3, items[3][1][:-1] + "ly " + fresh(50)),
            (4, question + " azq4 zr4s " + fresh(50)), (5, items[5][1].replace("\n", " so *") + "* " + fresh(9))]
    found = decontamination.benchmark_matches(
        spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (1, 1), (2, 2), (5, 5)]


def test_finds_every_text_of_an_item_id(spark):
    items = [(7, fresh(20) + ".\n" + fresh(9)) for _ in range(3)] + [(8, fresh(30))]
    docs = [(i, fresh(60) + " " + text + " " + fresh(60)) for i, (_, text) in enumerate(items)]
    found = decontamination.benchmark_matches(
        spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 7), (1, 7), (2, 7), (3, 8)]


# --- source mix

def test_mix_meets_targets(spark):
    rows = [(i, fresh(RNG.randrange(1, 60)), RNG.choice("aaaabbcdefg")) for i in range(900)]
    rows += [(2000, None, "a"), (2001, "", None), (2002, "one two", None), (2002, "one two", None), (None, "x", "b")]
    docs = spark.createDataFrame(rows, DOCS + ", source string").withColumn("size", F.lit("x"))
    found = mixing.mix_sources(docs, block=16).collect()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), [5, 2, 1] * 3))
    target, open_, left = {}, set(sizes), 1.5 * sum(sizes.values())
    while over := {s for s in open_ if weights[s] * left / sum(weights[x] for x in open_) > 2 * sizes[s]}:
        target |= {s: 2 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        open_ -= over
    target |= {s: weights[s] * left / sum(weights[x] for x in open_) for s in open_}
    assert len(found) == len(rows)
    assert sorted({round(r.target, 6) for r in found}) == sorted({round(t, 6) for t in target.values()})
    taken, squares = Counter(), Counter()
    for r in found:
        assert 0 <= r.taken <= 2 * r.size
        taken[round(r.target, 6), r.source_size] += r.taken
        squares[round(r.target, 6), r.source_size] += r.size ** 2
    for source, t in target.items():
        key, part = (round(t, 6), sizes[source]), t / sizes[source] % 1
        # Documents rounded one by one would spread by the root of this sum; pairing them spreads less.
        assert abs(taken[key] - t) <= (part * (1 - part) * squares[key]) ** 0.5 + 1e-6
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_sources(docs, block=16).collect()))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_every_document_gets_its_rate_on_average(spark):
    docs = spark.createDataFrame([(i, fresh(3 + i), "ab"[i % 2]) for i in range(12)], DOCS + ", source string")
    runs = [mixing.mix_sources(docs, block=4, seed=str(k)).collect() for k in range(16)]
    for doc_id in range(12):
        rows = [r for run in runs for r in run if r.doc_id == doc_id]
        rate = rows[0].target / rows[0].source_size
        assert len(rows) == 16 and {r.copies for r in rows} <= {int(rate), int(rate) + 1}
        assert abs(np.mean([r.copies for r in rows]) - rate) <= 4 * (rate % 1 * (1 - rate % 1) / 16) ** 0.5 + 1e-9


# --- URL verdicts

def test_verdicts(spark):
    rules = [url_blocks.Rule("block", "net", "/"), url_blocks.Rule("allow", "example.net", "/en/")]
    canonical = '<html><link href="{}" rel="canonical">'
    pages = [(1, "http://A.net/x?y", None, "a.net", "/x", "net/", "block"),
             (2, "https://www.Example.net/en/1#t", "", "www.example.net", "/en/1", "example.net/en/", "allow"),
             (3, "https://b.org/copy", canonical.format("http://a.net/x"), "b.org", "/copy", None, "block"),
             (4, "https://b.org/twin", canonical.format("https://b.org/copy"), "b.org", "/twin", None, "block"),
             (5, "https://c.org/1", canonical.format("https://example.net/en/1"), "c.org", "/1", None, "allow"),
             (6, None, "x", "", "", None, "allow"), (7, "net/x", "x", "", "", None, "allow"),
             (8, "https://badnet/", None, "badnet", "/", None, "allow")]
    table = spark.createDataFrame([p[:3] for p in pages], "page_id long, url string, html string")
    found = url_blocks.judge_urls(table, rules).collect()
    assert sorted(map(tuple, found)) == [(p[0], *p[3:]) for p in pages]
    assert url_blocks.judge_urls(table.limit(0), rules).count() == 0


def test_relative_links(spark):
    page = "http://a.org/b/c/d;p?q#s"
    cases = [("g", "http://a.org/b/c/g"), ("./g/", "http://a.org/b/c/g/"), ("/g", "http://a.org/g"),
             ("//h.org/g", "https://h.org/g"), ("?y=1&amp;z", "http://a.org/b/c/d;p?y=1&z"), ("#x", page),
             ("g?y/./x", "http://a.org/b/c/g?y/./x"), (".", "http://a.org/b/c/"), ("..", "http://a.org/b/"),
             ("../g", "http://a.org/b/g"), ("../../../../g", "http://a.org/g"), ("g.html#a", "http://a.org/b/c/g.html#a"),
             ("HTTPS://h.org/../x", "HTTPS://h.org/../x"), ("mailto:x@a.org", None)]
    table = spark.createDataFrame([(page, *c) for c in cases] + [
        ("http://a.org", "g", "http://a.org/g"), ("http://a.org", "?x", "http://a.org/?x")],
        "page string, href string, wanted string")
    found = table.withColumn("found", url_blocks.resolved(F.col("href"), F.col("page"))).collect()
    assert [(r.href, r.found) for r in found] == [(r.href, r.wanted) for r in found]


def test_relative_links_carry_blocks(spark):
    head = '<link rel="canonical" href="{}"><link rel="canonical" href="{}">'
    table = spark.createDataFrame([
        (1, "http://a.org/x/copy", head.format("other", "../bad/page?id=1&amp;n=2")),
        (2, "http://a.org/x/other", None), (3, "http://a.org/x/clean", None)],
        "page_id long, url string, html string")
    found = url_blocks.judge_urls(table, [url_blocks.Rule("block", "a.org", "/bad/")]).collect()
    assert sorted((r.page_id, r.verdict) for r in found) == [(1, "block"), (2, "block"), (3, "allow")]


# --- fingerprints

def test_fingerprints_of_edited_texts(spark):
    rows = [(i * 5, fresh(RNG.randrange(1, 500))) for i in range(60)] + [(7, None), (8, "")]
    rows += [(9, rows[2][1]), (400, "é" * 30)]
    found = {r.doc_id: r for r in scaled_sketch.compare_with_edits(
        spark.createDataFrame(rows, DOCS), parts=5).collect()}
    order = sorted((i, t or "") for i, t in rows)
    for (doc_id, text), (_, after) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        r = found[doc_id]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        if len(text) > 2000 and len(after) > 2000:
            assert 0.3 < r.near_edited < 0.75 and r.near_next < 0.2
    assert found[9].fingerprint == found[10].fingerprint and found[7].fingerprint == ""
    assert scaled_sketch.compare_with_edits(spark.createDataFrame([], DOCS)).count() == 0


def test_fingerprints_with_very_many_partitions(spark):
    docs = spark.createDataFrame([(i * 3, fresh(5 + i % 7)) for i in range(3000)], DOCS)
    columns = ["doc_id", "edited_sha256", "near_edited", "near_next"]
    runs = [sorted(scaled_sketch.compare_with_edits(docs, parts=parts).select(*columns).collect())
            for parts in (3, 1500)]
    assert runs[0] == runs[1] and len(runs[0]) == 3000


# --- toxicity

def test_gradients_match_differences():
    weights = {k: v.astype(float) for k, v in recurrent.initial_weights(1).items()}
    words = recurrent.word_features([b"ab", b"cde", b"x", b"yyyy"], {b"x": 1})
    ids, labels = np.array([[0, 1, 2, 3], [2, 2, -1, -1], [3, 1, 0, -1]]), np.array([1, 0, 1.0])
    _, slopes = recurrent.gradients(weights, words, ids, labels)
    for name, table in weights.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), table.shape)
        before, losses = table[at], []
        for change in (1e-3, -1e-3):
            table[at] = before + change
            losses.append(recurrent.gradients(weights, words, ids, labels)[0])
        table[at] = before
        assert slopes[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-3, rel=1e-3)


def test_held_out_toxicity(spark):
    rows = [(i, fresh(RNG.randrange(20, 200)) + (" zzinsult zzoaf " if i % 4 == 0 else " ") + fresh(20))
            for i in range(500)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int")
    docs = spark.createDataFrame(rows + [(900, None), (901, " "), (None, "x")], DOCS).withColumn("score", F.lit(1))
    found = toxicity.score_toxicity(docs, labels).collect()
    assert len(found) == 503
    unseen = [r for r in found if r.held_out and r.doc_id < 900]
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in unseen]) > 0.9
    assert all(r.score == 0 for r in found if r.doc_id in (900, 901))


# --- web archives

def test_archives_round_trip(spark):
    same = "<p>é\r\n\r\nsame</p>"
    pages = [(5, "http://a/ b", same), (3, None, same), (9, "http://c", same), (1, "u", None), (2, "u", ""),
             (4, "v", "WARC/1.1\r\n" + fresh(9000)), (None, "w", "alone")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    found = {r.page_id: r for r in warc.archive_round_trip(table).collect()}
    assert len(found) == len(pages)
    first = {5: 3, 9: 3, 2: 1}
    for page_id, _, html in pages:
        payload, r = (html or "").encode(), found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (
            len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert r.refers_to == first.get(page_id)
        assert r.record_type == ("revisit" if page_id in first else "response")
    assert warc.archive_round_trip(table.limit(0)).count() == 0
