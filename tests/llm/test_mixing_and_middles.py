"""Filter audits, source mixing and fill-in-the-middle against plain versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratebook.llm import fill_in_middle as fim
from ratebook.llm.filter_audit import audit_filters, text_counts
from ratebook.llm.source_mixing import mix_sources, schedules_in_turn, source_targets, training_order
from tests.llm.conftest import DOCUMENTS, words

WORD = r"[^\x20\x09-\x0D]+"
UNIT = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
ODD = [
    "", " ", "a", " a", "a ", "a b", "\n\na\tb \x0b", "É é É #x", "A" * 3000, "日本 語 日本 😀", "x\x00y x\x00y",
    "aa a aaa aa a", words(3, 4000), words(3, 4000) + " ", (words(4, 90) + "\n") * 60, "  " * 2000 + "z", "$ % & * | #",
]


# --- filter audit -----------------------------------------------------------------

def test_text_counts_equal_a_plain_count():
    for row, text in zip(text_counts(ODD).tolist(), ODD, strict=True):
        own = re.findall(WORD, text)
        assert row == [
            len(own), len(text), len(re.findall("[A-Z]", text)), len(re.findall("[#$%&*|]", text)), len(set(own)),
        ]


def test_words_with_equal_hashes_stay_apart(monkeypatch):
    monkeypatch.setattr("ratebook.llm.filter_audit.span_hashes", lambda sums, a, b: np.zeros(len(a), np.uint64))
    assert text_counts(["one two one six", "one"])[:, 4].tolist() == [3, 1]


def failures(rows):
    first = {}
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        first.setdefault(text or "", doc_id)
    for doc_id, text, part in rows:
        text = text or ""
        own = re.findall(WORD, text)
        tests = (
            len(own) < 100, 100 * len(set(own)) < 80 * len(own), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            re.search("[#$%&*|]", text), first[text] < doc_id,
        )
        yield doc_id, part or "", {f for f, fails in zip("ABCDE", tests) if fails}


def plain_audit(rows, good, toxic):
    found = defaultdict(Counter)
    tested = list(failures(rows))
    for part in {p for _, p, _ in tested}:
        for order in permutations("ABCDE"):
            for step, own in enumerate(order, 1):
                key = part, "".join(order), step
                for doc_id, _, failed in (t for t in tested if t[1] == part):
                    gone = bool(failed & set(order[: step - 1]))
                    found[key].update(
                        kept=not gone and own not in failed, removed=not gone and own in failed,
                        redundant=gone and own in failed, unique_fails=failed == {own},
                        good_lost=not gone and own in failed and doc_id in good,
                        toxic_lost=not gone and own in failed and doc_id in toxic,
                    )
    total = Counter()
    for (part, order, step), n in found.items():
        total[part, order[step - 1]] += n["removed"]
    return {k: (*(n[c] for c in (
        "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")), total[k[0], k[1][k[2] - 1]])
        for k, n in found.items()}


def test_audit_equals_running_every_order(spark):
    prose = [words(k, 120) for k in range(4)]
    texts = [None, "", *prose, prose[0], prose[0], "few words", prose[1].upper(), prose[2] + " #", "a b " * 80, "a b " * 80 + "$"]
    rows = [(k, t, ("en", "fr", None, "")[k % 4]) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    # A label for an unknown document, a repeated one and null values.
    marks = [(k, int(k % 2 == 0), int(k % 3 == 0)) for k in range(10)] + [(99, 1, 1), (2, 1, 0), (10, None, None), (None, 1, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_filters(docs, labels).collect()}
    assert found == plain_audit(rows, {k for k in range(0, 10, 2)}, {k for k in range(0, 10, 3)})
    assert len(found) == 3 * 600


def test_audit_of_odd_tables(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(documents([]), labels).count() == 0
    # Repeated rows and rows without id: one of them passes the copy filter.
    rows = documents([(1, "a"), (1, "a"), (None, "a"), (None, "b")]).withColumn("failed", F.lit(1)).withColumn("part", F.lit("x"))
    last = audit_filters(rows, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (last.part, last.kept, last.removed) == ("en", 2, 2)


# --- source mixing ----------------------------------------------------------------

def plain_targets(sizes, weights):
    """Share all words by weight; what exceeds a limit is shared again among the others."""
    targets, left, open_ = {}, float(sum(sizes.values())), dict(weights)
    while open_:
        level = left / sum(open_.values())
        over = [s for s in open_ if level * weights[s] > 3 * sizes[s]]
        if not over:
            return targets | {s: level * w for s, w in open_.items()}
        for s in over:
            targets[s] = 3.0 * sizes[s]
            left -= targets[s]
            del open_[s]
    return targets


@pytest.fixture(scope="module")
def mixture(spark):
    sizes = {None: 40, "a": 900, "B": 5, "é": 300, "z": 20, "c": 2}
    rows, doc_id = [], 0
    for source, count in sizes.items():
        for _ in range(count):
            rows.append((doc_id, "w " * (doc_id % 13), "en", source, 0))
            doc_id += 1
    docs = spark.createDataFrame(rows, DOCUMENTS)
    return rows, docs, schedules_in_turn(docs, ((1.5, 0.5), (2.0, 2.0), (2.5, 3.5)))


def test_targets_and_taken_words(spark, mixture, monkeypatch):
    monkeypatch.setattr("ratebook.llm.source_mixing.BUCKET_ROWS", 50)
    rows, docs, schedules = mixture
    found = {r.doc_id: r for r in mix_sources(docs.repartition(5), schedules).collect()}
    sizes, taken = Counter(), Counter()
    for doc_id, text, _, source, _ in rows:
        r = found[doc_id]
        assert r.size == len(text.split()) and r.taken == r.size * len(r.positions) <= 3 * r.size
        assert all(0 <= p <= 1 for p in r.positions) and sorted(r.positions) == r.positions
        sizes[source] += r.size
        taken[source] += r.taken
    order = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None]
    targets = plain_targets(sizes, {s: k % 3 + 1 for k, s in enumerate(order)})
    for doc_id, _, _, source, _ in rows:
        assert found[doc_id].source_size == sizes[source]
        assert found[doc_id].target == pytest.approx(targets[source])
    assert all(abs(taken[s] - targets[s]) <= 6 for s in sizes)
    again = {r.doc_id: r for r in mix_sources(docs.repartition(2), schedules).collect()}
    assert again == found


def test_weights_change_over_time(spark):
    docs = spark.createDataFrame(
        [(k, "one two", "en", "ab"[k % 2], 0) for k in range(4000)], DOCUMENTS)
    schedules = spark.createDataFrame([("a", [0.0, 2.0, 0.0]), ("b", [1.0, 1.0])], "source string, schedule array<double>")
    mixed = mix_sources(docs, schedules).join(docs.select("doc_id", "source"), "doc_id")
    at = defaultdict(list)
    for r in mixed.collect():
        at[r.source] += r.positions
    # Source a is read most in the middle: an eighth of it in the first quarter of the time.
    assert np.mean(np.array(at["a"]) < 0.25) == pytest.approx(0.125, abs=0.002)
    assert np.mean(np.array(at["a"]) < 0.75) == pytest.approx(0.875, abs=0.002)
    assert np.mean(np.array(at["b"]) < 0.25) == pytest.approx(0.25, abs=0.002)
    positions = [r.position for r in training_order(mixed).collect()]
    assert positions == sorted(positions) and len(positions) == 4000


def test_odd_sources(spark):
    empty = spark.createDataFrame([], DOCUMENTS)
    assert mix_sources(empty, schedules_in_turn(empty, ((1, 1),))).count() == 0
    rows = [(1, None, "en", "a", 0), (1, None, "en", "a", 0), (None, "x y", "en", "b", 0), (3, "x", "en", "unknown", 0)]
    docs = spark.createDataFrame(rows, DOCUMENTS).withColumn("order", F.lit("clash")).withColumn("target", F.lit("clash"))
    schedules = spark.createDataFrame([("a", [1.0, 1.0]), ("b", [1.0, 1.0])], "source string, schedule array<double>")
    found = sorted((r.doc_id or 0, r.size, r.taken) for r in mix_sources(docs, schedules).collect())
    assert found == [(0, 2, 2), (1, 0, 0), (1, 0, 0), (3, 1, 0)]
    held = docs.selectExpr("source", "coalesce(size(split(text, ' ')), 0) as size")
    assert {r.source: r.target for r in source_targets(held, schedules).collect()}["unknown"] == 0


# --- fill in the middle -----------------------------------------------------------

def plain_middle(doc_id, text):
    text = text or ""
    units = re.findall(UNIT, text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    a, b, c = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    if h4 % 100 < 80:
        return len(units), "spm", len(a), len(b), f"<S>{c}<P>{a}<M>{b}"
    return len(units), "psm", len(a), len(b), f"<P>{a}<S>{c}<M>{b}"


@pytest.mark.parametrize("mean_chunk", [fim.MEAN_CHUNK, 4])
def test_middles_equal_a_plain_cut(spark, documents, monkeypatch, mean_chunk):
    monkeypatch.setattr(fim, "MEAN_CHUNK", mean_chunk)
    texts = [None, *ODD, "a <P> b", "<", "<S", "x <M", "> y", "<P"] * 25
    transform = fim._transformed(fim.SEED)
    batch = documents(texts).select("doc_id", F.coalesce("text", F.lit("")).alias("text")).toArrow().combine_chunks()
    rows = [tuple(r.values()) for out in transform(iter(batch.to_batches())) for r in out.to_pylist()]
    assert rows == [(k, *plain_middle(k, t)) for k, t in enumerate(texts)]


def test_texts_are_restored(documents):
    texts = [None, *ODD, "<S", "x <M", "> y", "<P"] * 10
    moved = fim.fill_in_middle(documents(texts)).select("doc_id", "form", fim.restored_text().alias("text")).collect()
    assert {r.doc_id: r.text for r in moved} == {k: t or "" for k, t in enumerate(texts)}
    assert {r.form for r in moved} == {"plain", "psm", "spm"}


def test_odd_rows_for_middles(documents):
    assert fim.fill_in_middle(documents([])).count() == 0
    rows = fim.fill_in_middle(documents([(7, "a b c"), (7, "a b c"), (None, "a b c")]).withColumn("n", F.lit("clash"))).collect()
    assert len(rows) == 3 and len({tuple(r) for r in rows if r.doc_id == 7}) == 1


def test_table_of_chunks_is_bounded(monkeypatch):
    monkeypatch.setattr(fim, "TABLE_BYTES", 100)
    table = fim.Chunks()
    for k in range(50):
        assert table[b"word %d " % k].word_ends == 2
    assert table.held <= 110 and len(table) < 20
