"""Suffix arrays and the removal of repeated strings, against plain searches."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratebook.llm import suffix_dedup
from ratebook.llm.suffix_array import permuted_common_prefixes, suffix_array
from ratebook.llm.suffix_dedup import remove_repeated_text, replace_repeated_text
from tests.llm.conftest import words


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=40))
def test_suffix_array_equals_sorting(symbols):
    text = np.array([*symbols, 0], np.uint16)
    order = suffix_array(text, 100)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
    shared = permuted_common_prefixes(text, order, 100)
    for a, b in zip(order, order[1:]):
        common = os.path.commonprefix([text[a:].tolist(), text[b:].tolist()])
        assert shared[b] == len(common)


def expected(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(set((k, t or "") for k, t in rows)):
        data = text.encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = True
            seen.add(data[i : i + 100])
        left = np.frombuffer(data, np.uint8)[~gone[:-1]].tobytes()
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out[doc_id] = (len(data), int(gone.sum()), runs, hashlib.sha256(left).hexdigest())
    return out


def test_removal_equals_plain_search(documents):
    passage = words(1, 40)
    rows = [
        (5, words(2, 60) + passage + words(3, 30)),
        (2, passage),
        (9, passage + "é" + passage[:99] + "ß" + passage),
        (11, None),
        (12, ""),
        (13, "ab" * 300),
        (14, passage[:99]),
        (15, words(2, 60) + passage + words(3, 30)),
        (15, words(2, 60) + passage + words(3, 30)),
        (16, passage[:100] + passage[50:160]),
    ]
    found = remove_repeated_text(documents(rows)).collect()
    assert len(found) == len(rows)
    want = expected(rows)
    for row in found:
        assert tuple(row)[1:] == want[row.doc_id]


def test_one_notice_in_many_documents(documents, monkeypatch):
    """Notices shorter and longer than a window, each between other words; no group outgrows its bound."""
    limit, largest = 4_000, []
    search = suffix_dedup._searched

    def watched(parts, shards):
        held = parts.groupBy("anchor").agg(F.sum(F.length("bytes")).alias("n")).agg(F.max("n")).first()[0]
        largest.append(held or 0)
        return search(parts, shards)

    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", limit)
    monkeypatch.setattr(suffix_dedup, "_searched", watched)
    notices = words(90, 6)[:45], words(91, 12)[:80], words(92, 30)[:140]
    rows = [(k, f"{words(k, 20)} {notices[k % 3]} {words(k + 500, 20)}") for k in range(240)]
    found = remove_repeated_text(documents(rows)).collect()
    want = expected(rows)
    assert {r.doc_id: tuple(r)[1:] for r in found} == want
    assert sum(v[1] > 0 for v in want.values()) == 79
    assert len(largest) == 3 and max(largest) <= limit


def test_rewriting_keeps_other_columns_and_drops_full_repeats(documents, spark):
    passage = words(4, 50)
    docs = documents([(1, passage), (2, passage), (3, "new start " + passage), (4, None)])
    docs = docs.withColumn("spans", F.lit("x")).withColumn("doc", F.lit(7))
    left = {r.doc_id: r for r in replace_repeated_text(docs).collect()}
    assert set(left) == {1, 3, 4}
    assert left[3].text == "new start " and left[3].spans == "x" and left[3].doc == 7
    assert left[4].text is None
    assert replace_repeated_text(docs.limit(0)).count() == 0
