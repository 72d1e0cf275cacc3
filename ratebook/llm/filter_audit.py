"""How text filters interact: what each removes on its own, behind others and in every order.

A finite-state transducer reads the UTF-8 bytes of a text once.  Its state is
the class of the byte before; a table says what a byte counts for in each
state.  The same pass marks where words begin and end, and the spans go into a
hash table whose entries are compared byte by byte before they count as equal.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.llm.common import MULTIPLIER, byte_sums, joined_bytes, mix, ranges, span_hashes, text_blocks
from ratebook.operators.materialize import materialize

# A: few words.  B: few distinct words.  C: many capitals.  D: a symbol.  E: a copy of an earlier text.
FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10
SYMBOLS = b"#$%&*|"

# Byte classes, which are the transducer's states too.  INNER bytes continue a code point.
GAP, INNER, PLAIN, CAPITAL, SYMBOL = range(5)
_CLASS = np.full(256, PLAIN, np.uint8)
_CLASS[0x80:0xC0] = INNER
_CLASS[[9, 10, 11, 12, 13, 32]] = GAP
_CLASS[ord("A") : ord("Z") + 1] = CAPITAL
_CLASS[list(SYMBOLS)] = SYMBOL
# What a byte adds to words, code points, capitals and symbols, by state and class.
_OUTPUT = np.zeros((5, 5, 4), np.int64)
_OUTPUT[GAP, PLAIN:, 0] = 1
_OUTPUT[:, [GAP, PLAIN, CAPITAL, SYMBOL], 1] = 1
_OUTPUT[:, CAPITAL, 2] = 1
_OUTPUT[:, SYMBOL, 3] = 1


def _same_spans(data: np.ndarray, a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether the bytes from ``a`` on equal those from ``b`` on, for each pair of spans."""
    if not len(a):
        return np.zeros(0, bool)
    unequal = data[ranges(a, lengths)] != data[ranges(b, lengths)]
    return ~np.logical_or.reduceat(unequal, np.cumsum(lengths) - lengths)


def _distinct_words(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Number of distinct words of each text; ``text`` says which text a word is in."""
    lengths = ends - begins
    keys = mix(span_hashes(byte_sums(data), begins, ends) + text.astype(np.uint64) * MULTIPLIER)
    size = 1 << (2 * len(keys)).bit_length()
    table = np.full(size, -1, np.int64)
    slots = (keys & np.uint64(size - 1)).astype(np.int64)
    distinct, waiting = np.zeros(texts, np.int64), np.arange(len(keys))
    while len(waiting):
        at = slots[waiting]
        free = table[at] < 0
        table[at[free]] = waiting[free]
        holder = table[at]
        new = holder == waiting
        distinct += np.bincount(text[waiting[new]], minlength=texts)
        alike = ~new & (keys[holder] == keys[waiting]) & (text[holder] == text[waiting]) & (lengths[holder] == lengths[waiting])
        a, b = begins[holder[alike]], begins[waiting[alike]]
        alike[alike] = _same_spans(data, a, b, lengths[waiting[alike]])
        # Words that found neither a free slot nor their equal try the next slot.
        waiting = waiting[~new & ~alike]
        slots[waiting] = (slots[waiting] + 1) & (size - 1)
    return distinct


def text_counts(texts: list[str]) -> np.ndarray:
    """Words, code points, capitals, symbols and distinct words of each text, one row each."""
    data, starts = joined_bytes(texts)
    kind = _CLASS[data]
    state = np.concatenate([[np.uint8(GAP)], kind[:-1]])
    text = np.repeat(np.arange(len(texts)), np.diff(np.append(starts, len(data))))
    events = np.bincount(text * 25 + state * np.uint8(5) + kind, minlength=25 * len(texts))
    counts = events.reshape(-1, 25) @ _OUTPUT.reshape(25, 4)
    counts[:, 1] -= 1  # the space behind each text
    begins = np.flatnonzero((state == GAP) & (kind != GAP))
    ends = np.flatnonzero((state != GAP) & (kind == GAP))
    return np.column_stack([counts, _distinct_words(data, begins, ends, text[begins], len(texts))])


def _failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        failed = []
        for _, texts in text_blocks(batch.column("text").to_pylist()):
            words, chars, capitals, symbols, distinct = text_counts(texts).T
            tests = (
                words < MIN_WORDS,
                100 * distinct < MIN_DISTINCT_PERCENT * words,
                100 * capitals > MAX_CAPITAL_PERCENT * chars,
                symbols > 0,
            )
            failed += ["".join(f for f, fails in zip(FILTERS, row) if fails) for row in zip(*tests)]
        kept = batch.drop_columns(["text"])
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(failed, pa.string())], names=[*kept.schema.names, "failed"])


def _counted(*conditions: Column) -> Column:
    """Number of documents, out of groups of ``n``, for which all conditions hold."""
    held = conditions[0]
    for condition in conditions[1:]:
        held = held & condition
    return F.coalesce(F.sum(F.when(held, F.col("n"))), F.lit(0)).cast("long")


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Effect of each filter at each step of every order in which the filters can run.

    Returns one row per value of the column ``part`` (null counts as ''), order
    and step: the documents kept after the step, removed by it, redundant
    (failing the filter, but removed before), failing this filter alone, and
    removed though labelled good or toxic.  shapley sums what the filter
    removes over all orders.

    A null text is an empty one.  Of equal texts the one with the smallest
    doc_id passes the copy filter; null ids come last, and a repeated row is a
    copy.  A document without label is neither good nor toxic; of several
    labels, one is enough.  No documents give no rows.

    Only a digest and a few flags of each document are shuffled.  The most
    copied text is reduced before the shuffle, and all orders are worked out
    from counts of documents by the filters they fail.
    """
    text = F.coalesce("text", F.lit(""))
    plain = docs.select(
        F.col("doc_id").alias("doc_id"), F.coalesce(part, F.lit("")).alias("part"),
        F.sha2(text, 256).alias("digest"), text.alias("text"),
    )
    kind = plain.schema["doc_id"].dataType.simpleString()
    tested = plain.mapInArrow(_failures, f"doc_id {kind}, part string, digest string, failed string")
    known = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    flags = [F.coalesce(f, F.lit(False)).alias(f) for f in ("good", "toxic")]
    judged = materialize(
        tested.join(known, "doc_id", "left").select("doc_id", "part", "digest", "failed", *flags)
    )

    group = ["part", "failed", "good", "toxic"]
    first = judged.groupBy("digest").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *group)).alias("first")
    ).select("first.*").groupBy(*group).agg(F.count("*").alias("n"))
    copy = F.concat("failed", F.lit(FILTERS[-1])).alias("failed")
    # All documents count as copies, from which the first of each text is taken back.
    as_copies = judged.groupBy(*group).agg(F.count("*").alias("n")).withColumn("failed", copy)
    taken_back = first.withColumn("failed", copy).withColumn("n", -F.col("n"))
    groups = as_copies.unionByName(taken_back).unionByName(first).groupBy(*group).agg(F.sum("n").alias("n"))

    orders = F.array(*[F.lit("".join(p)) for p in permutations(FILTERS)])
    steps = groups.withColumn("filter_order", F.explode(orders)).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))
    )
    own, gone = F.expr("substr(filter_order, step, 1)"), F.expr(
        "translate(failed, substr(filter_order, 1, step - 1), '') <> failed"
    )
    fails = F.contains("failed", own)
    share = F.expr(f"{math.factorial(len(FILTERS))} div length(failed)")
    return steps.groupBy("part", "filter_order", "step").agg(
        _counted(~gone, ~fails).alias("kept"),
        _counted(~gone, fails).alias("removed"),
        _counted(gone, fails).alias("redundant"),
        _counted(F.col("failed") == own).alias("unique_fails"),
        _counted(~gone, fails, F.col("good")).alias("good_lost"),
        _counted(~gone, fails, F.col("toxic")).alias("toxic_lost"),
        # Of a document's failed filters, each comes first in an equal share of the orders.
        F.coalesce(F.sum(F.when(fails, F.col("n") * share)), F.lit(0)).cast("long").alias("shapley"),
    )
