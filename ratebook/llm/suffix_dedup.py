"""Removal of byte strings that also start earlier in the corpus, by suffix arrays.

Every window of 100 bytes has an anchor: the 32-byte string in it with the
lowest hash.  Equal windows have equal anchors, so stretches of text can be
dealt to shards by anchor and no repetition is split up.  Anchors seen once
need no further look.  Equal stretches are collapsed to the first of them; the
distinct ones that share an anchor are joined to one text per shard, whose
suffix array and common prefixes show all windows that repeat.

A short notice in very many documents makes one anchor for stretches that all
differ.  Anchors with more text than a shard may hold are dealt out anew by
longer anchors, which reach beyond the notice, and at last by whole windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.common import byte_sums, ranges, span_hashes, text_blocks
from ratebook.llm.suffix_array import permuted_common_prefixes, suffix_array
from ratebook.operators.materialize import materialize

WINDOW = 100
# Lengths of anchors; each further one parts the groups that were too large before.
ANCHORS = 32, 64, WINDOW
SHARD_BYTES = 4 << 20
# Type of each value that describes a stretch: hash of its anchor, hash of its
# bytes, document, checksum of the document's text, first window and windows.
_STRETCH = (("anchor", "<u4"), ("content", "<u8"), ("doc", "<i8"), ("crc", "<u4"), ("first", "<u4"), ("windows", "u1"))
_NO_ID = -(1 << 63)
_SPAN = "doc long, crc long, first long, last long"


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def stretches(texts: list[bytes], width: int = ANCHORS[0]) -> tuple[np.ndarray, ...]:
    """Text number, first window, windows, anchor hash and content hash of each stretch.

    A stretch is the run of windows that share one anchor of ``width`` bytes.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < WINDOW:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sums = byte_sums(data)
    begins = np.arange(len(data) - width + 1)
    hashes = span_hashes(sums, begins, begins + width)
    # Position in the low bits: the leftmost of equal strings wins, and its place is known.
    bits = np.uint64(int(len(data)).bit_length())
    place = np.uint64((1 << int(bits)) - 1)
    best = _lowest((hashes & ~place) | begins.astype(np.uint64), WINDOW - width + 1)
    windows = ranges(starts, np.maximum(sizes - WINDOW + 1, 0))
    owner = np.repeat(np.arange(len(texts)), np.maximum(sizes - WINDOW + 1, 0))
    anchor = (best[windows] & place).astype(np.int64)
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]))[: len(anchor)])
    counts = np.diff(np.append(new, len(anchor)))
    first = windows[new]
    content = span_hashes(sums, first, first + counts + WINDOW - 1)
    return owner[new], first - starts[owner[new]], counts, hashes[anchor[new]], content


def _describe(shards: int, width: int):
    """Stretches of every text or part of one, packed into one row for each shard and block."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, crcs, offsets = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(3))
            for row, texts in text_blocks(batch.column(3).to_pylist()):
                owner, first, windows, anchor, content = stretches(texts, width)
                owner = row + owner
                first = first + offsets[owner]
                shard = ((anchor >> np.uint64(32)) % np.uint64(shards)).astype(np.int64) if len(owner) else owner
                order = np.argsort(shard, kind="stable")
                cut = np.flatnonzero(np.diff(shard[order], prepend=-1))
                columns = anchor, content, ids[owner], crcs[owner], first, windows
                packed = [np.split(c[order].astype(t), cut[1:]) for c, (_, t) in zip(columns, _STRETCH)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(shard[order][cut], pa.int32()),
                        *(pa.array([x.tobytes() for x in p][: len(cut)], pa.binary()) for p in packed),
                    ],
                    names=["shard", *(name for name, _ in _STRETCH)],
                )

    return describe


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches that repeat an earlier one as a whole, and distinct ones that share an anchor.

    The former come with a null anchor; the latter still have to be searched.
    """
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    values = [
        np.frombuffer(b"".join(x for b in held for x in b.column(k).to_pylist()), t)
        for k, (_, t) in enumerate(_STRETCH, 1)
    ]
    order = np.lexsort((values[4], values[3], values[2], values[1], values[0]))
    anchor, content, doc, crc, first, windows = (v[order] for v in values)
    new_anchor = np.append(True, anchor[1:] != anchor[:-1])
    new = new_anchor | np.append(True, content[1:] != content[:-1])
    lead = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    # A row that was delivered twice is one place in the corpus and no repetition of itself.
    again = (doc != doc[lead]) | (crc != crc[lead]) | (first != first[lead])
    distinct = np.add.reduceat(new, np.flatnonzero(new_anchor))
    search = new & (np.repeat(distinct, np.diff(np.append(np.flatnonzero(new_anchor), len(new)))) > 1)
    for rows, name in ((again, False), (search, True)):
        for at in np.array_split(np.flatnonzero(rows), rows.sum() // 100_000 + 1):
            start = first[at].astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(doc[at], pa.int64()),
                    pa.array(crc[at].astype(np.int64)),
                    pa.array(start),
                    pa.array(start + windows[at] + (WINDOW - 1)),
                    pa.array(anchor[at].astype(np.int64), mask=np.full(len(at), not name)),
                ],
                names=["doc", "crc", "first", "last", "anchor"],
            )


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches to search."""
    for batch in batches:
        for k in range(batch.num_rows):
            text = batch.column(2)[k].as_py().encode()
            spans = batch.column(3)[k].values
            first, last, anchor = (spans.field(i) for i in range(3))
            parts = [text[a:b] for a, b in zip(first.to_pylist(), last.to_pylist())]
            same = np.zeros(len(parts), np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(same + k)), batch.column(1).take(pa.array(same + k)), first, anchor, pa.array(parts, pa.binary())],
                names=["doc", "crc", "first", "anchor", "bytes"],
            )


def repeated_windows(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Part and start of each window that equals an earlier one, for parts in the corpus's order."""
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    starts = np.cumsum(sizes + 1) - sizes - 1
    # Bytes become 2 to 257, the gap between two parts 1, and the end 0.
    text = np.frombuffer(b"\0".join([*parts, b""]), np.uint8).astype(np.uint16) + 2
    text[starts + sizes] = 1
    text = np.append(text, np.uint16(0))
    counts = np.maximum(sizes - WINDOW + 1, 0)
    whole = np.zeros(len(text), bool)
    whole[ranges(starts, counts)] = True
    order = suffix_array(text, WINDOW)
    order = order[whole[order]]
    if not len(order):
        return order, order
    shared = permuted_common_prefixes(text, order, WINDOW)
    new = np.flatnonzero(shared[order] < WINDOW)
    earliest = np.repeat(np.minimum.reduceat(order, new), np.diff(np.append(new, len(order))))
    found = np.sort(order[order != earliest])
    part = np.searchsorted(starts, found, side="right") - 1
    return part, found - starts[part]


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated windows among the stretches of each anchor, a bounded number of bytes at a time."""

    def spans(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc", "crc", "first"])
        part, at = repeated_windows(rows["bytes"].tolist())
        new = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (at[1:] != at[:-1] + 1))[: len(part)])
        end = np.append(new[1:], len(part)) - 1
        found = rows.iloc[part[new]]
        first = found["first"].to_numpy()
        return pd.DataFrame({
            "doc": found["doc"], "crc": found["crc"],
            "first": first + at[new], "last": first + at[end[: len(new)]] + WINDOW,
        })

    held: list[pd.DataFrame] = []
    size = 0
    for rows in batches:
        held.append(rows)
        size += int(rows["bytes"].map(len).sum())
        if size >= SHARD_BYTES:
            whole = pd.concat(held)
            open_anchor = whole["anchor"] == whole["anchor"].iloc[-1]
            if not open_anchor.all():
                yield spans(whole[~open_anchor])
                whole = whole[open_anchor]
            held, size = [whole], int(whole["bytes"].map(len).sum())
    if held and sum(map(len, held)):
        yield spans(pd.concat(held))


def _rest(text: str, spans: list[dict] | None) -> tuple[bytes, int]:
    """The bytes outside the spans, and the number of maximal runs that the spans make up."""
    data, left, at, runs, end = text.encode(), [], 0, 0, -1
    for first, last in sorted((s["first"], s["last"]) for s in spans or ()):
        if first > end:
            left.append(data[at:first])
            runs += 1
        end = at = max(end, last)
    return b"".join([*left, data[at:]]), runs


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
            rest, runs = _rest(text, spans)
            size = len(text.encode())
            rows.append((doc_id, size, size - len(rest), runs, hashlib.sha256(rest).hexdigest()))
        columns = list(zip(*rows)) or [()] * 5
        types = pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string()
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )


def _keys() -> list:
    """Document and checksum of its text; a null doc_id comes before all others."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("crc"),
    ]


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte spans covered by 100-byte strings that also start earlier: doc, crc and spans.

    "Earlier" means in a document of smaller doc_id, or further left in the same
    document; all strings are judged on the input.  Spans may overlap.  Rows
    equal in doc_id and text are one document.  Different texts of one doc_id
    are ordered by their checksum.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(*_keys(), F.coalesce("text", F.lit("")).alias("text"))
    packed = "shard int, " + ", ".join(f"{name} binary" for name, _ in _STRETCH)
    parts = texts.select("doc", "crc", F.lit(0).cast("long").alias("first"), F.col("text").cast("binary"))
    found = []
    for width in ANCHORS:
        dealt = parts.mapInArrow(_describe(shards, width), packed).repartitionById(shards, F.col("shard"))
        compared = materialize(dealt.mapInArrow(_compare, f"{_SPAN}, anchor long"))
        found.append(compared.where("anchor is null").drop("anchor"))
        open_spans = compared.where("anchor is not null")
        held = open_spans.groupBy("anchor").agg(F.sum(F.col("last") - F.col("first")).alias("bytes"))
        large = materialize(held.where(F.col("bytes") > SHARD_BYTES).select("anchor"))
        if large.isEmpty() or width == WINDOW:
            found.append(_searched(_parts(texts, open_spans), shards))
            break
        found.append(_searched(_parts(texts, open_spans.join(large, "anchor", "left_anti")), shards))
        parts = _parts(texts, open_spans.join(large, "anchor", "left_semi")).drop("anchor")
    return reduce(DataFrame.union, found).groupBy("doc", "crc").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def _parts(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """The bytes of spans, with the anchor of each."""
    wanted = spans.groupBy("doc", "crc").agg(F.collect_list(F.struct("first", "last", "anchor")).alias("spans"))
    once = texts.join(wanted, ["doc", "crc"]).dropDuplicates(["doc", "crc"])
    return once.select("doc", "crc", "text", "spans").mapInArrow(
        _cut_out, "doc long, crc long, first long, anchor long, bytes binary"
    )


def _searched(parts: DataFrame, shards: int) -> DataFrame:
    """Spans of the windows that repeat among the parts of an anchor."""
    return parts.repartition(shards, "anchor").sortWithinPartitions("anchor").mapInPandas(_search, _SPAN)


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """Measure what is left of each document without the strings that occur earlier.

    Returns one row per input row: doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs) and kept_sha256 (digest of the remaining bytes).  Null texts
    count as empty.
    """
    texts = docs.select(*_keys(), F.coalesce("text", F.lit("")).alias("text"))
    result = texts.join(repeated_spans(docs), ["doc", "crc"], "left").select("doc", "text", "spans")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return result.mapInArrow(_remove, schema).withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID)))


def replace_repeated_text(docs: DataFrame) -> DataFrame:
    """The documents without the strings that occur earlier, with all their columns.

    Characters of which only some bytes are left go too.  Documents that were
    repeated as a whole are dropped; those that were empty before stay.
    """
    names = [f"column_{k}" for k in range(len(docs.columns))]
    own_names, at = docs.columns, docs.columns.index("text")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keep = batch.column(at).to_pylist(), []
            for k, spans in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                if spans:
                    texts[k] = _rest(texts[k], spans)[0].decode(errors="ignore")
                keep.append(not spans or bool(texts[k]))
            columns = [*batch.columns[:at], pa.array(texts, batch.column(at).type), *batch.columns[at + 1 : -1]]
            yield pa.RecordBatch.from_arrays(columns, names=own_names).filter(pa.array(keep, pa.bool_()))

    keyed = docs.select("*", *_keys()).toDF(*names, "doc", "crc")
    joined = keyed.join(repeated_spans(docs), ["doc", "crc"], "left")
    return joined.select(*names, "spans").mapInArrow(rewrite, docs.schema)
