"""Near-duplicate documents by weighted MinHash signatures from thrown darts.

A document is a weighted set: its runs of five words, each with its number of
occurrences.  Every unit of an element's weight is a region into which a hash
function throws darts; a dart has a rank and falls on one coordinate of the
signature, and the dart of lowest rank stays there.  Two documents agree on a
coordinate with the probability of their weighted Jaccard similarity.  Only
ranks low enough to reach every coordinate are thrown, so the work follows the
document's length plus the signature's size and not their product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.llm.common import MULTIPLIER, joined_bytes, mix, text_blocks, word_hashes
from ratebook.llm.components import connected_components
from ratebook.operators.materialize import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# At the similarity above a pair shares no band with a chance of 0.05 %.
BANDS = 25
BAND_ROWS = 6
# A bucket is compared in chunks of at most about this many documents.
BUCKET_ROWS = 512
# Where whole texts are compared, a chunk holds about this many bytes of them, or one text.
BUCKET_BYTES = 4 << 20
# Documents compared exactly: the closest by signature of each other document and group, from
# four standard errors below the threshold on.
CLOSEST = 3
# The first round joins documents within the chunks of a bucket, the second joins the chunks.
ROUNDS = 2
LEAST_AGREEMENT = 0.66
# Chances of 0, 1, 2, ... darts in a region of unit size, summed up.
_DARTS = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])


def shingles(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct runs of five words of each text, as sorted hashes, with their counts.

    Case is ignored.  A text of fewer words is one run; a text without words has none.
    """
    hashes, counts = word_hashes(*joined_bytes([t.lower() for t in texts]))
    out, start = [], 0
    for n in counts.tolist():
        own = hashes[start : start + n]
        start += n
        runs = max(min(n, 1), n - SHINGLE_WORDS + 1)
        total = np.zeros(runs, np.uint64)
        for k in range(min(n, SHINGLE_WORDS)):
            total = (total ^ own[k : k + runs]) * MULTIPLIER + np.uint64(k)
        out.append(np.unique(mix(total), return_counts=True))
    return out


def dart_signature(elements: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """For each coordinate the dart of lowest rank that the weighted elements throw there."""
    first = np.cumsum(weights) - weights
    level = np.arange(weights.sum()) - np.repeat(first, weights)
    regions = mix(np.repeat(elements, weights) + level.astype(np.uint64) * MULTIPLIER)
    signature, lowest = np.zeros(size, np.uint64), np.full(size, np.inf)
    # Ranks up to ``reach`` hold enough darts to hit every coordinate, almost always at once.
    begin, reach = 0, max(1, math.ceil(size * (math.log(size) + 3) / len(regions)))
    while np.isinf(lowest).any():
        ranks = np.arange(begin, begin + reach, dtype=np.uint64)
        cells = mix(regions[:, None] ^ mix(ranks + np.uint64(1))[None, :]).ravel()
        darts = np.searchsorted(_DARTS, (cells >> np.uint64(11)) * 2.0**-53)
        serial = np.arange(darts.sum()) - np.repeat(np.cumsum(darts) - darts, darts)
        thrown = mix(np.repeat(cells, darts) + (serial.astype(np.uint64) + np.uint64(1)) * MULTIPLIER)
        rank = np.repeat(np.tile(ranks, len(regions)), darts) + (thrown >> np.uint64(32)) * 2.0**-32
        place = ((thrown & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64)
        order = np.argsort(-rank, kind="stable")  # the lowest is written last
        best = np.full(size, np.inf)
        best[place[order]] = rank[order]
        found = np.zeros(size, np.uint64)
        found[place[order]] = thrown[order]
        better = best < lowest
        signature[better], lowest[better] = found[better], best[better]
        begin += reach
    return signature


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two shingle sets."""
    at = np.minimum(np.searchsorted(a[0], b[0]), len(a[0]) - 1)
    common = np.minimum(a[1][at], b[1])[a[0][at] == b[0]].sum()
    return common / (a[1].sum() + b[1].sum() - common)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    band = np.arange(BANDS, dtype=np.uint64)
    for batch in batches:
        ids = batch.column(0)
        for first, texts in text_blocks(batch.column(1).to_pylist()):
            rows, digests, keys, marks, sizes = [], [], [], [], []
            for row, (elements, weights) in enumerate(shingles(texts), first):
                if not len(elements):
                    continue
                darts = dart_signature(elements, weights, BANDS * BAND_ROWS).reshape(BANDS, BAND_ROWS)
                key = band.copy()
                for k in range(BAND_ROWS):
                    key = mix(key * MULTIPLIER + darts[:, k])
                two = mix(elements * weights.astype(np.uint64)), mix(elements + MULTIPLIER * weights.astype(np.uint64))
                rows.append(row)
                sizes.append(len(texts[row - first]))
                marks.append(darts.astype("u1").tobytes())
                digests.append(b"".join(x.sum(dtype=np.uint64).tobytes() for x in two))
                keys.append(key.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(pa.array(rows, pa.int64())), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64())),
                    pa.array(marks, pa.binary()), pa.array(sizes, pa.int64()),
                ],
                names=["id", "digest", "keys", "darts", "size"],
            )


def _verify(threshold: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple] = {}
        for batch in batches:
            a, b = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            texts = batch.column(2), batch.column(3)
            alike = []
            for k, (hub, _) in enumerate(zip(a, b)):
                if hub not in held:
                    held = {hub: shingles([texts[0][k].as_py()])[0]}
                alike.append(similarity(held[hub], shingles([texts[1][k].as_py()])[0]) >= threshold)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return verify


def _closest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of a bucket worth an exact look: each member with the closest of another component.

    Members of a bucket's largest component are only looked up, as every pair
    of two components has an end outside of it.
    """
    for batch in batches:
        pairs: set[tuple[int, int]] = set()
        for members in batch.column(0):
            rows = members.values
            ids, component = (rows.field(k).to_numpy() for k in (0, 1))
            darts = np.frombuffer(b"".join(rows.field(2).to_pylist()), "u1").reshape(len(ids), -1)
            names, sizes = np.unique(component, return_counts=True)
            for k in np.flatnonzero(component != names[sizes.argmax()]):
                agree = (darts == darts[k]).mean(axis=1)
                agree[component == component[k]] = 0
                for j in np.argsort(-agree, kind="stable")[:CLOSEST]:
                    if agree[j] >= LEAST_AGREEMENT:
                        pairs.add((min(ids[k], ids[j]), max(ids[k], ids[j])))
        a, b = zip(*pairs) if pairs else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _candidates(members: DataFrame, marks: DataFrame, labels: DataFrame, step: int) -> DataFrame:
    """Pairs to verify in buckets whose members are not yet in one component."""
    own = members.join(labels, "id")
    size = own.groupBy("key").agg(
        F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    open_buckets = size.where("low <> high").select("key", F.ceil(F.col("n") / BUCKET_ROWS).alias("chunks"))
    dealt = own.join(open_buckets, "key").join(marks, "id").withColumn("chunk", F.pmod(F.xxhash64("id", F.lit(step)), "chunks"))
    buckets = dealt.groupBy("key", "chunk").agg(F.collect_list(F.struct("id", "component", "darts")).alias("members"))
    return buckets.select("members").mapInArrow(_closest, "a long, b long").distinct()


def _possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of a block that may be similar enough to one of another component there."""
    for batch in batches:
        found = []
        for block, members in zip(batch.column(0).to_pylist(), batch.column(1)):
            rows = members.values
            ids, component, asks = (rows.field(k).to_numpy(zero_copy_only=False) for k in (0, 1, 3))
            darts = np.frombuffer(b"".join(rows.field(2).to_pylist()), "u1").reshape(len(ids), -1)
            paired = np.zeros(len(ids), bool)
            for k in np.flatnonzero(asks):
                others = ~asks & (component != component[k])
                others &= (darts == darts[k]).mean(axis=1) >= LEAST_AGREEMENT
                paired |= others
                paired[k] = others.any()
            asking, met = set(ids[paired & asks].tolist()), set(ids[paired & ~asks].tolist())
            names = dict(zip(ids.tolist(), component.tolist()))
            found += [(block, k, names[k], k in asking, k in met) for k in asking | met]
        columns = zip(*found) if found else ((),) * 5
        kinds = pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_()
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, kinds)], names=["block", "id", "component", "asks", "met"]
        )


def _block_links(threshold: float):
    """Links between the components of a block's members, from their whole texts."""

    def link(block: pa.Table) -> pa.Table:
        component, asks, met = (block[c].to_numpy().copy() for c in ("component", "asks", "met"))
        sets = [one for _, texts in text_blocks(block["text"].to_pylist()) for one in shingles(texts)]
        weights = np.concatenate([w for _, w in sets])
        codes = np.unique(np.concatenate([e for e, _ in sets]), return_inverse=True)[1]
        ends = np.cumsum([len(e) for e, _ in sets])
        starts = np.append(0, ends[:-1])
        total = np.add.reduceat(weights, starts)
        own, links = np.zeros(len(codes), weights.dtype), []
        for k in np.flatnonzero(asks):
            mine = slice(starts[k], ends[k])
            own[codes[mine]] = weights[mine]
            common = np.add.reduceat(np.minimum(own[codes], weights), starts)
            own[codes[mine]] = 0
            alike = met & (component != component[k]) & (common / (total + total[k] - common) >= threshold)
            # Components linked once count as one from here on, so a block has fewer links than members.
            for other in np.unique(component[alike]):
                links.append((component[k], other))
                component[component == other] = component[k]
        u, v = zip(*links) if links else ((), ())
        return pa.table({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})

    return link


def _remaining(
    members: DataFrame, marks: DataFrame, held: DataFrame, labels: DataFrame, threshold: float
) -> DataFrame:
    """Links between components over all similar pairs that share a bucket.

    One end of such a pair lies outside of the bucket's largest component.
    Chunks of these outsiders meet chunks of the whole bucket in blocks, so
    that no task holds more than two chunks.  Members with a possible partner
    by signature are then compared by their texts within the block, which
    yields links only and never a list of pairs.
    """
    own = members.join(labels, "id")
    # A chunk is full by its number of documents or by the length of their texts.
    load = F.greatest(F.lit(1 / BUCKET_ROWS), F.col("size") / BUCKET_BYTES)
    parts = own.groupBy("key", "component").agg(F.count("*").alias("n"), F.sum(load).alias("load"))
    buckets = parts.groupBy("key").agg(
        F.max_by("component", "n").alias("main"), F.max_by("load", "n").alias("inside"),
        F.sum("load").alias("all"), F.count("*").alias("components"),
    )
    buckets = buckets.where("components > 1").select(
        "key", "main", F.ceil("all").alias("chunks"),
        F.greatest(F.lit(1), F.ceil(F.col("all") - F.col("inside"))).alias("outer"),
    )
    dealt = own.join(buckets, "key").join(marks, "id")

    def deal(asks: bool, own_chunks: str, met_chunks: str) -> Column:
        """The chunk pairs (i of outsiders, j of all) that a member is sent to."""
        own_chunk = F.pmod(F.xxhash64("id"), own_chunks)
        each = F.sequence(F.lit(0).cast("long"), F.col(met_chunks) - 1)
        pair = (lambda c: (own_chunk, c)) if asks else (lambda c: (c, own_chunk))
        return F.transform(each, lambda c: F.struct(F.lit(asks).alias("asks"), F.xxhash64("key", *pair(c)).alias("block")))

    asking = F.when(F.col("component") != F.col("main"), deal(True, "outer", "chunks")).otherwise(F.array())
    places = F.concat(deal(False, "chunks", "outer"), asking)
    blocks = dealt.select("id", "component", "darts", F.explode(places).alias("place")).groupBy("place.block").agg(
        F.collect_list(F.struct("id", "component", "darts", "place.asks")).alias("members")
    )
    possible = blocks.mapInArrow(_possible, "block long, id long, component long, asks boolean, met boolean")
    return possible.join(held, "id").groupBy("block").applyInArrow(_block_links(threshold), "u long, v long")


def near_duplicate_groups(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """Group documents that are copies or near copies of each other.

    Returns one row per doc_id: component_id (smallest doc_id reachable over
    pairs with a weighted Jaccard similarity of at least ``threshold`` on runs
    of five words) and kept (whether that is the document itself).  Texts that
    are null or hold no word resemble nothing.  Rows that share a doc_id are one
    document.  Rows without a doc_id are left out.

    Copies are linked by a digest and signed once.  Documents that share a band
    of their signatures meet in a bucket; each is compared word by word with
    those closest to it by signature that are not yet in its group.  A second
    round deals large buckets anew, which joins the groups of their chunks.
    Then all pairs that are left between groups are compared in blocks, so that no link
    is lost to closer documents.
    """
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text")
    )
    signed = materialize(texts.mapInArrow(_sign, "id long, digest binary, keys array<long>, darts binary, size long"))
    first = materialize(
        signed.groupBy("digest").agg(
            F.min("id").alias("id"), F.any_value("keys").alias("keys"), F.any_value("darts").alias("darts"),
            F.max("size").alias("size"),
        )
    )

    keyed = first.select("id", "size", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    members = materialize(keyed.join(shared, "key"))
    # Signatures and whole texts of the documents that share a bucket, kept once for all buckets and rounds.
    wanted = members.select("id").distinct()
    marks = materialize(first.select("id", "darts").join(wanted, "id"))
    held = materialize(texts.join(wanted, "id").dropDuplicates(["id"]))
    labels, tested = held.select("id", F.col("id").alias("component")), None
    for step in range(ROUNDS):
        pairs = _candidates(members, marks, labels, step)
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        tested = materialize(pairs)
        # Links between texts become links between the components that these are in so far.
        found = _verified(tested, held, threshold)
        found = found.join(labels.toDF("a", "u"), "a").join(labels.toDF("b", "v"), "b")
        labels = _merged(labels, found.select("u", "v"))
    labels = _merged(labels, _remaining(members, marks, held, labels, threshold))
    # Copies take the component of the first text of their kind.
    component = F.coalesce("component", "first")
    named = first.select("digest", F.col("id").alias("first")).join(labels.toDF("first", "component"), "first", "left")
    copies = signed.select("id", "digest").join(named, "digest").groupBy("id").agg(F.min(component).alias("component"))
    every = texts.select("id").distinct().join(copies, "id", "left")
    component = F.coalesce("component", "id")
    return every.select(
        F.col("id").alias("doc_id"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The component of each document once the linked components are one."""
    links = materialize(links.distinct())
    if links.isEmpty():
        return labels
    merged = connected_components(links, "u", "v").toDF("component", "lowest")
    labels = labels.join(merged, "component", "left")
    return materialize(labels.select("id", F.coalesce("lowest", "component").alias("component")))


def _verified(pairs: DataFrame, held: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose whole texts are similar enough."""
    both = pairs.join(held.toDF("a", "text_a"), "a").join(held.toDF("b", "text_b"), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(_verify(threshold), "a long, b long")
