"""A factorisation machine that scores text quality.

Words are hashed into buckets; statistics of the text's structure and numeric
metadata join them as further inputs.  Every input has a weight and a short
vector, and each pair of inputs interacts by the product of its vectors.  The
pairs are never listed: half of (square of the sum minus sum of the squares)
gives their total in time linear in the words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.common import joined_bytes, text_blocks, word_hashes

BUCKETS = 1 << 14
RANK = 8
TRAINING_ROWS = 8_192
# Words of a training text that are sent to the driver; of longer texts, words at equal distances.
TRAINING_WORDS = 4_096
EPOCHS = 12
BATCH = 128
KEEP_SCORE = 0.3

# Byte classes whose share of a text describes its structure.
_CLASSES = (b"#*$%&|<>{}[]=\\^~_", b".!?", b",;:", b"0123456789", b"\n", b" \t", bytes(range(65, 91)))
_CLASS = np.zeros((256, len(_CLASSES)), np.float32)
for _k, _bytes in enumerate(_CLASSES):
    _CLASS[list(_bytes), _k] = 1


def text_inputs(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word buckets of all texts in a row, words per text, and structure statistics."""
    data, starts = joined_bytes(texts)
    hashes, counts = word_hashes(data, starts)
    sizes = np.diff(np.append(starts, len(data)))
    shares = np.stack(
        [np.add.reduceat(_CLASS[:, k][data], starts) / sizes for k in range(len(_CLASSES))], axis=1
    )
    owner = np.repeat(np.arange(len(texts)), counts)
    order = np.lexsort((hashes, owner))
    h, o = hashes[order], owner[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (o[1:] != o[:-1])
    distinct = np.bincount(o[new], minlength=len(texts))
    words = np.maximum(counts, 1)
    other = np.stack([np.log1p(counts), sizes / words, distinct / words], axis=1)
    return (hashes % np.uint64(BUCKETS)).astype(np.int32), counts, np.hstack([shares, other])


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray  # of the buckets, then of the statistics
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    def _sums(self, buckets: np.ndarray, counts: np.ndarray, stats: np.ndarray):
        share = 1 / np.sqrt(np.maximum(counts, 1)).astype(np.float32)
        owner = np.repeat(np.arange(len(counts)), counts)
        total = np.zeros((len(counts), RANK + 2), np.float32)
        table = np.column_stack([self.vectors[:BUCKETS], self.weights[:BUCKETS], (self.vectors[:BUCKETS] ** 2).sum(1)])
        if len(buckets):
            used = counts > 0
            total[used] = np.add.reduceat(table[buckets], (np.cumsum(counts) - counts)[used])
        vectors = total[:, :RANK] * share[:, None] + stats @ self.vectors[BUCKETS:]
        squares = total[:, -1] * share**2 + stats**2 @ (self.vectors[BUCKETS:] ** 2).sum(1)
        linear = total[:, RANK] * share + stats @ self.weights[BUCKETS:]
        return self.bias + linear + 0.5 * ((vectors**2).sum(1) - squares), vectors, share, owner

    def standard(self, stats: np.ndarray) -> np.ndarray:
        return np.clip((stats - self.mean) / self.scale, -4, 4).astype(np.float32)

    def score(self, buckets: np.ndarray, counts: np.ndarray, stats: np.ndarray) -> np.ndarray:
        margin = self._sums(buckets, counts, self.standard(stats))[0].astype(float)
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit(buckets: list[np.ndarray], stats: np.ndarray, labels: np.ndarray) -> FactorisationMachine:
    """Fit by stochastic gradients with a step size for each weight; equal inputs give equal models."""
    rng = np.random.default_rng(7)
    size = BUCKETS + stats.shape[1]
    scale = stats.std(axis=0) if len(labels) else np.ones(stats.shape[1])
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = FactorisationMachine(
        float(np.log(share / (1 - share))),
        np.zeros(size, np.float32),
        rng.normal(0, 0.01, (size, RANK)).astype(np.float32),
        stats.mean(axis=0) if len(labels) else np.zeros(stats.shape[1]),
        np.where(scale > 1e-9, scale, 1),
    )
    stats = model.standard(stats)
    seen_w, seen_v = np.full(size, 1e-2, np.float32), np.full((size, RANK), 1e-2, np.float32)
    for _ in range(EPOCHS):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), BATCH):
            rows = order[at : at + BATCH]
            own = np.concatenate([buckets[r] for r in rows])
            counts = np.array([len(buckets[r]) for r in rows])
            margin, sums, share_, owner = model._sums(own, counts, stats[rows])
            slope = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[rows]).astype(np.float32) / len(rows)
            step = slope * share_
            grad_w = np.zeros(size, np.float32)
            grad_w[:BUCKETS] = np.bincount(own, step[owner], BUCKETS)
            grad_w[BUCKETS:] = slope @ stats[rows]
            grad_v = np.zeros((size, RANK), np.float32)
            pull = step[:, None] * sums
            for f in range(RANK):
                grad_v[:BUCKETS, f] = np.bincount(own, pull[owner, f], BUCKETS)
            grad_v[:BUCKETS] -= np.bincount(own, (step * share_)[owner], BUCKETS)[:, None] * model.vectors[:BUCKETS]
            grad_v[BUCKETS:] = (stats[rows] * slope[:, None]).T @ sums
            grad_v[BUCKETS:] -= (slope @ stats[rows] ** 2)[:, None] * model.vectors[BUCKETS:]
            model.bias -= 0.05 * float(slope.sum())
            seen_w += grad_w**2
            seen_v += grad_v**2
            model.weights -= 0.05 * (grad_w / np.sqrt(seen_w) + 1e-3 * model.weights)
            model.vectors -= 0.02 * (grad_v / np.sqrt(seen_v) + 1e-3 * model.vectors)
    return model


def _inputs(docs: DataFrame, metadata: Sequence[str], *more: str) -> DataFrame:
    numbers = [F.coalesce(F.col(m).cast("double"), F.lit(0.0)) for m in metadata]
    return docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.array(*numbers).cast("array<double>").alias("metadata"),
        *more,
    )


def _blocks(batch: pa.RecordBatch):
    """Row range and inputs of each run of texts in a batch."""
    for first, texts in text_blocks(batch.column(1).to_pylist()):
        buckets, counts, stats = text_inputs(texts)
        numbers = batch.column(2).slice(first, len(texts)).to_pylist()
        extra = np.log1p(np.abs(np.nan_to_num(np.array(numbers, float).reshape(len(texts), -1))))
        yield first, buckets, counts, np.hstack([stats, extra])


def train_quality_model(
    docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = (), rows: int = TRAINING_ROWS
) -> FactorisationMachine:
    """Fit the model on at most ``rows`` labelled documents, chosen by a hash of their id.

    ``labels`` holds doc_id and quality (0 or 1); rows with a null in either are ignored.
    A document's statistics cover its whole text, and at most TRAINING_WORDS of
    its words are fitted, so what reaches the driver is bounded.  Scores always
    take all words.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = docs.drop("quality").join(F.broadcast(chosen), "doc_id")  # at most ``rows`` rows

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, buckets, counts, stats in _blocks(batch):
                parts = [p[:: len(p) // TRAINING_WORDS + 1] for p in np.split(buckets, np.cumsum(counts)[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(counts)),
                        pa.array([p.astype("<u2").tobytes() for p in parts], pa.binary()),
                        pa.array(list(stats), pa.list_(pa.float64())),
                        batch.column(3).slice(first, len(counts)),
                    ],
                    names=["doc_id", "buckets", "stats", "quality"],
                )

    found = (
        _inputs(sample, metadata, F.col("quality").cast("int").alias("quality"))
        .mapInArrow(extract, "doc_id long, buckets binary, stats array<double>, quality int")
        .dropDuplicates(["doc_id"])
        .toPandas()
        .sort_values("doc_id")
    )
    buckets = [np.frombuffer(b, "<u2").astype(np.int32) for b in found["buckets"]]
    width = len(_CLASSES) + 3 + len(metadata)
    stats = np.array(found["stats"].tolist(), float).reshape(-1, width)
    return fit(buckets, stats, found["quality"].to_numpy(np.float32))


def score_quality(docs: DataFrame, model: FactorisationMachine, metadata: Sequence[str] = ()) -> DataFrame:
    """Score every whole text between 0 and 1; higher means more likely good.

    Returns doc_id, score and predicted (1 from KEEP_SCORE on), one row per
    input row.  Null and empty texts are scored by their structure alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, buckets, counts, stats in _blocks(batch):
                scores = shared.value.score(buckets, counts, stats)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(counts)),
                        pa.array(scores, pa.float64()),
                        pa.array(scores >= KEEP_SCORE).cast(pa.int32()),
                    ],
                    names=["doc_id", "score", "predicted"],
                )

    return _inputs(docs, metadata).mapInArrow(score, "doc_id long, score double, predicted int")


def keep_good(docs: DataFrame, model: FactorisationMachine, metadata: Sequence[str] = ()) -> DataFrame:
    """The rows whose text the model does not reject, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text, numbers = docs.columns.index("text"), [docs.columns.index(m) for m in metadata]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [batch.column(k).cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False) for k in numbers]
            inputs = pa.RecordBatch.from_arrays(
                [
                    pa.nulls(batch.num_rows, pa.int64()),
                    batch.column(text).fill_null(""),
                    pa.array(list(np.stack(values, axis=1)) if values else [[]] * batch.num_rows, pa.list_(pa.float64())),
                ],
                names=["doc_id", "text", "metadata"],
            )
            good = [shared.value.score(*block) >= KEEP_SCORE for _, *block in _blocks(inputs)]
            yield batch.filter(pa.array(np.concatenate(good))) if good else batch

    return docs.mapInArrow(keep, docs.schema)
