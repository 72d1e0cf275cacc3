"""Packing documents into token sequences of fixed capacity with few gaps.

Each partition packs its pieces by best-fit decreasing.  Lower bounds from dual
feasible functions certify the partitions that cannot do with fewer sequences.
The others release what lies in sequences with free room; released pieces meet
in fewer partitions and are packed again.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.chunk_tokens import chunk_tokens
from ratebook.operators.materialize import materialize

PIECES_PER_PARTITION = 16_384
ROUNDS = 4
_PIECE = "row long, doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenize every text, add the end id, and cut what exceeds the capacity.

    The first piece of a cut document takes the remainder, so that all others are full.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = chunk_tokens(ranks_path)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = table.ids_with_special(text) + end
                total, start = len(ids) // 4, 0
                for piece in range(-(-total // capacity)):
                    stop = (total - 1) % capacity + 1 + piece * capacity
                    crc = zlib.crc32(memoryview(ids)[4 * start : 4 * stop])
                    rows.append((doc_id, piece, start, stop - start, crc))
                    start = stop
            columns = list(zip(*rows)) or [()] * 5
            types = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    pieces = texts.mapInArrow(cut, _PIECE.removeprefix("row long, "))
    return pieces.select(F.monotonically_increasing_id().alias("row"), "*")


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """Lower bound on the bins for ``lengths``: the best of a family of dual feasible functions.

    For each threshold t up to half the capacity, lengths above capacity - t
    count as a whole bin, lengths below t as nothing, and the rest as they are.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    number, volume = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    t = np.arange(0, capacity // 2 + 1)
    large = number[-1] - number[capacity - t]
    middle = volume[capacity - t] - np.where(t > 0, volume[t - 1], 0)
    return int((large + -(-middle // capacity)).max())


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each length, and the free room of each bin; lengths come in falling order."""
    bins, offsets, free = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room r
    for i, length in enumerate(lengths.tolist()):
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(free)
            free.append(capacity)
        bins[i], offsets[i] = at, capacity - room
        free[at] = left = room - length
        if left:
            by_room[left].append(at)
            rooms |= 1 << left
    return bins, offsets, np.array(free, np.int64)


def _pack_round(pieces: DataFrame, parts: int, step: int, capacity: int, last: bool) -> DataFrame:
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [b for b in batches if len(b)]
        if not held:
            return
        own = pd.concat(held).sort_values(["length", "row"], ascending=[False, True])
        lengths = own["length"].to_numpy()
        bins, offsets, free = best_fit(lengths, capacity)
        if last:
            released = np.zeros(len(free), bool)
        elif len(free) > fewest_bins(lengths, capacity):
            released = free > 0
        else:  # certified; only its emptiest sequence may still be filled from elsewhere
            released = np.arange(len(free)) == free.argmax()
            released &= free > 0
        first = (step << 56) + (TaskContext.get().partitionId() << 28)
        yield own.assign(sequence_id=first + bins, offset=offsets, released=released[bins])

    return pieces.repartition(parts, "row").mapInPandas(
        pack, f"{_PIECE}, sequence_id long, offset long, released boolean"
    )


def pack_documents(
    docs: DataFrame,
    ranks_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    pieces_per_partition: int = PIECES_PER_PARTITION,
    rounds: int = ROUNDS,
) -> DataFrame:
    """Pack whole documents into as few sequences of ``capacity`` tokens as possible.

    Returns one row per piece: doc_id, piece, start (the document's ids before
    it), length, ids_crc32, sequence_id and offset.  Only documents longer than
    the capacity are cut.  Null and empty texts hold their end id alone;
    repeated rows are packed once each.

    Tokens stay where they are made: only the sizes of the pieces move between
    partitions, and each partition packs a bounded number of them.
    """
    pieces = materialize(token_pieces(docs, ranks_path, capacity, end_id))
    full = F.col("length") == capacity
    packed = [
        pieces.where(full).select("*", (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    ]
    loose = pieces.where(~full)
    for step in range(1, rounds + 1):
        parts = math.ceil(loose.count() / pieces_per_partition)
        if not parts:
            break
        last = step == rounds or parts == 1
        done = materialize(_pack_round(loose, parts, step, capacity, last))
        packed.append(done.where(~F.col("released")).drop("released"))
        if last:
            break
        loose = done.where("released").drop("sequence_id", "offset", "released")
    whole = packed[0]
    for more in packed[1:]:
        whole = whole.unionByName(more)
    return whole.drop("row")
