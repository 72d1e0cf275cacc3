"""Document lengths in flat token files that have no index.

Such a file holds token ids back to back, with an end-of-document id after
each document.  Tasks read byte ranges of the files, without regard to
documents: a vectorised search finds the ends within each block, and a prefix
scan over the blocks of a file carries open documents across block boundaries.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratebook.llm.chunk_tokens import chunk_tokens
from ratebook.operators.materialize import materialize

BLOCK_TOKENS = 1 << 19


def token_file_blocks(spark: SparkSession, path: str, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """The blocks of all flat token files below ``path``: file, block and doc_ids (null, as nothing names them).

    Only the files' names and sizes are read here.  Blocks of one file are dealt to many tasks.
    """
    size = np.dtype(dtype).itemsize * block_tokens
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "length")
    last = F.floor((F.col("length") - 1) / size)
    blocks = files.select(F.col("path").alias("file"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
    return blocks.repartition("file", "block").withColumn("doc_ids", F.lit(None).cast("array<long>"))


def write_token_files(
    docs: DataFrame, ranks_path: str, end_id: int, folder: str, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Write documents as flat token files, one for each partition, into a shared folder.

    Returns the files' blocks: file, block and doc_ids, the ids of the documents
    that end in the block.  A null text counts as empty: its end id alone.  A
    task that runs again writes a file of its own, and only files of tasks that
    ended well are named in the result.
    """
    end = np.array([end_id], dtype).tobytes()
    size = np.dtype(dtype).itemsize * block_tokens

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = chunk_tokens(ranks_path)
        file, written, block, ended = f"{folder}/{uuid.uuid4().hex}.tokens", 0, 0, []
        system, name = FileSystem.from_uri(file)
        system.create_dir(name.rpartition("/")[0], recursive=True)

        def row() -> pa.RecordBatch:
            kinds = pa.string(), pa.int64(), pa.list_(pa.int64())
            columns = [pa.array([v], kind) for v, kind in zip((file, block, ended), kinds)]
            return pa.RecordBatch.from_arrays(columns, names=["file", "block", "doc_ids"])

        with system.open_output_stream(name) as out:
            for batch in batches:
                for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                    written += out.write(np.frombuffer(table.ids(text), "<u4").astype(dtype).tobytes() + end)
                    while written > (block + 1) * size:
                        yield row()
                        block, ended = block + 1, []
                    ended.append(doc_id)
        if written:
            yield row()

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return materialize(texts.mapInArrow(write, "file string, block long, doc_ids array<long>"))


def document_lengths(blocks: DataFrame, end_id: int, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Find where each document of a flat token file starts and how many ids it has.

    Returns file, start (in ids), n_tokens (without the end id), closed (false
    for ids after the last end id of a file) and doc_id, which is null where
    the blocks name no documents.  ``dtype`` and ``block_tokens`` are those that
    the blocks were made with.  A task holds one block at a time, and only the
    positions of the ends are shuffled, never the tokens.
    """
    size = np.dtype(dtype).itemsize * block_tokens

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, sizes = [], []
            for file, block in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                system, name = FileSystem.from_uri(file)
                with system.open_input_file(name) as source:
                    ids = np.frombuffer(source.read_at(min(size, source.size() - block * size), block * size), dtype)
                ends.append(np.flatnonzero(ids == end_id))
                sizes.append(len(ids))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(sizes, pa.int64()),
                    batch.column(2),
                    pa.array(ends, pa.list_(pa.int64())),
                ],
                names=["file", "block", "n", "doc_ids", "ends"],
            )

    order = Window.partitionBy("file").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    found = blocks.select("file", "block", "doc_ids").mapInArrow(
        search, "file string, block long, n long, doc_ids array<long>, ends array<long>"
    )
    placed = found.withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0))).select(
        "file",
        "doc_ids",
        "n",
        "base",
        F.expr("transform(ends, e -> e + base)").alias("ends"),
        F.lead("block").over(order).isNull().alias("last"),
        "block",
    )
    # The end before a block's first document lies in some earlier block.
    carried = placed.withColumn("open", F.coalesce(F.max(F.array_max("ends")).over(before) + 1, F.lit(0)))
    open_tail = F.col("last") & (
        F.coalesce(F.array_max("ends") + 1, F.col("open")) < F.col("base") + F.col("n")
    )
    whole = carried.withColumn("tail", open_tail).withColumn(
        "cuts", F.expr("if(tail, concat(ends, array(base + n)), ends)")
    )
    documents = whole.select(
        "file", "open", "doc_ids", "cuts", "tail", F.posexplode("cuts").alias("k", "end")
    )
    start = F.expr("if(k = 0, open, cuts[k - 1] + 1)")
    return documents.select(
        F.expr("get(doc_ids, k)").alias("doc_id"),
        "file",
        start.alias("start"),
        (F.col("end") - start).alias("n_tokens"),
        (~F.col("tail") | (F.col("k") < F.size("cuts") - 1)).alias("closed"),
    )
