"""From raw documents to packed training sequences, stage by stage.

Each stage works on what the one before it kept and wrote.  All but the last
return the columns of documents.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm.common import tokenizer_file
from ratebook.llm.near_dedup import near_duplicate_groups
from ratebook.llm.packing import pack_documents
from ratebook.llm.private_data import redact_documents
from ratebook.llm.quality_model import keep_good
from ratebook.llm.queries import METADATA, RANKS, quality_model
from ratebook.llm.suffix_dedup import replace_repeated_text
from ratebook.session import shared_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _measured(docs: DataFrame) -> DataFrame:
    """Documents with n_chars counted again after their text has changed."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def keep_quality(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return keep_good(docs, quality_model(spark, location), METADATA)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document of each group of copies and near copies, and all without an id."""
    groups = near_duplicate_groups(docs).where("kept").select("doc_id")
    named = docs.join(groups, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null"))


def cut_repeated_text(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Cut long strings that occur earlier, and drop documents of which nothing is left."""
    return _measured(replace_repeated_text(docs))


def redact_personal_data(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _measured(redact_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Place all documents in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file(RANKS))


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_quality),
    ("near_duplicates", keep_one_of_each),
    ("repeated_text", cut_repeated_text),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder; each is written below the shared folder."""
    target = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{location.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, location).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
