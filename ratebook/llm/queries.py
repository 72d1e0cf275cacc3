"""One job per operator, each over the whole table of a corpus folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm.common import read, tokenizer_file
from ratebook.llm.embedding_dedup import near_vectors
from ratebook.llm.fill_in_middle import fill_in_middle, restored_text
from ratebook.llm.filter_audit import audit_filters
from ratebook.llm.license_scan import find_licenses, known_licenses
from ratebook.llm.near_dedup import near_duplicate_groups
from ratebook.llm.packing import pack_documents
from ratebook.llm.piece_coding import piece_codes
from ratebook.llm.private_data import private_spans
from ratebook.llm.quality_model import FactorisationMachine, score_quality, train_quality_model
from ratebook.llm.quality_rules import line_first_quality
from ratebook.llm.source_mixing import mix_sources, schedules_in_turn
from ratebook.llm.suffix_dedup import remove_repeated_text
from ratebook.llm.token_counts import document_lengths, write_token_files
from ratebook.session import shared_dir

RANKS = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"
END_OF_DOCUMENT = 50256
METADATA = ("n_chars",)
# Weights of sources at the start and the end of training; on average they weigh 1, 2 and 3.
# Light sources fade while heavy ones grow.
CURRICULUM = ((1.5, 0.5), (2.0, 2.0), (2.5, 3.5))


def held_out() -> Column:
    """Every fifth document, by a checksum of its id, is kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def quality_model(spark: SparkSession, location: str) -> FactorisationMachine:
    """The quality model of a corpus folder, fitted without its held-out documents."""
    labels = read(spark, location, "labels").where(~held_out())
    return train_quality_model(read(spark, location, "documents"), labels, METADATA)


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Quality score of each document, and whether the model was kept from its label."""
    scores = score_quality(read(spark, location, "documents"), quality_model(spark, location), METADATA)
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Places of all documents in training sequences of 2048 tokens."""
    return pack_documents(read(spark, location, "documents"), tokenizer_file(RANKS))


def piece_digests(spark: SparkSession, location: str) -> DataFrame:
    """Digests of each text's SentencePiece ids and of the text decoded from them."""
    return piece_codes(read(spark, location, "documents"), tokenizer_file(PIECES))


def line_quality(spark: SparkSession, location: str) -> DataFrame:
    """Documents judged by what line-first cleaning leaves of them."""
    return line_first_quality(read(spark, location, "documents"))


def token_lengths(spark: SparkSession, location: str) -> DataFrame:
    """Token count of each document, measured in flat token files of the corpus."""
    folder = f"{shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    blocks = write_token_files(read(spark, location, "documents"), tokenizer_file(RANKS), END_OF_DOCUMENT, folder)
    return document_lengths(blocks, END_OF_DOCUMENT)


def personal_data(spark: SparkSession, location: str) -> DataFrame:
    """Plain and disguised personal data of each document, as spans of its text."""
    return private_spans(read(spark, location, "documents"))


def embedding_groups(spark: SparkSession, location: str) -> DataFrame:
    """Groups of near-duplicate embeddings within each label."""
    return near_vectors(read(spark, location, "embeddings"))


def document_groups(spark: SparkSession, location: str) -> DataFrame:
    """Groups of copied and nearly copied documents."""
    return near_duplicate_groups(read(spark, location, "documents"))


def repeated_text(spark: SparkSession, location: str) -> DataFrame:
    """What is left of each document without the long strings that occur earlier."""
    return remove_repeated_text(read(spark, location, "documents")).drop("kept")


def licenses(spark: SparkSession, location: str) -> DataFrame:
    """Licences that documents are, or give notice of in a line."""
    return find_licenses(read(spark, location, "documents"), known_licenses(spark))


def filter_interactions(spark: SparkSession, location: str) -> DataFrame:
    """What each text filter removes at each step of every filter order, by language."""
    return audit_filters(read(spark, location, "documents"), read(spark, location, "labels"))


def mixed_sources(spark: SparkSession, location: str) -> DataFrame:
    """How often and when training reads each document, along a curriculum of the sources."""
    docs = read(spark, location, "documents")
    return mix_sources(docs, schedules_in_turn(docs, CURRICULUM))


def middle_filling(spark: SparkSession, location: str) -> DataFrame:
    """Digests of the documents in fill-in-the-middle form and of the texts restored from it."""
    moved = fill_in_middle(read(spark, location, "documents"))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text(), 256).alias("restored_sha256"),
    )
