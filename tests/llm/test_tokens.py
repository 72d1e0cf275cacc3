"""Token ids, lengths and packing, against the tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from ratebook.llm.common import tokenizer_file
from ratebook.llm.packing import best_fit, fewest_bins, pack_documents
from ratebook.llm.piece_coding import piece_codes
from ratebook.llm.token_counts import document_lengths, token_file_blocks, write_token_files
from tests.llm.conftest import words

RANKS = tokenizer_file("byte_bpe_50k.tiktoken")
PIECES = tokenizer_file("piece_bpe_32k.model")
ODD = [
    None, "", " ", "  ", "a  b", " lead", "trail ", "tab\t x\n\n  y", "▁mark▁ed", "wide  gap", "naïve café",
    "日本語 の 文", "😀 emoji", "x\x00y", "<|endoftext|> <s> </s>",
    "a <|endoftext|> b<|endoftext|><|endoftext|>", "don't we'll", "1234 567", words(1, 3000), "a" * 5000,
]


def library_ids(text, special_as_text=False):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = special_as_text
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_pieces_equal_the_library(documents):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    found = {r.doc_id: r for r in piece_codes(documents(ODD), PIECES, with_ids=True).collect()}
    for k, text in enumerate(ODD):
        ids = model.encode(text or "")
        assert found[k].ids == ids and found[k].n_tokens == len(ids)
        assert found[k].decoded == model.decode(ids)
        assert found[k].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def test_packing_places_every_token(documents):
    rows = ODD + [words(k, 20 + 13 * k) for k in range(60)]
    found = pack_documents(documents(rows), RANKS, capacity=512, pieces_per_partition=40).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in found:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for k, text in enumerate(rows):
        ids, at = np.array([*library_ids(text), 0], "<u4"), 0
        for n, piece in enumerate(sorted(by_doc[k], key=lambda r: r.piece)):
            assert (piece.piece, piece.start) == (n, at)
            at += piece.length
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start : at].tobytes())
        assert at == len(ids) and len(by_doc[k]) == -(-len(ids) // 512)
    for pieces in by_sequence.values():
        at = 0
        for piece in sorted(pieces, key=lambda r: r.offset):
            assert piece.offset == at
            at += piece.length
        assert at <= 512
    assert len(by_sequence) <= 1.02 * sum(r.length for r in found) / 512 + 1


def test_lower_bound_holds():
    rng = np.random.default_rng(2)
    for _ in range(50):
        lengths = np.sort(rng.integers(1, 101, 60))[::-1]
        bins, _, free = best_fit(lengths, 100)
        assert fewest_bins(lengths, 100) <= len(free)
        assert np.bincount(bins, lengths).max() <= 100
    assert fewest_bins(np.array([60, 60, 60]), 100) == 3


def test_lengths_across_blocks(documents, scratch):
    docs = documents(ODD).coalesce(1)
    for block_tokens in (7, 1 << 19):
        blocks = write_token_files(docs, RANKS, 50256, f"file://{scratch}/{block_tokens}", block_tokens=block_tokens)
        lengths = document_lengths(blocks, 50256, block_tokens=block_tokens).collect()
        assert {r.doc_id: r.n_tokens for r in lengths} == {
            k: len(library_ids(t, special_as_text=True)) for k, t in enumerate(ODD)}
        # The files tell the same without the blocks' document ids.
        again = document_lengths(
            token_file_blocks(docs.sparkSession, f"{scratch}/{block_tokens}", block_tokens=block_tokens),
            50256, block_tokens=block_tokens)
        assert sorted((r.start, r.n_tokens) for r in again.collect()) == sorted((r.start, r.n_tokens) for r in lengths)
    empty = document_lengths(write_token_files(docs.limit(0), RANKS, 50256, scratch), 50256)
    assert empty.count() == 0


def test_lengths_in_files(spark, scratch):
    for name, ids in (("a", [5, 6, 9, 9, 7, 9, 8]), ("b", [9]), ("c", [])):
        np.array(ids, "<u2").tofile(f"{scratch}/{name}.bin")
    for block_tokens in (1, 2, 100):
        blocks = token_file_blocks(spark, f"{scratch}/*.bin", block_tokens=block_tokens)
        found = document_lengths(blocks, 9, block_tokens=block_tokens).collect()
        assert sorted((r.file[-5], r.start, r.n_tokens, r.closed) for r in found) == [
            ("a", 0, 2, True), ("a", 3, 0, True), ("a", 4, 1, True), ("a", 6, 1, False), ("b", 0, 0, True),
        ]
