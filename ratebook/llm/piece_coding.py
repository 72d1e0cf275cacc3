"""SentencePiece encoding and decoding through a table of distinct marked words.

SentencePiece writes every space as a marker.  When no piece of the model holds
a marker behind another character, merges never cross the front of a marked
word.  Each distinct word is then segmented once, and a text's ids are the ids
of its words, joined back by position.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
TABLE_ENTRIES = 300_000
_WORD = re.compile(f"{MARK}+[^{MARK}]*")


class PieceTable(dict):
    """Maps a marked word to (number of ids, ids in decimal, decoded text)."""

    def __init__(self, model_path: str):
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        size = self.model.get_piece_size()
        crossing = [
            p for p in map(self.model.id_to_piece, range(size)) if re.search(f"[^{MARK}]{MARK}", p)
        ]
        if crossing:
            raise ValueError(f"pieces such as {crossing[0]!r} cross the front of a word")
        self._lone = self.model.piece_to_id(MARK)
        # The decoder drops one leading marker, so a word is decoded behind another piece.
        self._front = self.model.encode("a")
        self._front_text = len(self.model.decode(self._front))

    def __missing__(self, word: str) -> tuple[int, str, str]:
        # The library puts one marker in front by itself and encodes "" to nothing.
        ids = self.model.encode(word[1:].replace(MARK, " ")) if len(word) > 1 else [self._lone]
        text = self.model.decode(self._front + ids)[self._front_text :]
        entry = (len(ids), ",".join(map(str, ids)), text)
        if len(word) <= 64:
            self[word] = entry
        return entry

    def code(self, text: str) -> tuple[int, str, str]:
        """Number of ids, the ids joined by commas, and the text decoded from them."""
        if not text:
            return 0, "", ""
        if len(self) > TABLE_ENTRIES:
            self.clear()
        found = [self[w] for w in _WORD.findall(MARK + text.replace(" ", MARK))]
        counts, ids, texts = zip(*found)
        return sum(counts), ",".join(ids), "".join(texts)[1:]


@lru_cache(maxsize=2)
def piece_table(model_path: str) -> PieceTable:
    """The worker's table for a model file, kept between tasks."""
    return PieceTable(model_path)


def piece_codes(docs: DataFrame, model_path: str, with_ids: bool = False) -> DataFrame:
    """Encode every text to piece ids and decode them again.

    Returns doc_id, n_tokens, ids_sha256 (digest of the decimal ids joined by
    commas) and decoded_sha256 (digest of the decoded UTF-8 text), one row for
    each input row.  ``with_ids`` adds the ids and the decoded text themselves.
    A null text counts as empty and has no ids.
    """
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    if with_ids:
        schema += ", ids array<int>, decoded string"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(model_path)
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                n, ids, decoded = table.code(text)
                row = [n, *(hashlib.sha256(s.encode()).hexdigest() for s in (ids, decoded))]
                if with_ids:
                    row += [[int(i) for i in ids.split(",") if i], decoded]
                rows.append(row)
            columns = list(zip(*rows)) or [()] * (5 if with_ids else 3)
            types = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32()), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                names=[f.split()[0] for f in schema.split(", ")],
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    return texts.mapInArrow(encode, schema)
