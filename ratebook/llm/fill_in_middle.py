"""Fill-in-the-middle transformation over a table of distinct text chunks.

A rolling hash of the last bytes cuts texts into chunks wherever it takes a
certain value, so that shared passages give the same chunks at any position.
Each distinct chunk is examined once: its summary says how many words end in it
and what happens at its borders.  A text's units follow from the summaries of
its chunks, and only the chunks that hold a cut are searched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.llm.common import byte_sums, joined_bytes, span_hashes, text_blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
# Percentages of texts that are transformed, and of these the ones with the suffix first.
FIM_PERCENT = 50
SPM_PERCENT = 80
# A chunk ends where the hash of the last WINDOW bytes is below 1 in MEAN_CHUNK.
WINDOW = 16
MEAN_CHUNK = 512
# Longer chunks are examined each time; the table is emptied when it holds this many bytes.
LONGEST_HELD = 8 * MEAN_CHUNK
TABLE_BYTES = 64 << 20

_GAP = np.zeros(256, bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True


class Summary(NamedTuple):
    """What a chunk adds to its text."""

    opens_with_gap: bool
    ends_in_word: bool
    word_ends: int  # places inside the chunk where white space follows a word


def word_ends(chunk: bytes) -> np.ndarray:
    """Offsets in a chunk at which white space follows a word of the same chunk."""
    gap = _GAP[np.frombuffer(chunk, np.uint8)]
    return np.flatnonzero(gap[1:] & ~gap[:-1]) + 1


class Chunks(dict):
    """Maps the bytes of a chunk to its summary; equal hashes alone never make chunks equal."""

    held = 0

    def __missing__(self, chunk: bytes) -> Summary:
        found = Summary(bool(_GAP[chunk[0]]), not _GAP[chunk[-1]], len(word_ends(chunk)))
        if len(chunk) <= LONGEST_HELD:
            if self.held > TABLE_BYTES:
                self.clear()
                self.held = 0
            self.held += len(chunk)
            self[chunk] = found
        return found


class Units:
    """The units of a text: words with the white space before them, and white space at the end."""

    def __init__(self, chunks: list[bytes], table: Chunks):
        self.chunks, self.size = chunks, sum(map(len, chunks))
        summaries = [table[c] for c in chunks]
        # A word that ends with its chunk is counted in the next one, if that opens with a gap.
        after_word = [False, *[s.ends_in_word for s in summaries]]
        self.carried = [a and s.opens_with_gap for a, s in zip(after_word, summaries)]
        self.ends = list(accumulate(s.word_ends + c for s, c in zip(summaries, self.carried)))
        # The last unit ends with the text, be it a word or white space.
        self.count = (self.ends[-1] + 1) if chunks else 0

    def cut_after(self, units: int) -> int:
        """The byte at which the given number of units has ended."""
        if units == 0 or units == self.count:
            return self.size if units else 0
        place = int(np.searchsorted(self.ends, units))
        nth = units - (self.ends[place - 1] if place else 0) - self.carried[place]
        start = sum(map(len, self.chunks[:place]))
        return start + (int(word_ends(self.chunks[place])[nth - 1]) if nth else 0)


def content_chunks(texts: list[str]) -> Iterator[list[bytes]]:
    """The chunks of each text's UTF-8 bytes."""
    data, starts = joined_bytes(texts)
    raw, stops = data.tobytes(), np.append(starts[1:], len(data)) - 1
    at = np.arange(WINDOW, len(data))
    hashes = span_hashes(byte_sums(data), at - WINDOW, at)
    borders = at[hashes < np.uint64((1 << 64) // MEAN_CHUNK)]
    for start, stop, first, last in zip(
        starts.tolist(), stops.tolist(),
        np.searchsorted(borders, starts, "right").tolist(), np.searchsorted(borders, stops).tolist(),
    ):
        edges = [start, *borders[first:last].tolist(), stop]
        yield [raw[a:b] for a, b in zip(edges, edges[1:]) if a < b]


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four 32-bit numbers that depend on the seed and the document alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[k : k + 4]) for k in range(0, 16, 4)]


def _transformed(seed: int):
    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Chunks()
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, texts in text_blocks(batch.column(1).to_pylist()):
                rows = []
                for doc_id, text, chunks in zip(ids[first:], texts, content_chunks(texts)):
                    units, (a, b, chosen, order) = Units(chunks, table), draws(seed, doc_id)
                    if not text or chosen % 100 >= FIM_PERCENT or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
                        rows.append((doc_id, units.count, "plain", None, None, text))
                        continue
                    low, high = sorted((a % (units.count + 1), b % (units.count + 1)))
                    raw, low, high = b"".join(chunks), units.cut_after(low), units.cut_after(high)
                    prefix, middle, suffix = (part.decode() for part in (raw[:low], raw[low:high], raw[high:]))
                    if order % 100 < SPM_PERCENT:
                        form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
                    else:
                        form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
                    rows.append((doc_id, units.count, form, len(prefix), len(middle), output))
                kinds = batch.schema.field(0).type, pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    return transform


def fill_in_middle(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Move a random middle part of some documents to their end, behind marks.

    Returns one row per input row: doc_id, n (units of the text), form (plain,
    psm or spm), prefix_chars, middle_chars (null for plain) and output.  Half
    of the documents stay plain, and so do empty texts and those that hold a
    mark already.  A null text is an empty one.  What happens to a document
    depends on the seed and its doc_id alone; rows without doc_id share one
    draw, and repeated rows come out alike.

    No row depends on another, so there is no shuffle.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    columns = f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    return texts.mapInArrow(_transformed(seed), columns)


def restored_text(output: Column | str = "output", form: Column | str = "form") -> Column:
    """The text from which ``fill_in_middle`` made an output."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    # Behind the first mark, the parts are in the order of the form's name.
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")

    def joined(*places: int) -> Column:
        return F.concat(*[F.get(parts, F.lit(p)) for p in places])

    return F.when(form == "psm", joined(1, 3, 2)).when(form == "spm", joined(2, 3, 1)).otherwise(output)
