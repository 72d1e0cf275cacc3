from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Builds a documents table from texts or (doc_id, text) pairs."""

    def build(rows):
        pairs = [r if isinstance(r, tuple) else (k, r) for k, r in enumerate(rows)]
        full = [(k, t, "en", "web", None if t is None else len(t)) for k, t in pairs]
        return spark.createDataFrame(full, DOCUMENTS)

    return build


def words(seed: int, count: int) -> str:
    """Made-up prose: ``count`` words drawn by a fixed rule."""
    state, out = seed * 7919 + 1, []
    for _ in range(count):
        state = (state * 6364136223846793005 + 1442695040888963407) % (1 << 64)
        out.append("".join("aeioubdfglmnprst"[(state >> s) & 15] for s in range(20, 44, 4)))
    return " ".join(out)
