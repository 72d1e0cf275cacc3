"""Personal data, line rules, licences and the quality model on small texts."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from ratebook.llm import license_scan
from ratebook.llm.license_scan import find_licenses, known_licenses
from ratebook.llm.private_data import private_spans, redact, redact_documents
from ratebook.llm.quality_model import (
    BUCKETS, RANK, FactorisationMachine, keep_good, score_quality, text_inputs, train_quality_model,
)
from ratebook.llm.quality_rules import line_first_quality
from tests.llm.conftest import words


def test_plain_and_disguised_identifiers(documents):
    # All addresses and numbers are made up for the test.
    cases = {
        "write to a.b+c@mail.example.com now": "email:9:31",
        "x@y@z.example.org": "email:2:17",
        "host 10.0.0.1 and 300.1.1.1 and 1.2.3.4.5": "ip:5:13,ip:32:39",
        "card 4111 1111 1111 1111 or 4111 1111 1111 1112": "card:5:24",
        "call +49 (30) 1234-5678 or +1 23": "phone:5:23",
        "jane [at] example [dot] org": "email:0:27",
        "jane at example dot org": "email:0:23",
        "jane at example\ndot org": "email:0:23",
        "one nine two dot one six eight dot one dot one": "ip:0:46",
        "10 dot 0 dot seven dot 1": "ip:0:24",
        "plus one 212 555 one 234": "phone:0:24",
        "call plus one-one\none one one one one one one one": "phone:5:49",
        "look at the dot on one two pages": "",
        "one of 10 is one more": "",
        "mаil@example.com": "email:0:16,email:2:16",  # the second letter is Cyrillic; the plain match stays
        "jane dot doe@example.com": "email:0:24,email:9:24",
        "call plus four nine three zero one two three four five six": "phone:5:58",
        "john_doe AT mail.example.com.": "email:0:28",
        "read more at example.com, or see v1.2 at example.com": "",
        "to jane_at_example_dot_com or compute_dot_product": "email:3:26",
        "call plus 49 three zero one two three four five six": "phone:5:51",
        "two plus 10 is one dozen": "",
        "jane@exa\u200bmple.com": "email:0:17",  # a blank without width inside the host
        "": "",
    }
    rows = private_spans(documents([*cases, None])).orderBy("doc_id").collect()
    assert [r.spans for r in rows] == [*cases.values(), ""]
    assert redact("to jane [at] example [dot] org!") == "to [EMAIL]!"
    assert redact("to mаil@example.com!") == redact("to jane dot doe@example.com!") == "to [EMAIL]!"
    assert redact_documents(documents(["a@b.example", None])).orderBy("doc_id").collect()[0].text == "[EMAIL]"


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_identifiers(text):
    """Matches of each kind's pattern that pass the kind's test, as one string."""
    found = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            doubled = [d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))]
            if {
                "email": True,
                "ip": kind == "ip" and all(int(part) <= 255 for part in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0,
                "phone": 10 <= len(digits) <= 15,
            }[kind]:
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(span for _, _, span in sorted(found))


def test_plain_spans_equal_the_patterns(documents):
    """Random texts over the characters that matter; all identifiers in them are made up."""
    rng = np.random.default_rng(5)
    pieces = [*"0123456789" * 2, *"@.+- ()a_%é\n", "4111 1111 1111 1111", "a@b.c", "10.0.0.", "+49 30 123", "0000"]
    texts = ["".join(rng.choice(pieces, rng.integers(0, 60))) for _ in range(3000)]
    expected = [plain_identifiers(t) for t in texts]
    assert sum(map(bool, expected)) > 500
    for row in private_spans(documents(texts)).collect():
        base = expected[row.doc_id]
        assert row.base_sha256 == hashlib.sha256(base.encode()).hexdigest(), texts[row.doc_id]
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(base.count(f"{k}:") for k in PLAIN)


def test_long_runs_take_linear_time(documents):
    long = ["a" * 300_000, "1" * 300_000, "1." * 100_000, "+1" + "(" * 200_000, "@" * 100_000, "1 one" + " " * 300_000 + "x"]
    long += ["a_at_" * 60_000, "a.b at " * 40_000, "a.b at " + "c-" * 150_000, "plus " * 60_000 + "1", "a\u200b" * 100_000]
    assert private_spans(documents(long)).count() == len(long)


def counts(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(own, own[1:], own[2:]))
    again = {i + j for i in range(len(own) - 2) if windows[tuple(own[i : i + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(own), sum(map(len, own)), symbols, len(lines) - len(set(lines)), len(again)


def test_line_rules(documents):
    prose = "\n".join(words(k, 12) + "." for k in range(20))
    texts = [
        prose, prose + "\n" + prose, "a b c a b c a b", "", " \n\t", "é ü\x0bx y", "x " * 3000, "one",
        "\n".join(f"{words(k, 3)} | {words(k + 50, 3)} | {words(k + 90, 3)} | more" for k in range(20)),
    ]
    rows = line_first_quality(documents([*texts, None])).orderBy("doc_id").collect()
    for row, text in zip(rows, [*texts, ""]):
        assert tuple(row)[1:6] == counts(text)
        n, repeated = row.n_words, row.n_repeat_words
        assert row.base_failed == (n < 50 or 100 * repeated > 50 * n)
    assert [r.kept for r in rows] == [True] + [False] * 9
    assert "Python" not in line_first_quality(documents(texts))._jdf.queryExecution().toString()


def test_boilerplate_phrases_take_only_furniture(documents):
    prose = words(1, 80)
    texts = [
        f"{prose} catalog in design up for subscribers {prose[::-1]}",
        f"{prose} then log in {prose[::-1]}",
        f"{prose}\nSee the catalog in our library",
        f"{prose}\nLog in or SIGN UP",
        f"{prose}\n" + "Click here, subscribe, share this. " * 6,
    ]
    rows = line_first_quality(documents(texts)).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True] * 5
    assert [r.kept_share == 1 for r in rows] == [True, True, True, False, False]


def test_licenses(documents, spark):
    known = known_licenses(spark)
    terms = {r.license: r.text for r in known.collect() if "\n" in r.text}
    texts = [
        "Copyright (c) 2020 Someone\n\n" + terms["MIT"].upper().replace(",", ""),
        words(1, 30) + "\nreleased under the MIT Licence\n" + words(2, 30),
        "about the MIT License and others", "", None,
    ]
    rows = find_licenses(documents(texts), known).orderBy("doc_id").collect()
    assert [(r.license, r.notices) for r in rows] == [("MIT", []), (None, ["MIT"])] + [(None, [])] * 3


def test_whole_licence_files(documents, spark):
    folder = Path(license_scan.__file__).parent / "licenses"
    body = {p.stem: p.read_text() for p in folder.glob("*.txt")}
    # Owners are made up for the test.
    wrapped_isc = body["ISC"].replace("that the above copyright notice", "that the above\ncopyright notice")
    cases = [
        ("MIT", "MIT License\n\nCopyright (c) 2020 Someone\n\n" + body["MIT"]),
        ("ISC", "ISC License\n\nCopyright 2020 Someone\n\n" + wrapped_isc),
        ("ISC", "Copyright Someone Else\n\n" + wrapped_isc),
        ("BSD-3-Clause", "Copyright (c) 2020, Someone\nAll rights reserved.\n\n" + body["BSD-3-Clause"]),
        ("Apache-2.0", " ".join(body["Apache-2.0"].partition("APPENDIX")[0].split())),
        *((name.partition("_")[0], text) for name, text in body.items()),
        (None, body["MIT"].replace("copyright notice", "notice")),
    ]
    rows = find_licenses(documents([text for _, text in cases]), known_licenses(spark)).orderBy("doc_id").collect()
    assert [r.license for r in rows] == [name for name, _ in cases]


def test_case_counts_alike_at_every_length():
    short = "Some Short Title"
    buckets, counts, stats = text_inputs([short, f"{short} {words(1, 20)}"])
    assert set(buckets[: counts[0]]) <= set(buckets[counts[0] :])
    assert np.isclose(stats[0], 3 / len(short + " ")).any()  # capitals; a space ends each text


def test_score_sums_all_pairs_of_inputs():
    rng = np.random.default_rng(3)
    texts = [words(1, 12), "one one two", ""]
    buckets, counts, stats = text_inputs(texts)
    size = BUCKETS + stats.shape[1]
    model = FactorisationMachine(
        0.3, rng.normal(0, 0.1, size).astype("f4"), rng.normal(0, 0.1, (size, RANK)).astype("f4"),
        np.zeros(stats.shape[1]), np.ones(stats.shape[1]))
    scores, at = model.score(buckets, counts, stats), 0
    for count, own, score in zip(counts, model.standard(stats), scores):
        inputs = [(b, count**-0.5) for b in buckets[at : at + count]] + [(BUCKETS + k, x) for k, x in enumerate(own)]
        at += count
        margin = model.bias + sum(model.weights[i] * x for i, x in inputs)
        for k, (i, x) in enumerate(inputs):
            margin += sum(model.vectors[i] @ model.vectors[j] * x * y for j, y in inputs[:k])
        assert np.isclose(score, 1 / (1 + np.exp(-margin)), atol=1e-5)


def test_quality_model_on_held_out_rows(documents, spark):
    good = [words(k, 80) + "." for k in range(120)]
    bad = [" ".join(w + "###" for w in words(k + 500, 80).split()) for k in range(60)]
    docs = documents([*good, *bad, None, ""])
    labels = spark.createDataFrame([(k, int(k < 120)) for k in range(180)], "doc_id long, quality int")
    model = train_quality_model(docs, labels.where("doc_id % 3 > 0"), ("n_chars",))
    scores = {r.doc_id: r for r in score_quality(docs, model, ("n_chars",)).collect()}
    assert all(scores[k].predicted == int(k < 120) for k in range(0, 180, 3))
    assert 0 <= scores[180].score <= 1 and scores[181].score == scores[180].score
    kept = keep_good(docs.withColumn("score", F.lit("x")), model, ("n_chars",))
    assert kept.columns[-1] == "score" and {r.doc_id for r in kept.collect()} >= set(range(0, 120, 3))
    blank = train_quality_model(docs, labels.limit(0))
    assert score_quality(docs.limit(1), blank).count() == 1
