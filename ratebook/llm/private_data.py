"""Finding personal data in plain and disguised spelling, with source positions.

Plain identifiers are matched in the text as it stands.  A transducer then
rewrites disguises (lookalike letters, spelled digits, "at" and "dot" in words)
and remembers where each rewritten piece came from.  What the same patterns
find in the rewritten text is mapped back to positions in the source.
"""

from __future__ import annotations

import hashlib
import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("._%+-" + string.ascii_letters + string.digits)
_DIGIT_CHARACTER = re.compile("[0-9]")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Letters of other scripts that look like the Latin letter behind them.
LOOKALIKES = dict(
    pair.split("=")
    for pair in (
        "а=a в=b с=c ԁ=d е=e ɡ=g һ=h і=i ј=j к=k ӏ=l м=m ո=n о=o р=p ԛ=q ѕ=s т=t υ=u ѵ=v ԝ=w х=x у=y "
        "А=A В=B С=C Е=E Н=H І=I Ј=J К=K М=M О=O Р=P Ѕ=S Т=T Х=X У=Y α=a ο=o ρ=p ν=v ι=i"
    ).split()
)
DIGIT_WORDS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
}
_DIGIT = "|".join(DIGIT_WORDS)
# Words that follow "at" in ordinary sentences and name no host.
_NO_HOST = r"(?:the|a|an|this|that|our|your|my|his|her|its|their|all|any|each|no|one)\b"
# Characters without width, which break an identifier up unseen.
_HIDDEN = "\u00ad\u200b-\u200d\u2060\ufeff"
# White space is taken from its start only, so a long gap is read once.
_BRACKET = r"(?:(?<!\s)\s+)?[\[({{<]\s*{}\s*[\])}}>]\s*"
_DOT = rf"(?:{_BRACKET.format('dot')}|(?<=[^\W_])(?:\s+dot\s+|_dot_)(?=[^\W_]))"
# A host after "at"; only what stands before tells an address from "read more at example.com".
_AT_HOST = r"(?<=[^\W_])\s+at\s+(?=[^\W_][\w-]*\.[^\W\d_])"
_DISGUISE = re.compile(
    rf"""(?P<at>{_BRACKET.format("at")}
          |(?<=[^\W_])\s+at\s+(?!{_NO_HOST})(?=[^\W_][\w-]*(?:\s+dot\s+|{_BRACKET.format("dot")})[^\W_])
          |(?<=[^\W_])_at_(?=[^\W_](?:[^\W_]|-){{0,62}}_dot_[^\W_]))
      |(?P<host>{_AT_HOST})
      |(?P<dot>{_DOT})
      |(?P<digits>(?:\bplus\s+)?\b(?:{_DIGIT})\b(?:[\s-]+(?:{_DIGIT})\b)*)
      |(?P<plus>\bplus\s+(?=[0-9]))
      |(?P<hidden>[{_HIDDEN}]+)
      |(?P<letter>[{"".join(LOOKALIKES)}！-～\U0001D400-\U0001D7FF])""",
    re.IGNORECASE | re.VERBOSE,
)
# What makes a digit of the word before it.
_NUMBER_GOES_ON = re.compile(rf"[\s-]+[0-9]|{_DOT}", re.IGNORECASE)
# Cheap signs of each disguise; a text without any needs no rewriting.
_FOREIGN = re.compile(f"[{''.join(LOOKALIKES)}{_HIDDEN}！-～\U0001D400-\U0001D7FF]")
_BRACKETED = re.compile(r"[\[({<]\s*(?:at|dot)\s*[\])}>]", re.IGNORECASE)
_DOT_WORD = re.compile(r"\sdot\s|_dot_")
_ACCOUNT = re.compile(r"[a-z]+[0-9]*(?:[._][a-z]+[0-9]*)+", re.IGNORECASE)
# Starts with its letters, which are searched for faster than white space.
_HOST_NAMED = re.compile(r"at\s+[^\W_][\w-]*\.[^\W\d_]")
_PLUS = re.compile(r"\bplus\s+[0-9]")
_SPOKEN = re.compile(rf"\b(?:{_DIGIT})[\s-]+(?:[0-9]|(?:{_DIGIT})\b)|[0-9][\s-]+(?:{_DIGIT})\b")


def _disguised(text: str) -> bool:
    if not text.isascii() and _FOREIGN.search(text) or _BRACKETED.search(text):
        return True
    plain = text.lower()
    return (
        "dot" in plain and bool(_DOT_WORD.search(plain))
        or "plus" in plain and bool(_PLUS.search(plain))
        or bool(_SPOKEN.search(plain))
        or any(_account_before(plain, _gap_start(plain, m.start())) for m in _HOST_NAMED.finditer(plain))
    )


def _gap_start(text: str, end: int) -> int:
    """Where the white space that ends here starts; 0 if there is none."""
    start = end
    while start and text[start - 1].isspace():
        start -= 1
    return start if start < end else 0


def _account_before(text: str, end: int) -> bool:
    """Whether the word that ends here looks like an account: words joined by dots or underscores."""
    start = end
    while start > max(end - 64, 0) and text[start - 1] in _LOCAL:
        start -= 1
    return bool(_ACCOUNT.fullmatch(text, start, end))


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from the @ outwards, which is linear in long words."""
    at, done = text.find("@"), 0
    while at >= 0:
        end = at + 1
        if domain := _DOMAIN.match(text, at):
            start = at
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                yield start, domain.end()
                end = done = domain.end()
        at = text.find("@", end)


def _addresses(dotted: str, start: int) -> Iterator[tuple[int, int, int]]:
    """IP addresses in a run of dotted numbers: each four in turn, parts of at most 255."""
    parts = dotted.split(".")
    for k in range(0, len(parts) - 3, 4):
        end = start + sum(map(len, parts[k : k + 4])) + 3
        if all(len(n := p.lstrip("0")) <= 3 and int(n or 0) <= 255 for p in parts[k : k + 4]):
            yield start, 1, end
        start = end + 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def find_plain(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of each identifier written plainly; kind indexes KINDS."""
    found = [(start, 0, end) for start, end in _emails(text)]
    if not _DIGIT_CHARACTER.search(text):
        return found
    for m in _DOTTED.finditer(text):
        if m[0].count(".") >= 3:
            found += _addresses(m[0], m.start())
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_digits(m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _plain_letter(letter: str) -> str:
    plain = LOOKALIKES.get(letter) or unicodedata.normalize("NFKC", letter)
    return plain if len(plain) == 1 and plain.isascii() else letter


def _beside_number(text: str, start: int, end: int, after_dot: bool) -> bool:
    """Whether a lone digit word stands next to a digit or a rewritten dot."""
    if after_dot or _NUMBER_GOES_ON.match(text, end):
        return True
    before = start - 1
    while before >= 0 and (text[before] == "-" or text[before].isspace()):
        before -= 1
    return 0 <= before < start - 1 and text[before] in string.digits


def _undisguise(text: str) -> tuple[str, list[tuple[int, int, int, int]]]:
    """The rewritten text, and (start, end, source start, source end) of each rewritten piece."""
    out, pieces, done, length, new = [], [], 0, 0, ""
    for m in _DISGUISE.finditer(text):
        if m.lastgroup == "letter":
            if _plain_letter(m[0]) == m[0]:
                continue
            new = _plain_letter(m[0])
        elif m.lastgroup == "digits":
            spoken = "".join(DIGIT_WORDS.get(w, "+") for w in re.findall("[a-z]+", m[0].lower()))
            after_dot = new == "." and done == m.start()
            if len(spoken.lstrip("+")) == 1 and not _beside_number(text, m.start(), m.end(), after_dot):
                continue
            new = spoken
        elif m.lastgroup == "host":
            if not _account_before(text, m.start()):
                continue
            new = "@"
        elif m.lastgroup == "plus":
            new = "+"
        elif m.lastgroup == "hidden":
            new = ""
        else:
            new = "@" if m.lastgroup == "at" else "."
        out += text[done : m.start()], new
        length += m.start() - done
        pieces.append((length, length + len(new), m.start(), m.end()))
        length += len(new)
        done = m.end()
    return "".join([*out, text[done:]]), pieces


def find_disguised(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Identifiers that show only after rewriting, as spans of the source text.

    Those inside a plain span of their kind are left out; one that reaches beyond it is
    reported beside it, as with an address of which the plain pattern sees only the end.
    """
    rewritten, pieces = _undisguise(text) if _disguised(text) else (text, [])
    if not pieces:
        return []
    starts = [p[0] for p in pieces]

    def source(position: int, end: bool) -> int:
        k = bisect_right(starts, position - end) - 1
        if k < 0:
            return position
        _, new_end, old_start, old_end = pieces[k]
        if position - end < new_end:
            return old_end if end else old_start
        return old_end + position - new_end

    found = []
    for start, kind, end in find_plain(rewritten):
        k = bisect_right(starts, end - 1) - 1
        if k < 0 or pieces[k][1] <= start:
            continue  # nothing in it was rewritten
        a, b = source(start, False), source(end, True)
        if not any(k == kind and s <= a and b <= e for s, k, e in plain):
            found.append((a, kind, b))
    return found


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def private_spans(docs: DataFrame) -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers in every text.

    Returns doc_id; n_email, n_ip, n_card, n_phone (plain spellings);
    base_sha256 (digest of the plain spans) and spans, which also holds the
    disguised ones.  A span reads kind:start:end in code points, end exclusive;
    spans are ordered by start, then by kind as in KINDS, and joined by commas.
    A disguised span may hold a plain one.
    Null and empty texts have no spans; repeated rows give repeated results.
    """
    counts = ", ".join(f"n_{k} long" for k in KINDS)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                plain = find_plain(text)
                n = [0] * len(KINDS)
                for _, kind, _ in plain:
                    n[kind] += 1
                base = _joined(plain)
                spans = _joined(sorted(plain + find_disguised(text, plain)))
                rows.append((*n, hashlib.sha256(base.encode()).hexdigest(), spans))
            columns = list(zip(*rows)) or [()] * 6
            types = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(scan, f"doc_id long, {counts}, base_sha256 string, spans string")


def redact(text: str) -> str:
    """The text with each identifier replaced by its kind in brackets."""
    plain = find_plain(text)
    out, done = [], 0
    for start, kind, end in sorted(plain + find_disguised(text, plain)):
        if start >= done:
            out += text[done:start], f"[{KINDS[kind].upper()}]"
        done = max(done, end)
    return "".join([*out, text[done:]]) if out else text


def redact_documents(docs: DataFrame) -> DataFrame:
    """The same rows and columns with personal data in ``text`` replaced; null texts stay null."""
    at = docs.columns.index("text")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t and redact(t) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.column(at).type))

    return docs.mapInArrow(rewrite, docs.schema)
