"""Line-first cleaning of documents, in native Spark expressions only."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
VISIBLE = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"

# Phrases of page furniture, matched as whole words without regard to case.
BOILERPLATE = (
    "lorem ipsum",
    "javascript",
    "cookie policy",
    "use of cookies",
    "privacy policy",
    "terms of use",
    "terms of service",
    "all rights reserved",
    "click here",
    "sign up",
    "log in",
    "subscribe",
    "powered by",
    "share this",
)
BOILERPLATE_WORDS = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(BOILERPLATE)})(?![\p{{L}}\p{{N}}])"
# A phrase marks a whole line as furniture when the line is short, or when phrases make up
# this share of it; a long paragraph may well mention one.
SHORT_LINE_CHARS = 100
BOILERPLATE_SHARE = 0.2
# Menu lines: at least MENU_PARTS bars, arrows or bullets between short entries.
MENU_MARK = r"[|»›•>]"
MENU_PARTS = 3
MENU_ENTRY_CHARS = 40
# A line is no prose when symbols cling to more than one word in five.
SYMBOLS_PER_WORD = 0.2
# A document goes when less than this share of its visible characters is left.
MIN_KEPT_SHARE = 0.5


def split_words(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    spaced = reduce(lambda t, gap: F.replace(t, F.lit(gap), F.lit(" ")), "\t\n\x0b\x0c\r", text)
    return F.array_remove(F.split(spaced, " "), "")


def _may_hold_furniture(text: Column) -> Column:
    """A cheap test that no text with a whole phrase fails."""
    plain = F.lower(text)
    return reduce(or_, (F.contains(plain, F.lit(phrase)) for phrase in BOILERPLATE))


def _furniture(line: Column) -> Column:
    size = F.char_length(line)
    phrases = size - F.char_length(F.regexp_replace(line, f"(?i){BOILERPLATE_WORDS}", ""))
    return phrases >= F.when(size <= SHORT_LINE_CHARS, 1).otherwise(BOILERPLATE_SHARE * size)


def clean_line(line: Column) -> Column:
    """Whether a line passes the punctuation, navigation and boilerplate rules.

    The columns n_symbols, n_marks and furniture say whether the document has
    anything that a rule looks for, so most lines need no search of their own.
    """
    words = F.char_length(line) - F.char_length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    marks = F.regexp_count(line, F.lit(MENU_MARK))
    return ~(
        ((F.col("n_symbols") > 0) & (F.regexp_count(line, F.lit(SYMBOL)) > SYMBOLS_PER_WORD * words))
        | (
            (F.col("n_marks") >= MENU_PARTS)
            & (marks >= MENU_PARTS)
            & (F.char_length(line) <= MENU_ENTRY_CHARS * (marks + 1))
        )
        | (F.col("furniture") & _furniture(line))
    )


def line_first_quality(docs: DataFrame) -> DataFrame:
    """Judge each document by what its lines leave after cleaning.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept_share and kept, one row per input row.

    Lines that repeat an earlier line, look like menus, consist largely of
    boilerplate phrases (or are short and hold one) or carry symbols on many
    words are removed first.  ``kept`` is
    false when the base rules fail (fewer than 50 words, or more than half of
    them in repeated three-word windows) or when less than MIN_KEPT_SHARE of
    the visible characters is left.  A null or empty text has no words and
    fails.  No row depends on another, so there is no shuffle.
    """
    text = F.coalesce("text", F.lit(""))
    base = docs.select("doc_id", text.alias("text"), split_words(text).alias("words"))
    lines = base.select(
        "*",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(MENU_MARK)).alias("n_marks"),
        _may_hold_furniture(F.col("text")).alias("furniture"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(VISIBLE)).alias("lines"),
        # One long per three-word window: a hash above, the window's position in the low bits.
        F.expr("cast(ceil(log2(size(words) + 1)) as int)").alias("bits"),
    ).withColumn(
        "windows",
        F.expr("""
          if(n_words < 3, cast(array() as array<bigint>), sort_array(transform(
            sequence(0, cast(n_words as int) - 3),
            i -> shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]), bits) | i)))"""),
    ).withColumn("unique_lines", F.array_distinct("lines"))
    # Equal windows are neighbours after the sort; the words confirm that they are equal.
    repeats = lines.withColumn("low", F.expr("shiftleft(1L, bits) - 1L")).withColumn(
        "repeats",
        F.expr("""
          array_sort(array_distinct(flatten(transform(
            filter(if(size(windows) < 2, cast(array() as array<int>), sequence(1, size(windows) - 1)), k ->
              shiftright(windows[k], bits) = shiftright(windows[k - 1], bits)
              and slice(words, int(windows[k] & low) + 1, 3) = slice(words, int(windows[k - 1] & low) + 1, 3)),
            k -> array(windows[k - 1] & low, windows[k] & low)))))"""),
    )
    counted = repeats.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size("unique_lines")).cast("long").alias("n_dup_lines"),
        # Windows overlap; each adds the words beyond the one before it.
        F.expr("""
          aggregate(repeats, named_struct('last', -3L, 'n', 0L),
            (s, p) -> named_struct('last', p, 'n', s.n + least(3L, p - s.last)), s -> s.n)
        """).alias("n_repeat_words"),
        F.char_length(
            F.regexp_replace(F.array_join(F.filter("unique_lines", clean_line), ""), WORD_GAP, "")
        ).alias("clean_chars"),
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    share = F.when(F.col("word_chars") > 0, F.col("clean_chars") / F.col("word_chars")).otherwise(0.0)
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        share.alias("kept_share"),
        (~failed & (share >= MIN_KEPT_SHARE)).alias("kept"),
    )
