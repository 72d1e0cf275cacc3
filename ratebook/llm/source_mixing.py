"""Mixing sources along a curriculum whose weights change over the training time.

Each source has a schedule: its weight at equally spaced times, linear in
between.  The schedule's integral sets how many words the source is to give,
and its running integral how many it has given at any time.  Inverted, it gives
the time at which the source's n-th word is due.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.operators.joins import join_null_safe
from ratebook.operators.materialize import materialize

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
# Documents of a source are put in order in buckets of about this many.
BUCKET_ROWS = 1 << 16


def schedules_in_turn(docs: DataFrame, schedules: Sequence[Sequence[float]]) -> DataFrame:
    """Give the sources of ``docs``, by code point and null last, the schedules in turn."""
    sources = docs.select("source").distinct()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    choice = F.array(*[F.array(*[F.lit(float(w)) for w in s]) for s in schedules])
    return sources.select("source", F.get(choice, turn % len(schedules)).alias("schedule"))


def _segments() -> Column:
    """Pieces of a schedule: weights at both ends and the integral up to the piece, in steps of time."""
    return F.expr("""
        transform(sequence(1, size(schedule) - 1), i -> named_struct(
          'low', schedule[i - 1], 'high', schedule[i],
          'before', aggregate(sequence(1, i), -(schedule[i - 1] + schedule[i]) / 2,
                              (s, k) -> s + (schedule[k - 1] + schedule[k]) / 2)))""")


def source_targets(sized: DataFrame, schedules: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words that each source is to give, in a table of one row per source.

    All sources together give as many words as they hold, shared by the
    integrals of their schedules.  No source gives more than ``max_repeats``
    times what it holds; what it can't give is shared among the others.
    """
    held = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    every = Window.partitionBy()
    pieces = join_null_safe(held, schedules, ["source"], "left").withColumn("segments", _segments())
    weighed = pieces.withColumn(
        "area", F.coalesce(F.expr("aggregate(segments, 0D, (s, p) -> s + (p.low + p.high) / 2)"), F.lit(0.0))
    ).withColumn("weight", F.expr("try_divide(area, size(segments))"))
    # Sources are filled in the order in which they reach their limits.  While these lie below
    # the common level, the level for the rest rises; so the highest one is where filling ends.
    full = max_repeats * F.col("source_size")
    ahead = Window.orderBy(F.expr(f"try_divide({max_repeats} * source_size, weight)").asc_nulls_last(), "source").rowsBetween(
        Window.unboundedPreceding, -1
    )
    words_left = F.sum("source_size").over(every) - F.coalesce(F.sum(full).over(ahead), F.lit(0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(ahead), F.lit(0.0))
    levels = weighed.where("weight > 0").withColumn("level", F.try_divide(words_left.cast("double"), weight_left))
    filled = levels.withColumn("target", F.least(full.cast("double"), F.max("level").over(every) * F.col("weight")))
    idle = weighed.where("weight is null or weight <= 0").withColumn("target", F.lit(0.0))
    columns = ["source", "source_size", "documents", "segments", "area", "target"]
    return filled.select(*columns).unionByName(idle.select(*columns))


def _due(share: str) -> str:
    """SQL for the time, from 0 to 1, at which a share of the source's words has been given."""
    rest = f"({share} * area - p.before)"
    # The root of low * t + (high - low) * t^2 / 2 = rest, in a form that also holds for equal weights.
    t = f"try_divide(2 * {rest}, p.low + sqrt(greatest(0D, p.low * p.low + 2 * (p.high - p.low) * {rest})))"
    return f"""aggregate(segments, named_struct('n', 0D, 'at', 0D), (s, p) -> named_struct(
        'n', s.n + 1, 'at', if({rest} > 0, s.n + least(1D, coalesce({t}, 0D)), s.at)), s -> s.at / s.n)"""


def mix_sources(docs: DataFrame, schedules: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Choose how often each document is read in training, and when.

    ``schedules`` holds each source with its weights over time (array of at
    least two, none negative).  Returns one row per document: doc_id, size
    (words), source_size, target (words its source is to give), taken (words
    that the mix takes of it, repeats counted) and positions (times from 0 to 1
    of each reading), range-sorted by first position, unread documents last.

    Documents of a source queue up in an order that a hash of their ids fixes,
    and the queue starts again when it ends.  A document is taken when the
    middle of it is due before the source's target, so a source misses its
    target by half a document at most.  A null source is a source of its own.
    Null and empty texts have no words and are never taken.  Repeated rows are
    documents of their own.  A source without a schedule gives nothing.

    A large source is dealt into buckets by hash ranges, so that none of them
    has to be ordered in one task.  The sources themselves, one row each, are.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = materialize(docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id").alias("order")))
    buckets = F.ceil(F.col("documents") / BUCKET_ROWS)
    dealt = join_null_safe(sized, materialize(source_targets(sized, schedules, max_repeats)), ["source"]).withColumn(
        "bucket", F.floor((F.col("order") / 2.0**64 + 0.5) * buckets)
    )
    sums = dealt.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    ahead = Window.partitionBy("source").orderBy("bucket")
    starts = sums.select("source", "bucket", (F.sum("words").over(ahead) - F.col("words")).alias("start"))
    queue = Window.partitionBy("source", "bucket").orderBy("order", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    queued = join_null_safe(dealt.withColumn("end", F.sum("size").over(queue)), starts, ["source", "bucket"])
    middle = F.col("start") + F.col("end") - F.col("size") / 2
    rounds = F.ceil((F.col("target") - F.col("middle")) / F.col("source_size"))
    timed = queued.withColumn("middle", middle).withColumn(
        "times", F.when(F.col("size") > 0, F.greatest(F.lit(0), rounds)).otherwise(0)
    )
    due = _due("((middle + k * source_size) / target)")
    positions = f"if(times > 0, transform(sequence(0L, times - 1), k -> {due}), cast(array() as array<double>))"
    mixed = timed.select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("times")).cast("long").alias("taken"), F.expr(positions).alias("positions"),
    )
    # The id deals the unread documents, which share a null position, over several ranges.
    return mixed.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def training_order(mixed: DataFrame) -> DataFrame:
    """Every reading of a document, with its position, in the order of training."""
    return mixed.select("doc_id", "size", F.explode("positions").alias("position")).orderBy("position", "doc_id")
