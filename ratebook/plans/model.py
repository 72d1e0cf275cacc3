"""Loading the reporting model: versioned fact tables and a refresh log.

Layout below a target folder::

    refresh_log/                     one Parquet row appended per load
    resolved_rates/v=<load_id>/      one folder per load of the rate fact
    billing/load=<load_id>/year=YYYY/month=M/   the months that a load wrote
    billing_payees/load=<load_id>/   payees in good standing at the date of a load
    billing_claims/load=<load_id>/   claims that a load has seen, as digests
    model/v=<load_id>/<table>/       one folder per full model refresh
    reports/v=<load_id>/<report>/    report tables made from one model refresh

A load writes its data first and appends its refresh-log row last.  Readers
follow the newest log row, so they never see a half-written table and a
failed run leaves the previous load readable.  For the billing fact the log
row names the live months and the load that wrote each of them: a changed
month is written anew beside its old version, and a month that left the
window is no longer listed.  No file that a reader may hold is touched.
Months hold the sums of all payees; ``read_billing`` keeps those in good
standing, so a change of standing leaves the months as they are.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratebook.functions.claims import window_months
from ratebook.functions.labels import refresh_label
from ratebook.operators.instants import HELD, MASK_BITS
from ratebook.operators.materialize import materialize
from ratebook.operators.stats import provider_means
from ratebook.plans import billing as bl
from ratebook.plans import lookups as lk
from ratebook.plans import measures as ms
from ratebook.plans import reports as rp
from ratebook.plans import seen_input as sn
from ratebook.plans.rates import resolved_rates
from ratebook.plans.tiers import active_specialties
from ratebook.session import model_dir
from ratebook.sources.csv_model import read_model_csv, write_model_csv
from ratebook.sources.schemas import BILLING_SCHEMA, RESOLVED_COLUMNS
from ratebook.sources.tables import Sources

LOG_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("as_of", T.TimestampNTZType()),
        T.StructField("refreshed_at", T.TimestampNTZType()),
        T.StructField("path", T.StringType()),
        T.StructField("months", T.ArrayType(T.IntegerType())),
        T.StructField("loads", T.ArrayType(T.StringType())),
        T.StructField("seen", T.MapType(T.IntegerType(), T.StringType())),
        T.StructField("claims", T.StringType()),
        T.StructField("payees", T.StringType()),
    ]
)

BILLING_FACT_COLUMNS = (
    "provider_id", "procedure_code", "occupation", "occupation_norm", "age_band",
    "year", "month", "regime", "paid_qty", "paid_amount",
)


def default_target(spark: SparkSession, location: str) -> str:
    """A model folder below the session's model folder, one per source location."""
    digest = hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:12]
    return f"{model_dir(spark).rstrip('/')}/ratebook-model/{digest}"


def new_load_id() -> str:
    return datetime.now().strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def append_log(
    spark: SparkSession, target: str, load_id: str, job: str, as_of: datetime, path: str,
    months: dict[int, str] | None = None, seen: dict[int, str] | None = None,
    claims: str | None = None, payees: str | None = None,
) -> None:
    """Publish a load.

    For billing, ``months`` maps each live month to the load that wrote it,
    ``seen`` holds the digests of the lines by month, and the last two are the
    paths of the claims seen and of the payees in good standing.
    """
    live = (None, None) if months is None else (list(months), list(months.values()))
    row = [(load_id, job, as_of, datetime.now(), path, *live, seen, claims, payees)]
    spark.createDataFrame(row, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{target}/refresh_log"
    )


def read_log(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(f"{target}/refresh_log")


def has_loads(spark: SparkSession, target: str) -> bool:
    """Whether any load has been written to the refresh log."""
    from pyspark.errors import AnalysisException

    try:
        return not read_log(spark, target).isEmpty()
    except AnalysisException:
        return False


def latest_load(spark: SparkSession, target: str, job: str):
    """The newest refresh-log row of ``job`` (one small row), or None."""
    rows = (
        read_log(spark, target)
        .filter(F.col("job") == job)
        .orderBy(F.col("refreshed_at").desc(), F.col("load_id").desc())
        .limit(1)
        .collect()
    )
    return rows[0] if rows else None


def latest_load_or_none(spark: SparkSession, target: str, job: str):
    """Like ``latest_load`` but also None when no log exists yet."""
    from pyspark.errors import AnalysisException

    try:
        return latest_load(spark, target, job)
    except AnalysisException:
        return None


def month_before(as_of: datetime) -> datetime:
    """The same instant one calendar month earlier (day clipped to 28)."""
    y, m = (as_of.year - 1, 12) if as_of.month == 1 else (as_of.year, as_of.month - 1)
    return as_of.replace(year=y, month=m, day=min(as_of.day, 28))


def last_refresh(spark: SparkSession, target: str) -> DataFrame:
    """'Atualizado em dd/MM/yyyy às HH:mm' of the latest load of any job."""
    return read_log(spark, target).agg(F.max("refreshed_at").alias("refreshed_at")).select(
        refresh_label("refreshed_at").alias("last_refresh")
    )


# --- resolved rates ----------------------------------------------------------------

def load_resolved_rates(src: Sources, as_of: datetime, target: str) -> DataFrame:
    """Price all tiers, resolve, and publish a new version of the rate fact."""
    spark = src.spark
    load_id = new_load_id()
    path = f"{target}/resolved_rates/v={load_id}"
    resolved_rates(src, as_of).write.mode("errorifexists").parquet(path)
    append_log(spark, target, load_id, "resolved_rates", as_of, path)
    return read_resolved_rates(spark, target)


def read_resolved_rates(spark: SparkSession, target: str) -> DataFrame:
    row = latest_load(spark, target, "resolved_rates")
    if row is None:
        raise FileNotFoundError(f"no resolved-rates load under {target}")
    return spark.read.parquet(row["path"]).select(*RESOLVED_COLUMNS)


# --- billing -------------------------------------------------------------------------

def _yyyymm(year: int, month: int) -> int:
    return year * 100 + month


def billing_path(target: str) -> str:
    return f"{target}/billing"


def _write_billing_months(df: DataFrame, target: str, load_id: str) -> None:
    """Write the months of a load; large months are split over several tasks."""
    (
        df.select(*BILLING_FACT_COLUMNS)
        .hint("rebalance", F.col("year"), F.col("month"))
        .write.mode("errorifexists")
        .partitionBy("year", "month")
        .parquet(f"{billing_path(target)}/load={load_id}")
    )


def _written_months(spark: SparkSession, target: str, load_id: str) -> list[int]:
    """The (at most twelve) months that a load wrote, as yyyymm."""
    written = spark.read.schema("year int, month int").parquet(f"{billing_path(target)}/load={load_id}")
    return sorted(r["year"] * 100 + r["month"] for r in written.distinct().collect())


def _same_keys(a: DataFrame, b: DataFrame, key: str) -> bool:
    return a.join(b, key, "left_anti").isEmpty() and b.join(a, key, "left_anti").isEmpty()


def load_billing_summary(src: Sources, as_of: datetime, target: str) -> DataFrame:
    """Full load: replace every month of the window and log the live months."""
    return _load_billing(src, as_of, target, None)


def merge_billing_months(src: Sources, as_of: datetime, target: str) -> DataFrame:
    """Incremental load: compute the months anew that input touched since the last load.

    A month is touched by new, changed or late lines, by changed claims of its
    lines and by changed catalogues; other months keep the files they have.
    Months that left the window drop out of the live list, and a change in the
    standing of payees only replaces their list.  A rerun finds nothing to do.
    """
    return _load_billing(src, as_of, target, latest_load_or_none(src.spark, target, "billing"))


def _load_billing(src: Sources, as_of: datetime, target: str, last: Row | None) -> DataFrame:
    spark, load_id = src.spark, new_load_id()
    seen, claims = sn.months_seen(src, as_of), sn.claims_seen(src)
    months, claims_path, payees_path = {}, None, None
    if last is not None and last["seen"] is not None:
        kept = [m for m, digest in seen.items() if last["seen"].get(m) == digest]
        changed = sn.changed_claims(claims, spark.read.parquet(last["claims"])).checkpoint()
        if changed.isEmpty():
            claims_path = last["claims"]
        else:
            kept = sorted(set(kept) - sn.months_of_claims(src, as_of, changed, kept))
        months = {m: load for m, load in zip(last["months"], last["loads"]) if m in kept}
        touched = sorted(set(seen) - set(kept))
        if _same_keys(bl.billable_payees(src, as_of), spark.read.parquet(last["payees"]), "provider_id"):
            payees_path = last["payees"]
        if not touched and claims_path and payees_path and list(months) == last["months"]:
            return read_billing(spark, target)
    else:
        touched = sorted(seen)

    if touched:
        _write_billing_months(bl.billing_of_months(src, as_of, touched), target, load_id)
        months |= dict.fromkeys(_written_months(spark, target, load_id), load_id)
    if claims_path is None:
        claims_path = f"{target}/billing_claims/load={load_id}"
        claims.write.parquet(claims_path)
    if payees_path is None:
        payees_path = f"{target}/billing_payees/load={load_id}"
        bl.billable_payees(src, as_of).write.parquet(payees_path)
    append_log(
        spark, target, load_id, "billing", as_of, billing_path(target),
        dict(sorted(months.items())), seen, claims_path, payees_path,
    )
    return read_billing(spark, target)


def read_billing(spark: SparkSession, target: str) -> DataFrame:
    """The billing fact as of its newest load: only the months that load lists."""
    row = latest_load(spark, target, "billing")
    if row is None:
        raise FileNotFoundError(f"no billing load under {target}")
    live = zip(row["months"] or [], row["loads"] or [])
    parts = [f"{row['path']}/load={load}/year={m // 100}/month={m % 100}" for m, load in live]
    schema = T.StructType(
        [f for f in BILLING_SCHEMA.fields if f.name not in ("year", "month")]
        + [T.StructField("occupation_norm", T.StringType())]
        + [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
    )
    if not parts:
        return spark.createDataFrame([], schema).select(*BILLING_FACT_COLUMNS)
    stored = spark.read.schema(schema).option("basePath", row["path"]).parquet(*parts)
    payees = spark.read.parquet(row["payees"])
    return stored.join(payees, "provider_id", "left_semi").select(*BILLING_FACT_COLUMNS)


# --- history tables -----------------------------------------------------------------

def month_starts(first: str, last: str) -> list[datetime]:
    """First instant of each month from ``first`` to ``last`` ('YYYY-MM')."""
    y, m = (int(x) for x in first.split("-"))
    ly, lm = (int(x) for x in last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(datetime(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def _write_history(
    src: Sources, path: str, starts: list[datetime], columns: Sequence[str],
    held_at: Callable[[Sources, tuple[datetime, ...]], DataFrame],
    as_stood: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Write the snapshots of all months, each into its own partition, and return them.

    Rows are worked out once and stored once, with the months at which they hold.
    A month is then copied from there straight into its partition, so the many
    copies of a row are never shuffled or sorted.  ``as_stood`` finishes the rows of
    a month, whose date is in ``snapshot``.

    A rerun replaces the partitions of its own months only.  One pass makes as
    many months as a mask of instants can hold; a longer span takes several.
    """
    for begin in range(0, len(starts), MASK_BITS):
        dates = tuple(starts[begin : begin + MASK_BITS])
        rows = materialize(held_at(src, dates))
        for k, date in enumerate(dates):
            held = rows.filter(F.getbit(HELD, F.lit(k)) == 1).withColumn("snapshot", F.lit(date.date()))
            (
                as_stood(held).select("snapshot", *columns)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("snapshot")
                .parquet(path)
            )
    days = [d.date() for d in starts]
    return src.spark.read.parquet(path).filter(F.col("snapshot").isin(days)).select("snapshot", *columns)


def backfill_billing_history(
    src: Sources, first: str, last: str, target: str
) -> DataFrame:
    """Billing summaries as they stood at each month start, one partition per snapshot month."""
    return _write_history(
        src, f"{target}/billing_history", month_starts(first, last), BILLING_SCHEMA.fieldNames(),
        bl.billing_sums, bl.as_stood,
    )


def rate_snapshot_history(src: Sources, first: str, last: str, target: str) -> DataFrame:
    """Resolved rates as they stood at each month start, one partition per snapshot month."""
    return _write_history(src, f"{target}/rate_history", month_starts(first, last), RESOLVED_COLUMNS, resolved_rates)


# --- whole model ----------------------------------------------------------------------

MODEL_TABLES = (
    "resolved_rates", "billing", "dim_providers", "dim_procedures", "dim_specialties",
    "occupation_map", "dim_production", "dim_calendar",
)
PROVIDER_MEANS = "provider_means"


def refresh_model(
    src: Sources, as_of: datetime, target: str,
    calendar: tuple[str, str] = ("2023-01-01", "2024-12-31"),
) -> DataFrame:
    """Write all eight model tables for one ``as_of`` into a new version folder
    and publish it with one refresh-log row; returns the row count of each.

    The rates are also stored as sums and means per provider and procedure, from
    which reports take every mean without pricing or reading single rates again.
    """
    spark = src.spark
    load_id = new_load_id()
    root = f"{target}/model/v={load_id}"

    def write(name: str, df: DataFrame, *parts: str) -> None:
        w = df.write.mode("errorifexists")
        if parts:
            w = w.partitionBy(*parts)
        w.parquet(f"{root}/{name}")

    write("resolved_rates", resolved_rates(src, as_of))
    write(PROVIDER_MEANS, provider_means(spark.read.parquet(f"{root}/resolved_rates"), ms.BY))
    write("billing", bl.billing_with_norm(src, as_of), "year", "month")
    billing = spark.read.parquet(f"{root}/billing")
    write("dim_providers", lk.dim_providers(src))
    write("dim_procedures", lk.dim_procedures(src))
    write("dim_specialties", active_specialties(src, as_of))
    write("occupation_map", src.occupation_map.distinct())
    write("dim_production", rp.dim_production(src.providers, billing))
    write("dim_calendar", lk.dim_calendar(spark, *calendar))
    append_log(spark, target, load_id, "model", as_of, root)
    return model_counts(spark, target)


def read_model_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    row = latest_load(spark, target, "model")
    if row is None:
        raise FileNotFoundError(f"no model refresh under {target}")
    return spark.read.parquet(f"{row['path']}/{name}")


def model_counts(spark: SparkSession, target: str) -> DataFrame:
    parts = [
        read_model_table(spark, target, name).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "rows")
        for name in MODEL_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- reports on a loaded model --------------------------------------------------------

class LoadedModel:
    """The newest model refresh below ``target``; nothing here reads raw extracts.

    ``rates`` holds the provider means per procedure with their sums, which the
    measures accept in place of single rates.  Their ``stats`` are worked out once
    for all reports.
    """

    def __init__(self, spark: SparkSession, target: str):
        row = latest_load(spark, target, "model")
        if row is None:
            raise FileNotFoundError(f"no model refresh under {target}")
        self.spark, self.as_of, self.path, self.load_id = spark, row["as_of"], row["path"], row["load_id"]

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    @property
    def rates(self) -> DataFrame:
        return self.table(PROVIDER_MEANS)

    @cached_property
    def stats(self) -> DataFrame:
        return ms.stored_stats(self.rates, ms.BY)

    @property
    def billing(self) -> DataFrame:
        return self.table("billing")

    @property
    def providers(self) -> DataFrame:
        return self.table("dim_providers")


REPORTS = {
    "network_kpis": lambda m: ms.kpis_of_means(m.rates, m.stats, m.providers),
    "provider_ranking": lambda m: ms.ranking_of_means(m.rates, m.stats, m.providers),
    "rate_vs_volume": lambda m: rp.rate_vs_volume(m.rates, m.billing),
    "rate_by_state": lambda m: rp.rate_by_state(m.rates, m.providers),
    "monthly_volume": lambda m: rp.monthly_volume(m.spark, m.billing, m.as_of),
    "top_providers": lambda m: rp.top_providers(m.rates, m.billing, m.providers),
    "production_share": lambda m: rp.production_share(m.rates, m.billing),
}


def publish_reports(spark: SparkSession, target: str) -> DataFrame:
    """Write the data of every dashboard visual from the loaded model; row count of each.

    All reports come from the same load and no contract is priced again.  The
    tables go into a new version folder, and one log row makes them the current
    ones, so readers never see reports of two loads.
    """
    model = LoadedModel(spark, target)
    root = f"{target}/reports/v={new_load_id()}"
    for name, report in REPORTS.items():
        report(model).write.mode("errorifexists").parquet(f"{root}/{name}")
    append_log(spark, target, root.rsplit("=", 1)[-1], "reports", model.as_of, root)
    counts = [
        read_report(spark, target, name).agg(F.lit(name).alias("report"), F.count(F.lit(1)).alias("rows"))
        for name in REPORTS
    ]
    return reduce(DataFrame.unionByName, counts)


def read_report(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The current table of a report."""
    row = latest_load(spark, target, "reports")
    if row is None:
        raise FileNotFoundError(f"no reports under {target}")
    return spark.read.parquet(f"{row['path']}/{name}")


# --- CSV export -----------------------------------------------------------------------

def model_csv_roundtrip(src: Sources, as_of: datetime, target: str) -> DataFrame:
    """Export resolved rates in the sample CSV shape and read them back typed."""
    path = f"{target}/csv/resolved_rates/v={new_load_id()}"
    write_model_csv(resolved_rates(src, as_of), path)
    append_log(src.spark, target, path.rsplit("=", 1)[-1], "csv_resolved_rates", as_of, path)
    return read_model_csv(src.spark, path, "resolved_rates")


CSV_TABLES = {
    "resolved_rates": resolved_rates,
    "billing_summary": bl.billing_summary,
    "dim_providers": lambda src, as_of: lk.dim_providers(src),
    "dim_procedures": lambda src, as_of: lk.dim_procedures(src),
    "active_specialties": active_specialties,
    "occupation_map": lambda src, as_of: src.occupation_map,
}


def write_model_files(src: Sources, as_of: datetime, target: str) -> str:
    """Write facts and dimensions of the model as quoted CSV below a new folder, and return it."""
    load_id = new_load_id()
    root = f"{target}/csv/model/v={load_id}"
    for name, table in CSV_TABLES.items():
        write_model_csv(table(src, as_of), f"{root}/{name}", quoted=True)
    append_log(src.spark, target, load_id, "csv_model", as_of, root)
    return root


def check_model_files(spark: SparkSession, root: str) -> DataFrame:
    """Load a whole model from its CSV files; rows and orphans of each table.

    An orphan has a provider_id or a procedure_code, as far as the table has the
    column, that the loaded dimensions don't know; a missing one counts too.
    Procedures are a catalogue, which the rows are looked up in as they are read.
    They are then counted per provider before they meet the providers, so little
    is shuffled and no much used provider is a bottleneck.
    """
    def known(name: str, key: str) -> DataFrame:
        keys = read_model_csv(spark, f"{root}/{name}", name, quoted=True).select(key).distinct()
        return keys.withColumn(f"has_{key}", F.lit(True))

    found = []
    for name in CSV_TABLES:
        table = read_model_csv(spark, f"{root}/{name}", name, quoted=True)
        own = [k for k in ("provider_id",) if k in table.columns]
        orphan = F.lit(False)
        if "procedure_code" in table.columns:
            table = table.join(known("dim_procedures", "procedure_code"), "procedure_code", "left")
            orphan = F.col("has_procedure_code").isNull()
        counted = table.groupBy(*own).agg(F.count(F.lit(1)).alias("n"), F.count_if(orphan).alias("orphans"))
        if own:
            counted = counted.join(known("dim_providers", "provider_id"), "provider_id", "left").withColumn(
                "orphans", F.when(F.col("has_provider_id").isNull(), F.col("n")).otherwise(F.col("orphans"))
            )
        found.append(counted.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum("orphans"), F.lit(0)).cast("long").alias("orphan_rows"),
        ))
    return reduce(DataFrame.unionByName, found)


def latest_csv_path(target: str) -> str:
    """Folder of the newest CSV export below ``target`` (local paths only)."""
    from pathlib import Path

    return str(sorted(Path(f"{target}/csv/resolved_rates").iterdir())[-1])


def window_of(as_of: datetime) -> list[int]:
    return [_yyyymm(y, m) for y, m in window_months(as_of)]
