"""Modelling jobs over the rate and billing facts.

They use Spark's built-in statistics and MLlib, so the data stays
partitioned: quantile sketches are mergeable aggregates, per-procedure
statistics are catalogue-sized, and the models train on distributed
feature vectors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.operators.joins import join_null_safe
from ratebook.operators.materialize import materialize
from ratebook.operators.ranges import code_bin
from ratebook.operators.stats import network_stats, provider_means

# Scale factor turning a median absolute deviation into a normal-consistent
# standard deviation, and the same for a mean absolute deviation.
MAD_SCALE = 1.4826
MEAN_DEVIATION_SCALE = 1.2533
# A provider's own level counts like this many lines at the level of the procedure.
PRIOR_LINES = 5
# Prices that differ by less than about a tenth are alike, however closely a procedure's other lines agree.
LEAST_SPREAD = 0.1
# A rate is far above its expectation beyond this many standard errors of the model.
FAR = 3.0
# Providers are compared by groups of procedures that at least this share of them prices.
COMMON_SHARE = 0.05
PRIOR_PROCEDURES = 5


def _spread(df: DataFrame, value: str, accuracy: int, out: str) -> DataFrame:
    """Robust standard deviation of ``value`` around 0 per procedure."""
    size = F.abs(F.col(value))
    median = F.percentile_approx(size, 0.5, accuracy)
    spread = F.when(median > 0, median * MAD_SCALE).otherwise(F.avg(size) * MEAN_DEVIATION_SCALE)
    return df.groupBy("procedure_code").agg(F.greatest(F.lit(LEAST_SPREAD), spread).alias(out))


def paid_amount_anomalies(lines: DataFrame, threshold: float = 3.5, accuracy: int = 10000) -> DataFrame:
    """Score paid lines whose amount per unit is unusual for the procedure and for the provider.

    Prices are compared as logarithms.  ``procedure_z`` is the distance from the
    median of the procedure and ``provider_z`` that from the provider's own
    level for it, each in robust standard deviations.  A line is only as
    unusual as the smaller of the two, so a provider who is dear throughout is no
    anomaly line by line.  The level of a provider with few lines leans on
    the procedure's median.

    Lines without a positive quantity and amount have no unit price and are not
    scored.  Medians come from quantile sketches, which merge map-side.
    """
    price = F.col("paid_amount").cast("double") / F.col("paid_qty").cast("double")
    priced = materialize(
        lines.filter((F.col("paid_qty") > 0) & (F.col("paid_amount") > 0))
        .withColumn("unit_price", price).withColumn("__log", F.log("unit_price"))
    )
    procedure = priced.groupBy("procedure_code").agg(F.percentile_approx("__log", 0.5, accuracy).alias("__usual"))
    own = priced.groupBy("procedure_code", "provider_id").agg(
        F.percentile_approx("__log", 0.5, accuracy).alias("__own"), F.count(F.lit(1)).alias("provider_lines")
    )
    levels = join_null_safe(own, procedure, ["procedure_code"], "inner").withColumn(
        "__level",
        (F.col("provider_lines") * F.col("__own") + PRIOR_LINES * F.col("__usual")) / (F.col("provider_lines") + PRIOR_LINES),
    )
    beside = materialize(
        join_null_safe(priced, levels, ["procedure_code", "provider_id"], "inner")
        .withColumn("__from_procedure", F.col("__log") - F.col("__usual"))
        .withColumn("__from_provider", F.col("__log") - F.col("__level"))
    )
    spreads = join_null_safe(
        _spread(beside, "__from_procedure", accuracy, "__procedure_spread"),
        _spread(beside, "__from_provider", accuracy, "__provider_spread"), ["procedure_code"], "inner",
    )

    def z(part: str):
        return F.abs(F.col(f"__from_{part}")) / F.col(f"__{part}_spread")

    scored = join_null_safe(beside, spreads, ["procedure_code"], "inner").withColumns(
        {"procedure_z": z("procedure"), "provider_z": z("provider")}
    )
    score = F.least("procedure_z", "provider_z")
    return scored.select(
        "line_id", "provider_id", "procedure_code", "year", "month", "paid_qty", "paid_amount", "unit_price",
        F.exp("__usual").alias("procedure_median"), F.exp("__level").alias("provider_level"), "provider_lines",
        "procedure_z", "provider_z", score.alias("score"), (score > threshold).alias("is_anomaly"),
    )


def _main_specialty(specialties: DataFrame) -> DataFrame:
    return specialties.groupBy("provider_id").agg(F.min("specialty").alias("specialty"))


def expected_rate_model(rates: DataFrame, providers: DataFrame, specialties: DataFrame, far: float = FAR) -> DataFrame:
    """Expected rate of every resolved rate, and whether the rate is far above it.

    The expectation starts from what the other providers ask for the procedure
    (the mean logarithm of their rates) and adds what a linear model says about
    the provider's state, category, main specialty and the contract tier.  The
    model learns from four fifths of the providers; the error on the last fifth
    (``model_error``, a standard deviation of logarithms) says how far rates
    usually stray, and a rate is flagged beyond ``far`` times that.

    All rates come back.  Without another provider for the procedure there is
    no expectation, and a rate of 0 is never flagged.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    cats = ["state", "category", "specialty", "tier"]
    profile = providers.select("provider_id", "state", F.col("category").cast("string").alias("category")).join(
        _main_specialty(specialties), "provider_id", "left"
    )
    # Rates lie together by provider, so its own sums and profile reach them where they arise.
    own = Window.partitionBy("provider_id", "procedure_code")
    logged = materialize(
        rates.withColumn("__log", F.when(F.col("rate") > 0, F.log(F.col("rate").cast("double"))))
        .withColumns({"__own_sum": F.coalesce(F.sum("__log").over(own), F.lit(0.0)), "__own_rows": F.count("__log").over(own)})
        .join(profile, "provider_id", "left")
        .withColumn("tier", F.col("min_priority").cast("string"))
        .withColumns({c: F.coalesce(F.col(c), F.lit("?")) for c in cats})
    )
    # One row per procedure, written so that Spark sees how small it is: each pass over the rates looks it up.
    totals = materialize(logged.groupBy("procedure_code").agg(
        F.coalesce(F.sum("__log"), F.lit(0.0)).alias("__sum"), F.count("__log").alias("__rows")
    ))
    feats = (
        join_null_safe(logged, totals, ["procedure_code"], "inner")
        .withColumn("__others", F.try_divide(F.col("__sum") - F.col("__own_sum"), F.col("__rows") - F.col("__own_rows")))
        .withColumn("label", F.col("__log") - F.col("__others"))
        .withColumn("__held_out", F.crc32(F.col("provider_id").cast("string")) % 5 == 0)
    )
    labelled = feats.filter(F.col("label").isNotNull())
    train = labelled.filter(~F.col("__held_out"))
    if train.isEmpty():
        scored, error = feats.withColumn("prediction", F.lit(0.0)), None
    else:
        model = Pipeline(stages=[
            StringIndexer(inputCols=cats, outputCols=[c + "_i" for c in cats], handleInvalid="keep"),
            OneHotEncoder(inputCols=[c + "_i" for c in cats], outputCols=[c + "_v" for c in cats], handleInvalid="keep"),
            VectorAssembler(inputCols=[c + "_v" for c in cats], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.01),
        ]).fit(train)
        missed = F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2)))
        error = model.transform(labelled.filter("__held_out")).agg(missed.alias("e")).first()["e"]
        scored = model.transform(feats)
    expected = F.exp(F.col("prediction") + F.col("__others"))
    above = F.col("label") - F.col("prediction") > far * F.col("model_error")
    return scored.withColumn("model_error", F.lit(error).cast("double")).select(
        "provider_id", "procedure_code", "occupation_norm", "age_band", "min_priority", "rate",
        expected.alias("expected_rate"), F.try_divide(F.col("rate").cast("double"), expected).alias("ratio"),
        "model_error", F.coalesce(above, F.lit(False)).alias("flagged"),
    )


def _profiles(rates: DataFrame) -> DataFrame:
    """Rate profile of each provider: its general level and how each common group of procedures departs from it.

    A procedure's ratio is the logarithm of the provider's mean over the network
    mean, within a factor of ``e``.  What a provider doesn't price departs by 0, so
    two providers differ only by what both price and by their levels.
    """
    pm = materialize(provider_means(rates, ["procedure_code"]))
    st = network_stats(pm, ["procedure_code"]).select("procedure_code", "network_mean")
    ratio = F.log(F.try_divide(F.col("provider_mean").cast("double"), F.col("network_mean").cast("double")))
    cells = join_null_safe(pm, st, ["procedure_code"], "inner").filter("provider_mean > 0 and network_mean > 0").select(
        "provider_id", code_bin("procedure_code").alias("bin"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio)).alias("ratio")
    )
    sums = materialize(cells.groupBy("provider_id", "bin").agg(F.sum("ratio").alias("total"), F.count(F.lit(1)).alias("n")))
    levels = sums.groupBy("provider_id").agg(
        F.sum("n").alias("profile_size"), (F.sum("total") / F.sum("n")).alias("mean_log_ratio")
    )
    priced = levels.count()
    # One entry per beginning of a procedure code, so the list is as short as the catalogue's chapters.
    found = sums.groupBy("bin").agg(F.count(F.lit(1)).alias("p")).filter(F.col("p") >= COMMON_SHARE * priced)
    bins = sorted(r["bin"] for r in found.filter("bin is not null").collect())
    # Few procedures say little about a group, so its departure is drawn towards 0.
    departure = (F.col("total") - F.col("n") * F.col("mean_log_ratio")) / (F.col("n") + PRIOR_PROCEDURES)
    departures = sums.join(levels, "provider_id").groupBy("provider_id").agg(
        *[F.coalesce(F.sum(F.when(F.col("bin") == b, departure)), F.lit(0.0)).alias(f"b{k}") for k, b in enumerate(bins)],
        F.first("profile_size").alias("profile_size"), F.first("mean_log_ratio").alias("mean_log_ratio"),
    )
    every = pm.select("provider_id").distinct().join(departures, "provider_id", "left").fillna(0)
    features = F.array("mean_log_ratio", *[f"b{k}" for k in range(len(bins))])
    return every.select("provider_id", "profile_size", "mean_log_ratio", features.alias("profile"))


def provider_peer_clusters(rates: DataFrame, k: int = 5, min_group: int = 5, seed: int = 11) -> DataFrame:
    """Peer groups of providers with like rate profiles (see ``_profiles``).

    K-means (MLlib) finds up to ``k`` centres.  One that attracts fewer than
    ``min_group`` providers marks outliers and no peer group; its providers join
    the nearest centre that is left, so that nobody is compared with himself
    alone.  With fewer providers than that there is one group.  Every priced
    provider is returned.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    profiles = materialize(_profiles(rates).withColumn("features", array_to_vector("profile")))
    centres: list[list[float]] = []
    if profiles.count() >= 2 * min_group:
        model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(profiles)
        sizes = {r["cluster"]: r["count"] for r in model.transform(profiles).groupBy("cluster").count().collect()}
        centres = [c.tolist() for i, c in enumerate(model.clusterCenters()) if sizes.get(i, 0) >= min_group]

    def distance(centre: list[float]):
        gaps = F.zip_with("profile", F.array(*[F.lit(x) for x in centre]), lambda a, b: (a - b) * (a - b))
        return F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap)

    choices = [F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centres)]
    cluster = F.array_min(F.array(*choices))["cluster"] if choices else F.lit(0)
    return profiles.select("provider_id", cluster.cast("int").alias("cluster"), "profile_size", "mean_log_ratio")
