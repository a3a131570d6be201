"""Estimates and models: sampled totals, reading-volume forecast, device fault scores.

Features and fits are Spark aggregates (and MLlib for the classifier), so the
work is spread over the cluster and only per-device or per-site summaries are
ever grouped together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import day_start, parse_day
from tidewater.functions.json import json_map, map_lookup
from tidewater.session import keep
from tidewater.sources.tables import read_source


def sampled_amount_estimate(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42,
                            z: float = 1.96) -> DataFrame:
    """Per-category totals estimated from a Bernoulli sample of entries, with confidence bounds.

    Each entry is kept with probability ``fraction``; the Horvitz-Thompson
    estimate of a category total is ``sum(sampled amounts) / fraction`` with
    variance ``(1 - fraction) / fraction^2 * sum(sampled amount^2)``. The bounds
    are ``estimate -/+ z * sqrt(variance)`` (95% for z = 1.96). Categories absent
    from the sample get no row.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    sample = read_source(spark, data_dir, "amount_entries").sample(withReplacement=False, fraction=fraction, seed=seed)
    p = F.lit(float(fraction))
    per = sample.groupBy("category").agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        F.sum("amount").alias("y"),
        F.sum(F.col("amount") * F.col("amount")).alias("y2"),
    )
    se = F.sqrt((F.lit(1.0) - p) * F.coalesce(F.col("y2"), F.lit(0.0))) / p
    estimate = F.coalesce(F.col("y"), F.lit(0.0)) / p
    return per.select(
        "category", "sampled_rows",
        (F.col("sampled_rows") / p).alias("estimated_rows"),
        estimate.alias("estimated_total"),
        (estimate - F.lit(z) * se).alias("total_low"),
        (estimate + F.lit(z) * se).alias("total_high"),
        p.alias("fraction"),
    )


def daily_site_volume(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct readings per site and event day, with zero-volume days filled in.

    Readings are reduced to (day, device) counts before the registry join;
    every site gets every day from its first to the last event day of all sites.
    Devices that aren't registered, and those registered without a site, make a group each.
    """
    rows = readings.select("reading_id", "device_id", "event_date") \
        .withColumn("day", parse_day("event_date")).where(F.col("day").isNotNull()).distinct()
    per_device = rows.groupBy("day", "device_id").agg(F.count(F.lit(1)).alias("n"))
    sites = registry.select("device_id", F.coalesce("site", F.lit("(no site)")).alias("site"))
    site = F.coalesce("site", F.lit("(unregistered)"))
    per_site = per_device.join(sites, "device_id", "left").groupBy(site.alias("site"), "day").agg(F.sum("n").alias("volume"))
    span = per_site.groupBy("site").agg(F.min("day").alias("first"))
    last = per_device.agg(F.max("day")).scalar()
    spine = span.select("site", F.explode(F.sequence(F.col("first"), last)).alias("day"))
    return spine.join(per_site, ["site", "day"], "left").select(
        "site", "day", F.coalesce(F.col("volume"), F.lit(0)).cast("double").alias("volume"))


def forecast_weekly(volume: DataFrame, horizon_days: int = 7, until=None) -> DataFrame:
    """Trend plus day-of-week forecast per site for the ``horizon_days`` after the last day of all sites.

    Fit per site: ``volume = a + b * t`` by least squares (t in days), then the
    seasonal index of each weekday is the mean residual on that weekday.
    ``until`` (a date) truncates the history, for held-out checks.
    """
    if until is not None:
        volume = volume.where(F.col("day") <= F.lit(until))
    base = volume.groupBy("site").agg(F.min("day").alias("first"))
    last = volume.agg(F.max("day")).scalar()
    data = volume.join(base, "site").withColumn("t", F.datediff("day", "first").cast("double"))
    fit = data.groupBy("site").agg(
        F.regr_slope("volume", "t").alias("b"), F.regr_intercept("volume", "t").alias("a"),
        F.avg("volume").alias("mean"))
    fit = fit.select("site", F.coalesce("b", F.lit(0.0)).alias("b"),
                     F.coalesce("a", F.col("mean")).alias("a"))
    resid = data.join(fit, "site").withColumn("r", F.col("volume") - (F.col("a") + F.col("b") * F.col("t")))
    seasonal = resid.groupBy("site", F.dayofweek("day").alias("dow")).agg(F.avg("r").alias("s"))
    future = base.join(fit, "site").select(
        "site", "first", "a", "b",
        F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon_days))).alias("forecast_day"))
    future = future.withColumns({"t": F.datediff("forecast_day", "first").cast("double"),
                                 "dow": F.dayofweek("forecast_day")})
    out = future.join(seasonal, ["site", "dow"], "left").withColumn("s", F.coalesce("s", F.lit(0.0)))
    trend = F.col("a") + F.col("b") * F.col("t")
    return out.select(
        "site", "forecast_day", F.date_format("forecast_day", "EEE").alias("weekday"),
        trend.alias("trend"), F.col("s").alias("seasonal"),
        F.greatest(trend + F.col("s"), F.lit(0.0)).alias("forecast_readings"))


def reading_volume_forecast(spark: SparkSession, data_dir: str, horizon_days: int = 7) -> DataFrame:
    """Next week's daily reading volume per site, from a trend and weekly seasonality."""
    volume = daily_site_volume(read_source(spark, data_dir, "device_readings"),
                               read_source(spark, data_dir, "device_registry"))
    return forecast_weekly(volume, horizon_days)


FEATURES = ["n_readings", "n_days", "sentinel_share", "null_metric_share", "metric_mean", "metric_sd",
            "late_share", "bad_attrs_share", "battery_mean", "battery_min", "rssi_mean", "n_firmware"]


def device_features(readings: DataFrame) -> DataFrame:
    """Reading behaviour per device (distinct readings), one row per device id."""
    # What the features need is taken from the JSON text first, so that the text isn't shuffled.
    parsed = readings.withColumns({"day": parse_day("event_date"), "parsed": json_map("attrs")})
    rows = parsed.select(
        "reading_id", "device_id", "day", "metric", "ingested_at", "firmware", F.col("parsed").isNotNull().alias("attrs_ok"),
        *[map_lookup(F.col("parsed"), key).try_cast("double").alias(key) for key in ("battery", "rssi")]).distinct()
    late = F.col("ingested_at") >= day_start("day") + F.make_dt_interval(F.lit(2))
    real = F.when(F.col("metric") >= 0, F.col("metric").cast("double"))
    return rows.groupBy("device_id").agg(
        F.count(F.lit(1)).cast("double").alias("n_readings"),
        F.count_distinct("day").cast("double").alias("n_days"),
        F.avg(F.when(F.col("metric") == -1, 1.0).otherwise(0.0)).alias("sentinel_share"),
        F.avg(F.when(F.col("metric").isNull(), 1.0).otherwise(0.0)).alias("null_metric_share"),
        F.avg(real).alias("metric_mean"),
        F.stddev_pop(real).alias("metric_sd"),
        F.avg(F.when(late, 1.0).otherwise(0.0)).alias("late_share"),
        F.avg(F.when(F.col("attrs_ok"), 0.0).otherwise(1.0)).alias("bad_attrs_share"),
        F.avg("battery").alias("battery_mean"),
        F.min("battery").alias("battery_min"),
        F.avg("rssi").alias("rssi_mean"),
        F.count_distinct("firmware").cast("double").alias("n_firmware"),
    )


def held_out_auc(scored: DataFrame, label: str, score: str, bins: int = 10000) -> float | None:
    """Area under the ROC curve from score counts in ``bins`` equal-width bins of [0, 1].

    Only the per-bin positive and negative counts reach the driver (at most
    ``bins + 1`` rows); pairs within one bin count as ties. None when the rows
    hold only one class.
    """
    counts = scored.groupBy(F.floor(F.col(score) * bins).alias("bin")).agg(
        F.sum(F.when(F.col(label) == 1.0, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col(label) == 0.0, 1).otherwise(0)).alias("neg"),
    ).orderBy("bin").collect()
    total_pos = sum(r.pos for r in counts)
    total_neg = sum(r.neg for r in counts)
    if total_pos == 0 or total_neg == 0:
        return None
    below_neg, area = 0, 0.0
    for r in counts:
        area += r.pos * (below_neg + 0.5 * r.neg)
        below_neg += r.neg
    return area / (total_pos * total_neg)


def fault_scores(registry: DataFrame, readings: DataFrame, seed: int = 7, test_fraction: float = 0.25,
                 threshold: float = 0.5, reg_param: float = 0.05) -> tuple[DataFrame, float | None]:
    """Fit a class-weighted logistic regression on labelled devices and score every registered one.

    Features are standardised with training means and deviations (one
    aggregate), the model is fitted with MLlib, and scoring applies the fitted
    coefficients as column expressions, so it stays in generated code. Returns
    ``(scores, held_out_auc)``; devices with an unknown label are scored but not
    trained on, and ``split`` tells which rows were held out.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    feats = registry.select("device_id", "site", "model", "fault_reported") \
        .join(device_features(readings), "device_id", "left").fillna(0.0, subset=FEATURES)
    feats = feats.withColumn("label", F.col("fault_reported").cast("double")) \
        .withColumn("split", F.when(F.col("fault_reported").isNull(), F.lit("unlabelled"))
                    .when(F.pmod(F.xxhash64("device_id", F.lit(seed)), F.lit(10_000)) < F.lit(test_fraction * 10_000), F.lit("test")).otherwise(F.lit("train")))
    feats = keep(feats)
    train = feats.where(F.col("split") == "train")
    stats = train.agg(F.avg("label").alias("positives"),
                      *[F.avg(f).alias(f"m_{f}") for f in FEATURES],
                      *[F.stddev_pop(f).alias(f"s_{f}") for f in FEATURES]).first()
    positives = stats["positives"] or 0.0
    scaled = {f"z_{f}": (F.col(f) - F.lit(stats[f"m_{f}"] or 0.0)) / F.lit(stats[f"s_{f}"] or 1.0)
              for f in FEATURES}
    weight = F.when(F.col("label") == 1.0, F.lit(0.5 / max(positives, 1e-6))) \
        .otherwise(F.lit(0.5 / max(1.0 - positives, 1e-6)))
    training = VectorAssembler(inputCols=list(scaled), outputCol="features").transform(
        train.withColumns(scaled).withColumn("weight", weight))
    model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                               regParam=reg_param).fit(training)
    margin = F.lit(float(model.intercept))
    for name, w in zip(scaled, model.coefficients.toArray()):
        margin = margin + F.lit(float(w)) * scaled[name]
    scored = feats.withColumn("fault_probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)))
    auc = held_out_auc(scored.where(F.col("split") == "test"), "label", "fault_probability")
    out = scored.select("device_id", "site", "model", "fault_reported", "split", "fault_probability",
                        (F.col("fault_probability") >= F.lit(threshold)).alias("predicted_fault"))
    return out, auc


def device_fault_classifier(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Fault probability for every registered device, learnt from reported faults."""
    scores, _ = fault_scores(read_source(spark, data_dir, "device_registry"),
                             read_source(spark, data_dir, "device_readings"), seed=seed)
    return scores
