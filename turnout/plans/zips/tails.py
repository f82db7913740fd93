"""Upper-tail response time metrics per ZIP, which means and outlier trimming hide."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    try_divide,
    when,
    xxhash64,
)

from turnout.catalog import job
from turnout.functions.moments import WEIGHT_COLUMN
from turnout.functions.significance import wilson_interval
from turnout.operators.cleaning import filter_not_null
from turnout.operators.distribution import Distribution
from turnout.operators.joins import lookup_join
from turnout.operators.outliers import (
    fit_outlier_bounds,
    compute_group_outlier_bounds,
    within,
)
from turnout.operators.quantiles import TAIL_PERCENTILES, compute_group_quantiles
from turnout.operators.summaries import tally
from turnout.operators.times import with_response, with_timestamps
from turnout.plans.inputs import read_all_incidents, read_city_incidents
from turnout.sources.layouts import NYC
from turnout.workspace import cached, materialize

# A common service-level target: 90% of calls are reached within six minutes of the alarm.
TARGET_SECONDS = 360
TARGET_SHARE = 0.9

_AREA = ["city", "zipcode"]


def percentiles_by_zip(incidents: DataFrame) -> DataFrame:
    """Compute exact percentiles of positive response times per city, ZIP and year."""
    keys = [*_AREA, "year"]
    counts = tally(
        incidents.filter("zipcode IS NOT NULL AND response_s > 0"), *keys, "response_s"
    )
    percentiles = compute_group_quantiles(counts, keys, "response_s", TAIL_PERCENTILES)
    return percentiles.withColumnRenamed("value_count", "incident_count")


def target_compliance(
    incidents: DataFrame,
    max_seconds: int = TARGET_SECONDS,
    min_share: float = TARGET_SHARE,
) -> DataFrame:
    """Compute the share of positive response times within `max_seconds` per city, ZIP and year.

    The result includes the 95% Wilson confidence interval. `verdict` is `met` or `missed` only if
    the whole interval lies on one side of `min_share`, and `unclear` otherwise, so that small ZIPs
    are not classified on sampling noise.
    """
    low, high = wilson_interval("share_within", "incident_count")
    verdict = (
        when(low >= min_share, "met")
        .when(high < min_share, "missed")
        .otherwise("unclear")
    )
    return (
        incidents.filter("zipcode IS NOT NULL AND response_s > 0")
        .groupBy(*_AREA, "year")
        .agg(
            count("*").alias("incident_count"),
            expr(f"count_if(response_s <= {max_seconds}) / count(*) AS share_within"),
        )
        .withColumns({"share_low": low, "share_high": high, "verdict": verdict})
    )


def slowest_incidents(incidents: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` slowest incidents per city and ZIP, using each one's slowest record."""
    valid_df = filter_not_null(incidents, ["incident_id", "zipcode"]).filter(
        "response_s > 0"
    )
    slowest_first = [desc("response_s"), "alarm_at", "incident_id"]
    incident_window = Window.partitionBy(*_AREA, "incident_id").orderBy(*slowest_first)
    zip_window = Window.partitionBy(*_AREA).orderBy(*slowest_first)
    with cached(valid_df.select(*_AREA, "incident_id", "alarm_at", "response_s")) as df:
        # Spark also applies both window limits before the shuffle, so no task gets a whole group.
        slowest_df = materialize(
            lookup_join(df, _get_top_n_thresholds(df, top_n), _AREA)
            .filter("response_s >= coalesce(bar_s, 0)")
            .withColumn("record", row_number().over(incident_window))
            .filter("record = 1")
            .withColumn("slow_rank", row_number().over(zip_window))
            .filter(f"slow_rank <= {top_n}")
        )
    return with_timestamps(slowest_df, "alarm").select(
        *_AREA, "slow_rank", "incident_id", "alarm_ts", "response_s"
    )


def _get_top_n_thresholds(incidents: DataFrame, top_n: int) -> DataFrame:
    """Return a per-ZIP response threshold `bar_s` that at least `top_n` distinct incidents reach.

    Incident IDs are hashed into buckets, so each bucket's maximum belongs to a different incident.
    Rows below the Nth largest maximum cannot rank in the top N and need not be shuffled.
    """
    bucket = pmod(xxhash64("incident_id"), lit(10 * top_n))
    bucket_maxima = incidents.groupBy(*_AREA, bucket).agg(
        F.max("response_s").alias("bar_s")
    )
    rank = row_number().over(Window.partitionBy(*_AREA).orderBy(desc("bar_s")))
    return (
        bucket_maxima.withColumn("place", rank)
        .filter(f"place = {top_n}")
        .select(*_AREA, "bar_s")
    )


def compare_local_and_city_trimming(incidents: DataFrame) -> DataFrame:
    """Compute each ZIP's mean response time within per-ZIP and within citywide outlier bounds."""
    valid_df = filter_not_null(incidents, ["zipcode", "response_s"])
    counts = materialize(tally(valid_df, "zipcode", "response_s"))
    city_bounds = fit_outlier_bounds(
        Distribution.of(counts, "response_s", WEIGHT_COLUMN)
    )
    zip_bounds = compute_group_outlier_bounds(counts, ["zipcode"], "response_s")
    return (
        lookup_join(counts, zip_bounds, ["zipcode"])
        .groupBy(
            "zipcode", col("value_count").alias("incident_count"), "lower_s", "upper_s"
        )
        .agg(
            *_count_and_mean("local", expr("response_s BETWEEN lower_s AND upper_s")),
            *_count_and_mean("city", within("response_s", city_bounds)),
        )
    )


def _count_and_mean(prefix: str, condition: Column) -> list[Column]:
    weight = when(condition, col(WEIGHT_COLUMN)).otherwise(0)
    weighted_sum = F.sum(weight.cast("double") * col("response_s"))
    return [
        F.sum(weight).alias(f"{prefix}_count"),
        try_divide(weighted_sum, F.sum(weight)).alias(f"{prefix}_mean_response_s"),
    ]


@job
def zip_response_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p90 and p99 response times per ZIP and year for both cities."""
    return percentiles_by_zip(read_all_incidents(spark, data_dir, with_response))


@job
def zip_target_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which ZIPs in both cities meet the response target each year, at 95% confidence."""
    return target_compliance(read_all_incidents(spark, data_dir, with_response))


@job
def slowest_incidents_per_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten incidents with the longest response times per ZIP in both cities."""
    return slowest_incidents(read_all_incidents(spark, data_dir, with_response))


@job
def zip_local_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how much citywide trimming understates slow NYC ZIPs' means versus per-ZIP trimming."""
    return compare_local_and_city_trimming(
        read_city_incidents(spark, data_dir, NYC, with_response)
    )
