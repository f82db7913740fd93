"""Uncertainty in the borough means: pairwise tests, bootstrap errors and approximate outlier bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    pandas_udf,
    percentile_approx,
    posexplode,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from turnout.catalog import job
from turnout.functions.labels import BOROUGHS
from turnout.functions.moments import WEIGHT_COLUMN, Moments
from turnout.operators.outliers import (
    OutlierBounds,
    compute_group_outlier_bounds,
    trim_outliers,
    within,
)
from turnout.operators.summaries import mean_stddev_aggs, reaggregate_counts, tally
from turnout.plans.borough.cleaning import (
    read_borough_incidents,
    count_clean_incidents,
    filter_eligible_incidents,
)
from turnout.sources.tables import create_literal_df
from turnout.workspace import cached, materialize

# Two-sided 5% normal critical value, Bonferroni-corrected for the ten borough pairs.
CRITICAL_T = 2.807

# With this many resamples, the standard error estimate has a relative error of about 3%.
RESAMPLES = 500
MIN_BOOTSTRAP_INCIDENTS = 100

# Approximate quartiles have a relative rank error of at most 1 / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 10_000


def run_welch_tests(incidents: DataFrame) -> DataFrame:
    """Run Welch's t-test on the cleaned mean response time for each of the ten borough pairs."""
    moments = Moments.weighted("response_s")
    sample_stats = struct(
        F.sum(WEIGHT_COLUMN).alias("n"),
        moments.mean().alias("mean"),
        (moments.variance() / F.sum(WEIGHT_COLUMN)).alias("noise"),
    )
    samples = (
        count_clean_incidents(incidents, "borough")
        .groupBy("borough")
        .agg(sample_stats.alias("sample"))
    )
    samples = samples.where("sample.n >= 2")
    pairs = create_literal_df(
        incidents.sparkSession,
        [(a, b) for a in BOROUGHS for b in BOROUGHS if a < b],
        "borough_a string, borough_b string",
    )
    test_results = (
        pairs.join(samples.toDF("borough_a", "a"), "borough_a")
        .join(samples.toDF("borough_b", "b"), "borough_b")
        .selectExpr(
            "borough_a",
            "borough_b",
            "a.mean - b.mean AS difference_s",
            "try_divide(a.mean - b.mean, sqrt(a.noise + b.noise)) AS t_statistic",
            """try_divide(
                pow(a.noise + b.noise, 2), pow(a.noise, 2) / (a.n - 1) + pow(b.noise, 2) / (b.n - 1)
            ) AS degrees_of_freedom""",
        )
    )
    return test_results.withColumn("significant", F.abs("t_statistic") > CRITICAL_T)


def compute_bootstrap_errors(
    incidents: DataFrame, num_resamples: int = RESAMPLES
) -> DataFrame:
    """Compute each borough's trimmed mean response time and its bootstrap standard error.

    Uses a Poisson bootstrap on the frequency table: a response time observed n times in a borough
    is drawn Poisson(n) times, so the cost of a resample scales with the size of that table rather
    than the number of incidents. The outlier bounds are refitted in every resample, so the
    standard error includes their variability.
    """
    counts = materialize(
        tally(filter_eligible_incidents(incidents), "borough", "response_s")
    )
    mean = Moments.weighted("response_s").mean().alias("mean_response_s")
    observed = (
        trim_outliers(counts, "response_s", weight=WEIGHT_COLUMN)
        .groupBy("borough")
        .agg(F.sum(WEIGHT_COLUMN).alias("incident_count"), mean)
    )

    resampled = _resample(counts, num_resamples)
    bounds = compute_group_outlier_bounds(
        reaggregate_counts(resampled, "resample", "response_s"),
        ["resample"],
        "response_s",
    )
    standard_errors = (
        resampled.join(
            broadcast(bounds), "resample"
        )  # Small enough to broadcast: one row per resample
        .where("response_s BETWEEN lower_s AND upper_s")
        .groupBy("borough", "resample")
        .agg(
            expr(
                f"sum(double({WEIGHT_COLUMN}) * response_s) / sum({WEIGHT_COLUMN}) AS mean"
            )
        )
        .groupBy("borough")
        .agg(
            F.round(stddev_samp("mean"), 9).alias("error")
        )  # Round off float noise from summation order
    )
    return observed.join(standard_errors, "borough", "left").select(
        *observed.columns,
        expr(
            f"IF(incident_count >= {MIN_BOOTSTRAP_INCIDENTS}, error, NULL) AS standard_error_s"
        ),
    )


def _resample(counts: DataFrame, num_resamples: int) -> DataFrame:
    """Generate a Poisson-resampled frequency table for each `resample` index.

    Draws are seeded by borough and response time, so retries and reruns are deterministic.
    """

    @pandas_udf("array<bigint>")
    def draw_poisson_counts(seeds: pd.Series, weights: pd.Series) -> pd.Series:
        generators = (np.random.default_rng(seed % 2**64) for seed in seeds)
        return pd.Series(
            [
                rng.poisson(weight, num_resamples)
                for rng, weight in zip(generators, weights)
            ]
        )

    draws = draw_poisson_counts(xxhash64("borough", "response_s"), WEIGHT_COLUMN)
    num_partitions = counts.sparkSession.sparkContext.defaultParallelism
    counts_with_draws = counts.repartition(num_partitions, "response_s").withColumn(
        "draws", draws
    )
    return (
        materialize(counts_with_draws)
        .select(
            "borough",
            "response_s",
            posexplode("draws").alias("resample", WEIGHT_COLUMN),
        )
        .where(f"{WEIGHT_COLUMN} > 0")
    )


def summarize_response_with_approx_bounds(
    incidents: DataFrame, accuracy: int = QUARTILE_ACCURACY
) -> DataFrame:
    """Compute borough response statistics using outlier bounds from a quantile sketch.

    The sketch takes a single pass regardless of the data distribution. The statistics are exact
    given the approximate quartiles it returns.
    """
    with cached(
        filter_eligible_incidents(incidents).select("borough", "response_s")
    ) as eligible:
        quartiles = eligible.agg(
            percentile_approx("response_s", [0.25, 0.75], accuracy)
        ).first()[0]
        bounds = OutlierBounds(*quartiles or (0, 0))
        trimmed_response = when(within("response_s", bounds), col("response_s"))
        report = (
            eligible.withColumn("response_s", trimmed_response)
            .groupBy("borough")
            .agg(
                count("*").alias("eligible_count"),
                lit(bounds.q1).cast("bigint").alias("q1_s"),
                lit(bounds.q3).cast("bigint").alias("q3_s"),
                count("response_s").alias("incident_count"),
                *mean_stddev_aggs("response_s"),
            )
        )
        return materialize(report.where("incident_count > 0"))


@job
def borough_pair_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each pair of boroughs for a significant difference in mean response time."""
    return run_welch_tests(read_borough_incidents(spark, data_dir))


@job
def bootstrap_borough_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bootstrap standard error of each borough's trimmed mean response time."""
    return compute_bootstrap_errors(read_borough_incidents(spark, data_dir))


@job
def approx_borough_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the borough response report with approximate instead of exact quartiles."""
    return summarize_response_with_approx_bounds(
        read_borough_incidents(spark, data_dir)
    )
