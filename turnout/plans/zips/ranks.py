"""Median- and rank-based comparisons over time and across cities; no outlier trimming needed."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, month, year

from turnout.catalog import job
from turnout.functions import clock
from turnout.functions.moments import WEIGHT_COLUMN
from turnout.functions.significance import Z_95
from turnout.operators.cleaning import filter_not_null
from turnout.operators.quantiles import (
    MEDIAN,
    with_cumulative_counts,
    compute_group_quantiles,
)
from turnout.operators.summaries import tally
from turnout.operators.times import with_response
from turnout.plans.inputs import read_all_incidents
from turnout.workspace import materialize

# Maximum number of pairwise slopes held in memory at a time for one ZIP.
SLOPES_AT_ONCE = 2**20


def compute_monthly_trends(incidents: DataFrame) -> DataFrame:
    """Compute the Theil-Sen slope and Mann-Kendall test of each ZIP's monthly median response.

    `trend_score` is the number of increasing month pairs minus the number of decreasing ones.
    `trend` is `slower` or `faster` if the score is significant at the 5% level. ZIPs with fewer
    than two months of data are excluded.
    """
    zip_keys = ["city", "zipcode"]
    alarm_date = clock.date_of("alarm_at")
    valid_incidents = filter_not_null(incidents, ["zipcode"]).where("response_s > 0")
    counts = tally(
        valid_incidents,
        *zip_keys,
        (12 * year(alarm_date) + month(alarm_date)).alias("month"),
        "response_s",
    )
    medians = compute_group_quantiles(
        counts, [*zip_keys, "month"], "response_s", {"median_s": MEDIAN}
    )
    schema = (
        "city string, zipcode string, month_count bigint, slope_s_per_year double,"
        " trend_score bigint, variance double"
    )
    month_count = count("*").over(Window.partitionBy(*zip_keys))
    medians = medians.withColumn("months", month_count).where("months >= 2")
    trends = medians.groupBy(*zip_keys).applyInPandas(
        _build_trend_estimator(SLOPES_AT_ONCE), schema
    )
    is_significant = f"abs(trend_score) - 1 > {Z_95}D * sqrt(variance)"
    trend_label = (
        f"IF({is_significant}, IF(trend_score > 0, 'slower', 'faster'), 'unclear')"
    )
    return trends.selectExpr("* EXCEPT (variance)", f"{trend_label} AS trend")


def _build_trend_estimator(batch_size: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build a function that computes one ZIP's trend statistics from at most one row per month."""

    def iter_slope_batches(
        months: np.ndarray, values: np.ndarray
    ) -> Iterator[np.ndarray]:
        step = max(1, batch_size // len(months))
        for start in range(0, len(months), step):
            month_deltas = months - months[start : start + step, None]
            value_deltas = values - values[start : start + step, None]
            yield 12 * value_deltas[month_deltas > 0] / month_deltas[month_deltas > 0]

    def select_kth_slope(k: int, *series: np.ndarray) -> float:
        low, high = -np.inf, np.inf
        while True:
            candidates = (
                np.sort(batch[(batch > low) & (batch < high)])
                for batch in iter_slope_batches(*series)
            )
            batch_medians = sorted(
                batch[len(batch) // 2] for batch in candidates if len(batch)
            )
            pivot = batch_medians[len(batch_medians) // 2]
            if k < sum((batch < pivot).sum() for batch in iter_slope_batches(*series)):
                high = pivot
            elif k >= sum(
                (batch <= pivot).sum() for batch in iter_slope_batches(*series)
            ):
                low = pivot
            else:
                return pivot

    def estimate_trend(pdf: pd.DataFrame) -> pd.DataFrame:
        series = pdf["month"].to_numpy(), pdf["median_s"].to_numpy()
        month_count = len(pdf)
        pair_count = len(pdf) * (len(pdf) - 1) // 2
        sizes = np.append(month_count, pdf["median_s"].value_counts())
        variance_terms = sizes * (sizes - 1) * (2 * sizes + 5)
        return pdf.head(1)[["city", "zipcode"]].assign(
            month_count=month_count,
            slope_s_per_year=sum(
                select_kth_slope(n // 2, *series) for n in (pair_count - 1, pair_count)
            )
            / 2,
            trend_score=int(
                sum(np.sign(batch).sum() for batch in iter_slope_batches(*series))
            ),
            variance=(variance_terms[0] - variance_terms[1:].sum()) / 18,
        )

    return estimate_trend


def compute_matched_response_gap(incidents: DataFrame) -> DataFrame:
    """Compare New York and San Francisco response times by type and year, stratified by hour.

    `gap_s` is the difference in medians. `nyc_slower_share` is the probability that a New York
    response is slower than a San Francisco one, with ties counted as half. Both are averaged over
    the hours in which both cities have incidents, weighted by incident count. The probability is
    derived from cumulative frequency counts, which avoids a pairwise join of incidents.
    """
    group_keys = ["incident_type", "year"]
    hour = clock.hour_of("alarm_at").alias("hour")
    counts = (
        filter_not_null(incidents, ["incident_type"])
        .where("response_s > 0")
        .groupBy(*group_keys, hour, "response_s")
        .agg(expr("count_if(city = 'nyc') AS nyc"), expr("count_if(city = 'sf') AS sf"))
    )
    medians = []
    for city in ("nyc", "sf"):
        weighted = materialize(counts).withColumn(WEIGHT_COLUMN, col(city))
        counts = with_cumulative_counts(
            weighted, [*group_keys, "hour"], "response_s"
        ).drop(WEIGHT_COLUMN)
        counts = counts.withColumnsRenamed(
            {"running": f"{city}_running", "total": f"{city}_total"}
        )
        medians.append(
            expr(f"min(IF(2 * {city}_running >= {city}_total, response_s, NULL))")
        )
    strata = (
        counts.where("nyc_total > 0 AND sf_total > 0")
        .groupBy(*group_keys, "hour", "nyc_total", "sf_total")
        .agg(
            (medians[0] - medians[1]).alias("gap"),
            expr("sum(nyc * (sf_running - sf / 2)) / nyc_total / sf_total AS share"),
        )
        .withColumn("calls", expr("double(nyc_total + sf_total)"))
    )
    return strata.groupBy(*group_keys).agg(
        F.sum("nyc_total").alias("nyc_count"),
        F.sum("sf_total").alias("sf_count"),
        expr("sum(calls * gap) / sum(calls) AS gap_s"),
        expr("sum(calls * share) / sum(calls) AS nyc_slower_share"),
    )


@job
def zip_response_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the response time trend and yearly rate of change for each ZIP in both cities."""
    return compute_monthly_trends(read_all_incidents(spark, data_dir, with_response))


@job
def cross_city_matched_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cities' response times, matched on incident type, year and hour."""
    return compute_matched_response_gap(
        read_all_incidents(spark, data_dir, with_response)
    )
