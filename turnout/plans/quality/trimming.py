"""Impact of outlier trimming on the reported statistics."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, lit, when

from turnout.catalog import job
from turnout.functions.moments import WEIGHT_COLUMN
from turnout.operators.cleaning import filter_positive, filter_not_null
from turnout.operators.distribution import Distribution
from turnout.operators.outliers import (
    QUARTILES,
    OutlierBounds,
    fit_outlier_bounds,
    build_outlier_filter,
    within,
)
from turnout.operators.summaries import duration_aggs, tally
from turnout.operators.times import DURATIONS, MEASURES, with_durations
from turnout.plans.borough.cleaning import (
    read_borough_incidents,
    filter_eligible_incidents,
)
from turnout.plans.inputs import read_all_incidents, read_city_incidents
from turnout.sources.layouts import CITY_NAMES, SF
from turnout.sources.tables import create_literal_df
from turnout.workspace import cached, materialize


def summarize_report_outlier_bounds(
    nyc_incidents: DataFrame, sf_incidents: DataFrame
) -> DataFrame:
    """Return the bounds and outlier counts for the three outlier rules in the published reports."""
    nyc_response = Distribution.of(
        filter_eligible_incidents(nyc_incidents), "response_s"
    )
    with cached(
        filter_positive(sf_incidents, DURATIONS).select(*DURATIONS)
    ) as positive_durations:
        sf_response = Distribution.of(positive_durations, "response_s")
        response_inliers = positive_durations.filter(
            within("response_s", fit_outlier_bounds(sf_response))
        )
        rows = [
            ("nyc_response", *_describe_outlier_bounds(nyc_response)),
            ("sf_response", *_describe_outlier_bounds(sf_response)),
            (
                "sf_handling",
                *_describe_outlier_bounds(
                    Distribution.of(response_inliers, "handling_s")
                ),
            ),
        ]
    return create_literal_df(
        nyc_incidents.sparkSession,
        rows,
        "rule string, value_count bigint, q1_s bigint, q3_s bigint, lower_s double, upper_s double,"
        " below_count bigint, above_count bigint",
    )


def _describe_outlier_bounds(distribution: Distribution) -> tuple:
    bounds = fit_outlier_bounds(distribution)
    if bounds is None:
        return 0, None, None, None, None, 0, 0
    outlier_counts = distribution.count_below(bounds.lower), distribution.count_above(
        bounds.upper
    )
    return (
        distribution.count,
        bounds.q1,
        bounds.q3,
        bounds.lower,
        bounds.upper,
        *outlier_counts,
    )


def compare_trim_rules(
    incidents: DataFrame, cities: Sequence[str] = CITY_NAMES
) -> DataFrame:
    """Summarize each city's durations untrimmed, trimmed on response time, and trimmed on both."""
    is_positive = expr("response_s > 0 AND handling_s > 0")
    with cached(
        filter_not_null(incidents, DURATIONS).select("city", *DURATIONS)
    ) as durations:
        rules = {
            "untrimmed": lit(True),
            "response_trim": build_outlier_filter(
                durations, ["response_s"], cities=cities
            ),
            "double_trim": is_positive
            & build_outlier_filter(
                durations.filter(is_positive), DURATIONS, cities=cities
            ),
        }
        passed_rules = array(
            *(when(condition, rule) for rule, condition in rules.items())
        )
        statistics = materialize(
            durations.withColumn("rule", explode(passed_rules))
            .groupBy("city", "rule")
            .agg(*duration_aggs())
        )
    city_rule_pairs = [(city, rule) for city in cities for rule in rules]
    return (
        create_literal_df(
            incidents.sparkSession, city_rule_pairs, "city string, rule string"
        )
        .join(statistics, ["city", "rule"], "left")
        .fillna({"incident_count": 0})
    )


def trim_until_stable(
    incidents: DataFrame, cities: Sequence[str] = CITY_NAMES
) -> DataFrame:
    """Trim each city's positive durations until no outliers remain, returning one row per pass.

    Each pass retains a contiguous range of ranks, so all passes reuse the same distribution.
    """
    series = {
        f"{city} {measure}": (city, measure) for city in cities for measure in MEASURES
    }
    stack_args = ", ".join(
        f"concat(city, ' {measure}'), {measure}_s" for measure in MEASURES
    )
    unpivoted = incidents.selectExpr(
        f"stack({len(MEASURES)}, {stack_args}) AS (series, seconds)"
    )
    counts = materialize(tally(unpivoted.filter("seconds > 0"), "series", "seconds"))
    distributions = Distribution.per_group(
        counts, "seconds", "series", list(series), WEIGHT_COLUMN
    )
    rows = [
        (*series[name], pass_number, *pass_stats)
        for name, distribution in distributions.items()
        for pass_number, pass_stats in enumerate(
            _iter_trim_passes(distribution), start=1
        )
    ]
    return create_literal_df(
        incidents.sparkSession,
        rows,
        "city string, measure string, round_no int, value_count bigint, q1_s bigint, q3_s bigint,"
        " removed_count bigint",
    )


def _iter_trim_passes(
    distribution: Distribution,
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (input count, Q1, Q3, removed count) for each trimming pass."""
    below_count = above_count = 0
    while remaining := distribution.count - below_count - above_count:
        q1, q3 = (
            distribution.value_at(below_count + ceil(p * remaining))
            for p in QUARTILES.values()
        )
        bounds = OutlierBounds(q1, q3)
        below_count = max(below_count, distribution.count_below(bounds.lower))
        above_count = max(above_count, distribution.count_above(bounds.upper))
        removed = remaining - (distribution.count - below_count - above_count)
        yield remaining, q1, q3, removed
        if not removed:
            return


@job
def duration_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact quartiles and outlier bounds used by the reports."""
    sf_incidents = read_city_incidents(spark, data_dir, SF, with_durations)
    return summarize_report_outlier_bounds(
        read_borough_incidents(spark, data_dir), sf_incidents
    )


@job
def cleaning_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how sensitive each city's statistics are to the choice of outlier rule."""
    return compare_trim_rules(read_all_incidents(spark, data_dir, with_durations))


@job
def repeated_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim outliers iteratively to show how far a single pass is from convergence."""
    return trim_until_stable(read_all_incidents(spark, data_dir, with_durations))
