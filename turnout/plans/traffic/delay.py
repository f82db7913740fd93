"""Estimate the causal effect of traffic on response time.

A simple correlation is confounded: traffic and response time both peak during the day, counters
are placed on roads of very different sizes, and the incident mix varies by hour. This job uses
counter fixed effects instead. It tests whether a borough's response times were longer than
expected for similar incidents on days when a given counter recorded more traffic than usual for
the hours it covered.

The estimate is causal only if no omitted variable, such as weather, drives daily changes in both.
"""

from __future__ import annotations

from math import log, sqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, expr, unix_date

from turnout.catalog import job
from turnout.functions import clock
from turnout.functions.labels import BOROUGHS
from turnout.functions.significance import t_critical_95
from turnout.operators.cleaning import filter_allowed_values, filter_not_null
from turnout.operators.effects import Hierarchy, fit_effects
from turnout.operators.joins import lookup_join
from turnout.operators.least_squares import (
    linear_combination,
    build_normal_equations,
    solve_identifiable,
)
from turnout.operators.outliers import trim_outliers
from turnout.operators.summaries import count_stations
from turnout.operators.times import filter_valid_readings
from turnout.plans.borough.cleaning import (
    read_borough_incidents,
    filter_eligible_incidents,
)
from turnout.sources.layouts import NYC_FIREHOUSES, TRAFFIC_COUNTS
from turnout.sources.tables import create_literal_df, read_table
from turnout.workspace import cached, materialize

# Remove only extreme outliers: the default bounds would also drop responses delayed by traffic.
EXTREME_IQR_MULTIPLIER = 3

# Do not control for alarm level: it is the highest level reached, which a slow response can raise.
CALL_HIERARCHIES = (
    Hierarchy(("borough", "station_count", "zipcode"), prior_rows=15),
    Hierarchy(("incident_type",), prior_rows=15),
    Hierarchy(("hour_type",), prior_rows=15),
)

# Controls for the trend, weekend and seasonal effects shared by traffic and response time,
# as SQL expressions over the epoch day.
CALENDAR_TERMS = {
    "years": "day / 365.25D",
    "weekend": "double(pmod(day + 3, 7) >= 5)",
    **{
        f"{trig_func}_{harmonic}": f"{trig_func}(2 * pi() * {harmonic} * day / 365.25)"
        for trig_func in ("sin", "cos")
        for harmonic in (1, 2)
    },
}

# Delay is measured against a baseline of low-traffic days at this quantile.
LOW_TRAFFIC_QUANTILE = 0.1

# A counter's first day only determines its fixed effect. A borough's estimate is flagged if it
# has fewer than this many additional counter-days.
MIN_RELIABLE_COMPARISONS = 20


def estimate_causal_delay(
    incidents: DataFrame, traffic: DataFrame, firehouses: DataFrame
) -> DataFrame:
    """Estimate the response delay caused by traffic, returning one row per borough.

    Point estimates are null only if the borough's slope is not identifiable.

    `day_count` and `incident_count` are the sample sizes. `seconds_per_doubling` is the effect of
    doubling traffic, with `standard_error_s` clustered by day. `delay_s` is the mean time that
    traffic adds to a response relative to low-traffic days. `delay_low_s` and `delay_high_s` bound
    its 95% confidence interval, which widens for small samples and is null if there are no residual
    degrees of freedom. `thin_evidence` flags boroughs with fewer than `MIN_RELIABLE_COMPARISONS`
    counter-days beyond each counter's first.
    """
    panel = _demean_by_counter(
        _aggregate_daily_traffic(traffic),
        _compute_excess_response(incidents, firehouses),
    )
    borough_stats = panel.groupBy("borough").agg(
        count("*").alias("counter_days"),
        expr("count(*) - count(DISTINCT segment_id) AS comparisons"),
        count_distinct("day").alias("days"),
        expr("bigint(round(sum(weight))) AS incidents"),
        expr(
            f"avg(traffic) - percentile_approx(traffic, {LOW_TRAFFIC_QUANTILE}) AS above_quiet"
        ),
    )
    stats_by_borough = {row.borough: row for row in borough_stats.collect()}
    slopes = _fit_traffic_slopes(panel, stats_by_borough)
    report_rows = []
    for borough in BOROUGHS:
        stats = stats_by_borough.get(borough)
        counts = (stats.days, stats.incidents) if stats else (0, 0)
        estimates = (
            _compute_delay_estimates(stats, *slopes[borough])
            if borough in slopes
            else [None] * 5
        )
        is_small_sample = not stats or stats.comparisons < MIN_RELIABLE_COMPARISONS
        report_rows.append((borough, *counts, *estimates, is_small_sample))
    return create_literal_df(
        incidents.sparkSession,
        report_rows,
        "borough string, day_count bigint, incident_count bigint, seconds_per_doubling double,"
        " standard_error_s double, delay_s double, delay_low_s double, delay_high_s double,"
        " thin_evidence boolean",
    )


class _SlopeEstimate(NamedTuple):
    """Slope in seconds per unit of log traffic, with its standard error and degrees of freedom."""

    seconds: float
    error: float | None
    freedom: int


def _fit_traffic_slopes(
    panel: DataFrame, stats_by_borough: dict[str, Row]
) -> dict[str, _SlopeEstimate]:
    """Fit a joint weighted least squares model and return the identifiable borough slopes."""
    terms = [
        *(f"IF(borough = '{borough}', traffic, 0)" for borough in BOROUGHS),
        *CALENDAR_TERMS,
    ]
    fit = solve_identifiable(
        panel.agg(build_normal_equations(terms, "excess_s", "weight")).first()[0]
    )
    slope_indices = {
        borough: index
        for index, borough in enumerate(BOROUGHS)
        if fit.identified[index]
    }
    residual_dof = (
        sum(stats.comparisons for stats in stats_by_borough.values()) - fit.rank
    )
    if residual_dof <= 0 or not slope_indices:
        return {
            borough: _SlopeEstimate(fit.coefficients[index], None, 0)
            for borough, index in slope_indices.items()
        }

    residual = col("excess_s") - linear_combination(terms, fit.coefficients)
    influence_aggs = (
        F.sum(
            col("weight") * residual * linear_combination(terms, fit.inverse[index])
        ).alias(borough)
        for borough, index in slope_indices.items()
    )
    daily_sums = panel.groupBy("day").agg(
        F.sum(col("weight") * residual * residual).alias("missed"), *influence_aggs
    )
    weighted_rss, *clustered_variances = daily_sums.agg(
        F.sum("missed"), *(F.sum(F.pow(borough, 2)) for borough in slope_indices)
    ).first()
    observation_count = sum(stats.counter_days for stats in stats_by_borough.values())
    slopes = {}
    for (borough, index), variance in zip(slope_indices.items(), clustered_variances):
        # The clustered standard error is biased low with few days, so floor it at the classical one.
        std_error = sqrt(
            max(variance * observation_count, weighted_rss * fit.inverse[index, index])
            / residual_dof
        )
        borough_dof = max(
            1, min(residual_dof, stats_by_borough[borough].comparisons - 1)
        )
        slopes[borough] = _SlopeEstimate(
            fit.coefficients[index], std_error, borough_dof
        )
    return slopes


def _compute_delay_estimates(
    stats: Row, slope: float, std_error: float | None, dof: int
) -> list[float | None]:
    # Rescale because demeaning over a counter's few days understates the variation in traffic.
    traffic_above_baseline = max(stats.above_quiet, 0) * sqrt(
        stats.counter_days / stats.comparisons
    )
    if std_error is None:
        return [slope * log(2), None, slope * traffic_above_baseline, None, None]
    margin_of_error = t_critical_95(dof) * std_error
    delays = (
        (slope + offset) * traffic_above_baseline
        for offset in (0, -margin_of_error, margin_of_error)
    )
    return [slope * log(2), std_error * log(2), *delays]


def _day_and_hour(time_column: str) -> list[Column]:
    """Return `day` (epoch day) and `hour_type` (0-23 on weekdays, 24-47 on weekends) columns."""
    is_weekend = (clock.weekday_of(time_column) > 5).cast("int")
    return [
        unix_date(clock.date_of(time_column)).alias("day"),
        (clock.hour_of(time_column) + is_weekend * 24).alias("hour_type"),
    ]


def _compute_excess_response(incidents: DataFrame, firehouses: DataFrame) -> DataFrame:
    """Compute the mean response time residual per borough and day, relative to similar incidents."""
    enriched_incidents = lookup_join(
        filter_eligible_incidents(incidents).filter("response_s > 0"),
        count_stations(firehouses, "zipcode"),
        ["zipcode"],
    )
    model_columns = [
        "borough",
        "station_count",
        "zipcode",
        "incident_type",
        "response_s",
    ]
    with cached(
        enriched_incidents.select(*model_columns, *_day_and_hour("alarm_at"))
    ) as model_input:
        trimmed_incidents = trim_outliers(
            model_input, "response_s", EXTREME_IQR_MULTIPLIER
        )
        model = fit_effects(trimmed_incidents, "response_s", CALL_HIERARCHIES)
        daily_residuals = model.mean_residual(
            trimmed_incidents, ["borough", "day"], "response_s"
        )
        return materialize(
            daily_residuals.withColumnsRenamed(
                {"rows": "incidents", "residual": "excess_s"}
            )
        )


def _aggregate_daily_traffic(traffic: DataFrame) -> DataFrame:
    """Compute mean log volume per segment and day, relative to the baseline for the hours covered.

    Zero readings are excluded because faulty counters report long runs of them.
    """
    segment_readings = filter_not_null(
        filter_allowed_values(traffic, "borough", BOROUGHS), ["segment_id"]
    )
    hourly_totals = materialize(
        filter_valid_readings(segment_readings.filter("volume > 0"))
        .groupBy("borough", "segment_id", *_day_and_hour("reading_at"))
        .agg(count("*").alias("readings"), F.sum(F.log("volume")).alias("levels"))
    )
    hourly_baseline = hourly_totals.groupBy("hour_type").agg(
        expr("sum(levels) / sum(readings) AS usual")
    )
    return materialize(
        hourly_totals.join(
            broadcast(hourly_baseline), "hour_type"
        )  # Broadcasts at most 48 rows
        .groupBy("borough", "segment_id", "day")
        .agg(expr("sum(levels - readings * usual) / sum(readings) AS traffic"))
    )


def _demean_by_counter(
    daily_traffic: DataFrame, excess_response: DataFrame
) -> DataFrame:
    """Build a counter-day panel with the outcome and regressors demeaned within each counter.

    This removes the fixed effect of each counter's location. `weight` splits a borough's daily
    incident count evenly among the counters active that day.
    """
    day_keys = ["borough", "day"]
    counter_keys = ["borough", "segment_id"]
    borough_days = excess_response.join(
        daily_traffic.groupBy(*day_keys).count(), day_keys
    )
    panel = lookup_join(daily_traffic, borough_days, day_keys, "inner").selectExpr(
        "*",
        "incidents / count AS weight",
        *(f"{sql} AS {name}" for name, sql in CALENDAR_TERMS.items()),
    )
    value_columns = ["excess_s", "traffic", *CALENDAR_TERMS]
    counter_means = panel.groupBy(*counter_keys).agg(
        *(
            expr(f"sum(weight * {name}) / sum(weight) AS mean_{name}")
            for name in value_columns
        )
    )
    demean_exprs = (
        f"round({name} - mean_{name}, 10) AS {name}" for name in value_columns
    )
    demeaned_panel = lookup_join(panel, counter_means, counter_keys).selectExpr(
        *counter_keys, "day", "weight", *demean_exprs
    )
    return materialize(demeaned_panel)


@job
def traffic_causal_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the seconds that traffic adds to response time in each borough, all else being equal."""
    return estimate_causal_delay(
        read_borough_incidents(spark, data_dir),
        read_table(spark, data_dir, TRAFFIC_COUNTS),
        read_table(spark, data_dir, NYC_FIREHOUSES),
    )
