"""Compare ZIPs across cities using the same cleaning rules and per-city outlier bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, floor, sqrt, try_divide

from turnout.catalog import job
from turnout.functions.labels import PLACEHOLDER_ZIP
from turnout.functions.moments import Moments
from turnout.functions.significance import f_test_p_value
from turnout.operators.cleaning import MIN_INCIDENTS, filter_not_null
from turnout.operators.ordering import BlockedWindow
from turnout.operators.outliers import twice_trimmed
from turnout.operators.summaries import duration_aggs, tally
from turnout.operators.times import with_durations
from turnout.plans.inputs import read_all_incidents, read_all_stations
from turnout.sources.layouts import CITY_NAMES
from turnout.sources.tables import create_literal_df
from turnout.workspace import materialize

SIGNIFICANCE_LEVEL = 0.05

_ZIP_MOMENTS = Moments("n", "total", "squares")
_POOLED_MOMENTS = Moments("sum(n)", "sum(total)", "sum(squares)")


def rank_comparable_zips(
    incidents: DataFrame,
    cities: Sequence[str] = CITY_NAMES,
    min_incidents: int = MIN_INCIDENTS,
) -> DataFrame:
    """Compute twice-trimmed ZIP statistics and rank ZIPs with over `min_incidents` incidents."""
    with twice_trimmed(incidents, "city", "zipcode", cities=cities) as trimmed:
        per_zip = filter_not_null(trimmed, ["zipcode"]).groupBy("city", "zipcode")
        statistics = materialize(per_zip.agg(*duration_aggs()))
    rank_window = BlockedWindow(
        ["large"], "mean_response_s", block=floor(col("mean_response_s") / 10)
    )
    flagged = statistics.withColumn("large", col("incident_count") > min_incidents)
    ranked = rank_window.rank(flagged, "place")
    return ranked.selectExpr(
        *statistics.columns, "IF(large, place, NULL) AS speed_rank"
    )


def summarize_response_by_station_count(
    incidents: DataFrame, stations: DataFrame, cities: Sequence[str] = CITY_NAMES
) -> DataFrame:
    """Aggregate twice-trimmed response times by ZIP station count and correlate them per city."""
    station_counts = stations.groupBy("city", "zipcode").agg(
        count("*").alias("station_count")
    )
    group_stats = (
        _compute_response_sums(incidents, cities)
        .filter(col("zipcode") != PLACEHOLDER_ZIP)
        .join(station_counts, ["city", "zipcode"], "left")
        .fillna({"station_count": 0})
        .groupBy("city", "station_count")
        .agg(
            count("*").alias("zip_count"),
            F.sum("n").alias("incident_count"),
            _POOLED_MOMENTS.mean().alias("mean_response_s"),
            avg(_ZIP_MOMENTS.mean()).alias("mean_of_zip_means_s"),
            _POOLED_MOMENTS.squared_error().alias("spread"),
        )
    )
    city_window = Window.partitionBy("city")
    weight = col("incident_count")
    x, y = (
        col(name)
        - F.sum(weight * col(name)).over(city_window) / F.sum(weight).over(city_window)
        for name in ("station_count", "mean_response_s")
    )
    sum_xy, sum_xx, sum_yy = (
        F.sum(expr(term)).over(city_window)
        for term in (
            "incident_count * x * y",
            "incident_count * x * x",
            "incident_count * y * y + spread",
        )
    )
    return (
        group_stats.withColumns({"x": x, "y": y})
        .withColumn("city_correlation", try_divide(sum_xy, sqrt(sum_xx * sum_yy)))
        .drop("x", "y", "spread")
    )


def run_anova(incidents: DataFrame, cities: Sequence[str] = CITY_NAMES) -> DataFrame:
    """Run a one-way ANOVA of twice-trimmed response times across the ZIPs of each city."""
    anova_results = (
        _compute_response_sums(incidents, cities)
        .groupBy("city")
        .agg(
            F.sum("n").alias("incident_count"),
            count("*").alias("zip_count"),
            F.sum(_ZIP_MOMENTS.squared_error()).alias("inside"),
            _POOLED_MOMENTS.squared_error().alias("in_all"),
        )
        .withColumn("explained", expr("greatest(in_all - inside, 0)"))
        .selectExpr(
            "city",
            "incident_count",
            "zip_count",
            """try_divide(
                try_divide(explained, zip_count - 1), try_divide(inside, incident_count - zip_count)
            ) AS f_statistic""",
            "try_divide(explained, in_all) AS eta_squared",
        )
    )
    # Spark has no F distribution, so test significance on the driver (one row per city).
    rows = [(*row, _is_significant(row)) for row in anova_results.collect()]
    return create_literal_df(
        anova_results.sparkSession,
        rows,
        f"{anova_results.schema.toDDL()}, significant boolean",
    )


def _is_significant(row: Row) -> bool | None:
    if row.f_statistic is None:
        return None
    p_value = f_test_p_value(
        row.f_statistic, row.zip_count - 1, row.incident_count - row.zip_count
    )
    return p_value < SIGNIFICANCE_LEVEL


def _compute_response_sums(incidents: DataFrame, cities: Sequence[str]) -> DataFrame:
    """Compute count, sum and sum of squares of twice-trimmed response times per city and ZIP."""
    moments = Moments.weighted("response_s")
    with twice_trimmed(incidents, "city", "zipcode", cities=cities) as trimmed:
        counts = tally(
            filter_not_null(trimmed, ["zipcode"]), "city", "zipcode", "response_s"
        )
        per_zip = counts.groupBy("city", "zipcode").agg(
            expr(f"{moments.count} AS n"),
            expr(f"{moments.total} AS total"),
            expr(f"{moments.squares} AS squares"),
        )
        return materialize(per_zip)


@job
def cross_city_comparable_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank both cities' ZIPs together by response time, using the same cleaning rules."""
    return rank_comparable_zips(read_all_incidents(spark, data_dir, with_durations))


@job
def response_by_station_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether ZIPs with more stations have faster response times in each city."""
    incidents = read_all_incidents(spark, data_dir, with_durations)
    return summarize_response_by_station_count(
        incidents, read_all_stations(spark, data_dir)
    )


@job
def zip_response_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether response time differs between ZIPs and report the variance explained."""
    return run_anova(read_all_incidents(spark, data_dir, with_durations))
