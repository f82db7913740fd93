"""Duration distributions: exact histograms, and quantile sketches that can be stored and merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    kll_merge_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    trunc,
    year,
)

from turnout.catalog import job
from turnout.functions import clock
from turnout.functions.moments import WEIGHT_COLUMN
from turnout.operators.cleaning import filter_not_null
from turnout.operators.quantiles import TAIL_PERCENTILES, with_cumulative_counts
from turnout.operators.summaries import tally
from turnout.operators.times import DURATIONS, MEASURES, with_durations, with_response
from turnout.plans.inputs import read_all_incidents
from turnout.sources.tables import write_table
from turnout.workspace import resolve_output_folder

BIN_SECONDS = 30

# A KLL sketch of this size retains about 6,000 values, with a rank error of at most about 0.15%.
SKETCH_SIZE = 2048


def build_response_histogram(
    incidents: DataFrame, bin_seconds: int = BIN_SECONDS
) -> DataFrame:
    """Count incidents per city, year and response time bin, with each bin's cumulative share."""
    bin_end = expr(f"response_s + pmod(-response_s, {bin_seconds}) AS bin_end_s")
    bins = tally(filter_not_null(incidents, ["response_s"]), "city", "year", bin_end)
    cumulative = with_cumulative_counts(bins, ["city", "year"], "bin_end_s")
    metric_exprs = [
        f"{WEIGHT_COLUMN} AS incident_count",
        "running / total AS share_within",
    ]
    return cumulative.selectExpr("city", "year", "bin_end_s", *metric_exprs)


def build_monthly_sketches(
    incidents: DataFrame, sketch_size: int = SKETCH_SIZE
) -> DataFrame:
    """Build a bounded-size KLL quantile sketch per city, ZIP, month and measure.

    Only includes positive durations from incidents with all three timestamps valid.
    """
    valid_incidents = filter_not_null(incidents, DURATIONS).withColumn(
        "month_start", trunc(clock.date_of("alarm_at"), "month")
    )
    stack_args = ", ".join(
        f"'{measure}', count_if({measure}_s > 0),"
        f" kll_sketch_agg_double(IF({measure}_s > 0, double({measure}_s), NULL), {sketch_size})"
        for measure in MEASURES
    )
    measure_aggs = expr(
        f"stack({len(MEASURES)}, {stack_args}) AS (measure, value_count, sketch)"
    )
    return (
        valid_incidents.groupBy("city", "zipcode", "month_start")
        .agg(measure_aggs)
        .filter("value_count > 0")
    )


def estimate_percentiles_from_sketches(
    sketches: DataFrame, sketch_size: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the output of `build_monthly_sketches` into percentiles per city, measure and year.

    Rows with a null year hold the rollup across all years.
    """
    merge_aggs = [
        F.sum("value_count").alias("value_count"),
        kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
    ]
    yearly = sketches.groupBy("city", "measure", year("month_start").alias("year")).agg(
        *merge_aggs
    )
    return (
        yearly.withColumn("year", expr("explode(array(year, NULL))"))
        .groupBy("city", "measure", "year")
        .agg(*merge_aggs)
        .withColumns(
            {
                name: kll_sketch_get_quantile_double("sketch", lit(float(fraction)))
                for name, fraction in TAIL_PERCENTILES.items()
            }
        )
        .drop("sketch")
    )


@job
def response_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a response time histogram per city and year, in 30-second bins."""
    return build_response_histogram(read_all_incidents(spark, data_dir, with_response))


@job
def approx_percentile_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly duration sketches per ZIP, then estimate percentiles from the stored sketches."""
    sketches = build_monthly_sketches(
        read_all_incidents(spark, data_dir, with_durations)
    )
    stored_sketches = write_table(
        sketches, resolve_output_folder(spark, output_dir), "duration_sketches"
    )
    return estimate_percentiles_from_sketches(stored_sketches)
