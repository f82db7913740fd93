"""Linear models of the cleaned response time."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, expr

from turnout.catalog import job
from turnout.functions.labels import BOROUGHS, CRITICAL, INITIAL
from turnout.functions.moments import WEIGHT_COLUMN, Moments
from turnout.operators.cleaning import (
    filter_allowed_values,
    filter_year_range,
    filter_not_null,
)
from turnout.operators.least_squares import (
    linear_combination,
    build_normal_equations,
    solve_full_rank,
)
from turnout.operators.ridge import fit_ridge_effects
from turnout.operators.summaries import count_stations, global_agg_subquery
from turnout.plans.borough.cleaning import read_borough_incidents, count_clean_incidents
from turnout.sources.layouts import NYC_FIREHOUSES, TRAFFIC_COUNTS
from turnout.sources.tables import create_literal_df, read_table
from turnout.workspace import materialize

# SQL expression for each term of the response time regression.
TERMS = {
    "intercept": "1",
    "stations": "coalesce(station_count, 0)",
    "traffic": "mean_volume",
    "year": "year - 2013",
    "initial": f"int(severity = '{INITIAL}')",
    "critical": f"int(severity = '{CRITICAL}')",
}

RIDGE_PENALTY = 10


def fit_response_regression(
    incidents: DataFrame, firehouses: DataFrame, traffic: DataFrame
) -> DataFrame:
    """Regress response time on `TERMS` by ordinary least squares, with classical standard errors.

    Incidents with identical term values are aggregated into one weighted row, which gives the same
    estimates. All estimates are null if the terms are linearly dependent or there are no residual
    degrees of freedom.
    """
    volumes = (
        filter_year_range(
            filter_allowed_values(traffic, "borough", BOROUGHS).filter("volume >= 0")
        )
        .groupBy("borough", "year")
        .agg(avg("volume").alias("mean_volume"))
    )
    counts = count_clean_incidents(incidents, "borough", "year", "severity", "zipcode")
    response_moments = Moments.weighted("response_s")
    terms = list(TERMS)
    group_stats = materialize(
        filter_not_null(counts, ["zipcode"])
        .join(
            broadcast(volumes), ["borough", "year"]
        )  # Small enough to broadcast: 5 boroughs x 11 years
        .join(count_stations(firehouses, "zipcode"), "zipcode", "left")
        .selectExpr(
            "response_s",
            WEIGHT_COLUMN,
            *(f"{sql} AS {name}" for name, sql in TERMS.items()),
        )
        .groupBy(*terms)
        .agg(
            F.sum(WEIGHT_COLUMN).alias("n"),
            response_moments.mean().alias("mean"),
            response_moments.squared_error().alias("spread"),
        )
    )
    count, equations = group_stats.agg(
        F.sum("n"), build_normal_equations(terms, "mean", "n")
    ).first()
    fit = solve_full_rank(equations)
    if fit is None or count <= len(terms):
        estimates = [(None, None)] * len(terms)
    else:
        residual = col("mean") - linear_combination(terms, fit.coefficients)
        residual_sum_squares = group_stats.agg(
            F.sum(residual * residual * col("n") + col("spread"))
        ).first()[0]
        variances = fit.inverse.diagonal() * residual_sum_squares / (count - len(terms))
        estimates = zip(fit.coefficients, map(sqrt, variances))
    return create_literal_df(
        incidents.sparkSession,
        [(term, *estimate, count or 0) for term, estimate in zip(terms, estimates)],
        "term string, coefficient double, standard_error double, incident_count bigint",
    )


def adjust_for_call_mix(
    incidents: DataFrame, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Return each ZIP's mean response time, raw and adjusted to the citywide mix of types and years.

    ZIP, incident type and year effects are fitted jointly by ridge regression.
    """
    factors = ["zipcode", "incident_type", "year"]
    group_stats = materialize(
        filter_not_null(count_clean_incidents(incidents, *factors), ["zipcode"])
        .groupBy(*factors)
        .agg(
            F.sum(WEIGHT_COLUMN).alias("n"),
            expr(f"sum(double({WEIGHT_COLUMN}) * response_s) AS total"),
        )
    )
    global_mean = group_stats.selectExpr("sum(total) / sum(n)").first()[0]
    zip_stats = group_stats.groupBy("zipcode").agg(
        F.sum("n").alias("incident_count"),
        expr("sum(total) / sum(n) AS mean_response_s"),
    )
    if global_mean is None:
        return zip_stats.withColumn("adjusted_response_s", col("mean_response_s"))

    centred = group_stats.withColumn("total", col("total") - col("n") * global_mean)
    effects = fit_ridge_effects(centred, factors, penalty).filter("factor = 'zipcode'")
    effects = zip_stats.join(effects.withColumnRenamed("level", "zipcode"), "zipcode")
    mean_effect = global_agg_subquery(
        effects, expr("sum(incident_count * effect) / sum(incident_count)")
    )
    adjusted = col("effect") - mean_effect + global_mean
    return effects.select(*zip_stats.columns, adjusted.alias("adjusted_response_s"))


@job
def response_driver_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress response time on station count, traffic, year and severity."""
    return fit_response_regression(
        read_borough_incidents(spark, data_dir),
        read_table(spark, data_dir, NYC_FIREHOUSES),
        read_table(spark, data_dir, TRAFFIC_COUNTS),
    )


@job
def zip_adjusted_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare response times across New York ZIPs, controlling for incident type and year."""
    return adjust_for_call_mix(read_borough_incidents(spark, data_dir))
