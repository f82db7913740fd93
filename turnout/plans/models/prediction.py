"""Models trained on incidents before a cutoff year and used to score later incidents."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, when

from turnout.catalog import job
from turnout.functions import clock
from turnout.functions.geo import POINT_COLUMNS, has_valid_coordinates
from turnout.functions.labels import is_critical, is_valid_zip
from turnout.functions.moments import WEIGHT_COLUMN
from turnout.operators.cleaning import filter_not_null
from turnout.operators.distribution import Distribution
from turnout.operators.effects import Hierarchy, fit_effects, logit
from turnout.operators.joins import lookup_join
from turnout.operators.summaries import reaggregate_counts, tally
from turnout.operators.times import (
    split_at_year,
    with_alarm,
    with_response,
    with_timestamps,
)
from turnout.plans.inputs import read_city_incidents
from turnout.sources.layouts import NYC, SF
from turnout.workspace import materialize

FIRST_SCORED_YEAR = 2022

RESPONSE_HIERARCHIES = (
    Hierarchy(("borough_label", "zipcode", "fire_box"), prior_rows=15),
    Hierarchy(("incident_type",), prior_rows=15),
    Hierarchy(("hour", "weekend"), prior_rows=100),
)

CRITICAL_HIERARCHIES = (
    Hierarchy(("incident_type", "property_use"), prior_rows=15),
    Hierarchy(("hour",), prior_rows=300),
    Hierarchy(("zipcode",), prior_rows=5000),
)

# Fraction of training response times clipped at each tail, so that mistyped timestamps cannot skew
# the means.
CLIP_FRACTION = Fraction(1, 50)

# Points are snapped to fine cells of about 3 m, which bounds the work by the area they cover.
FINE_CELLS_PER_DEGREE = 2**15

# Cell sizes of the ZIP voting grids, as log2 of the side length in fine cells: from one cell for the
# whole globe down to single buildings. Each grid has four times the weight of the previous one.
VOTING_GRIDS = (25, 13, 9, 7, 5, 3, 1)


def predict_response(
    incidents: DataFrame,
    first_scored_year: int = FIRST_SCORED_YEAR,
    clip_fraction: Fraction = CLIP_FRACTION,
) -> DataFrame:
    """Predict the typical response time from location, incident type, hour and a yearly trend.

    Effects are multiplicative, so they are fitted on the log scale, where the mean is close to the
    median. Training values are clipped to the `clip_fraction` and 1 - `clip_fraction` quantiles.
    """
    train_df, test_df = split_at_year(
        _with_calendar_features(incidents.filter("response_s > 0")), first_scored_year
    )
    distribution = Distribution.of(train_df, "response_s")
    lower, upper = (
        distribution.quantile(p) if distribution.count else 1
        for p in (clip_fraction, 1 - clip_fraction)
    )
    model = fit_effects(
        train_df,
        f"ln(least(greatest(response_s, {lower}), {upper}))",
        RESPONSE_HIERARCHIES,
        trend=f"year - {first_scored_year}",
    )
    return with_timestamps(model.score(test_df), "alarm").selectExpr(
        "incident_id",
        "zipcode",
        "alarm_ts",
        "response_s",
        "exp(score) AS predicted_response_s",
    )


def predict_critical(
    incidents: DataFrame, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Predict the probability of a critical alarm from incident type, property use, hour and ZIP."""
    features = _with_calendar_features(
        filter_not_null(incidents, ["alarm_at", "alarm_level"])
    )
    labelled = features.withColumn("is_critical", is_critical("alarm_level"))
    train_df, test_df = split_at_year(labelled, first_scored_year)
    model = fit_effects(train_df, "is_critical", CRITICAL_HIERARCHIES, logit)
    return with_timestamps(model.score(test_df), "alarm").selectExpr(
        "incident_id",
        "alarm_ts",
        "is_critical",
        "1 / (1 + exp(-score)) AS critical_probability",
    )


def _with_calendar_features(incidents: DataFrame) -> DataFrame:
    return incidents.withColumns(
        {"hour": clock.hour_of("alarm_at"), "weekend": clock.weekday_of("alarm_at") > 5}
    )


def predict_zip(
    incidents: DataFrame, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Train on pre-cutoff incidents with a valid ZIP, and predict the others' ZIPs from coordinates.

    Each grid cell containing a point votes for its most frequent ZIP, weighted by that ZIP's share
    of the cell. This approximates a nearest-neighbour vote using only equi-joins on distinct points.
    """
    fine_cell_columns = {
        "spot_x": floor((col("longitude") + 180) * FINE_CELLS_PER_DEGREE),
        "spot_y": floor((col("latitude") + 90) * FINE_CELLS_PER_DEGREE),
    }
    geocoded = incidents.filter(has_valid_coordinates()).withColumns(fine_cell_columns)
    is_training = is_valid_zip("zipcode") & expr(
        f"coalesce(year < {first_scored_year}, false)"
    )
    cell_keys = ["grid", "shift", "x", "y"]
    counts = materialize(
        tally(
            geocoded,
            *fine_cell_columns,
            when(is_training, col("zipcode")).alias("zipcode"),
        )
    )
    train_cells = _explode_voting_cells(counts.filter("zipcode IS NOT NULL"))
    query_cells = _explode_voting_cells(
        counts.filter("zipcode IS NULL").select(*fine_cell_columns)
    )
    votes = (
        reaggregate_counts(train_cells, *cell_keys, "zipcode")
        .groupBy(*cell_keys)
        .agg(
            expr(f"min(struct(-{WEIGHT_COLUMN}, zipcode)).zipcode AS candidate"),
            # Integer votes keep the sum deterministic regardless of aggregation order.
            expr(
                f"bigint(1e6 * pow(4, grid) * max({WEIGHT_COLUMN}) / (sum({WEIGHT_COLUMN}) + 1)) AS vote"
            ),
        )
    )
    predictions = (
        lookup_join(query_cells, votes, cell_keys, "inner")
        .groupBy(*fine_cell_columns, "candidate")
        .agg(F.sum("vote").alias("votes"))
        .groupBy(*fine_cell_columns)
        .agg(expr("min(struct(-votes, candidate)).candidate AS predicted_zipcode"))
    )
    return lookup_join(
        geocoded.filter(~is_training), predictions, list(fine_cell_columns)
    ).selectExpr(
        "incident_id",
        *POINT_COLUMNS,
        "zipcode AS recorded_zipcode",
        "predicted_zipcode",
    )


def _explode_voting_cells(fine_cells: DataFrame) -> DataFrame:
    """Explode each row into two cells per grid, offset by half a cell to reduce boundary effects."""
    cell_exprs = [
        f"{grid}, {shift}, (spot_x + {shift}) >> {bits}, (spot_y + {shift}) >> {bits}"
        for grid, bits in enumerate(VOTING_GRIDS)
        for shift in (0, 2 ** (bits - 1))
    ]
    return fine_cells.selectExpr(
        "*", f"stack({len(cell_exprs)}, {', '.join(cell_exprs)}) AS (grid, shift, x, y)"
    )


@job
def response_time_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual response times for New York incidents from 2022 on."""
    return predict_response(read_city_incidents(spark, data_dir, NYC, with_response))


@job
def critical_alarm_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a critical alarm for New York incidents from 2022 on."""
    return predict_critical(read_city_incidents(spark, data_dir, NYC, with_alarm))


@job
def sf_zip_from_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer San Francisco ZIPs from coordinates, to impute missing ones and validate recorded ones."""
    return predict_zip(read_city_incidents(spark, data_dir, SF, with_alarm))
