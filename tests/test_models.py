"""Test fitted models against dense linear algebra, holdout data and simulated effects."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from math import log

import numpy as np
import pandas as pd
import pytest

from tests.samples import NOON, nyc, reading, sf
from tests.support import to_pandas, collect_sorted_rows, query_source_rows
from turnout.plans.models.demand import monthly_incident_forecast, zip_demand_clusters
from turnout.plans.models.prediction import (
    critical_alarm_prediction,
    response_time_prediction,
    sf_zip_from_point,
)
from turnout.plans.models.regression import (
    response_driver_regression,
    zip_adjusted_response,
)
from turnout.plans.traffic.delay import traffic_causal_delay

LATER = datetime(2022, 5, 1)


@pytest.mark.parametrize("folder", ["awkward_dir", "delivered_dir"])
def test_regression_matches_row_level_least_squares(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = query_source_rows(
        """SELECT response_s, 1 AS intercept,
            (SELECT count(*) FROM nyc_firehouses WHERE postcode = zipcode) AS stations,
            (SELECT avg(vol) FROM traffic_counts WHERE boro = borough AND yr = year AND vol >= 0)
                AS traffic,
            year - 2013 AS year, severity = 'Initial Alarm' AS initial,
            severity = 'Critical Alarm' AS critical
        FROM kept WHERE zipcode IS NOT NULL""",
        data_dir,
    ).dropna()
    response = rows.pop("response_s").to_numpy(float)
    design = rows.to_numpy(float)
    scale = np.linalg.norm(design, axis=0)
    inverse = np.linalg.pinv(design / scale) / scale[:, None]
    coefficients = inverse @ response
    variance = ((response - design @ coefficients) ** 2).sum() / (len(rows) - 6)

    fitted = to_pandas(response_driver_regression(spark, data_dir))
    fitted = fitted.set_index("term").loc[rows.columns]
    np.testing.assert_allclose(fitted.coefficient, coefficients, rtol=1e-8)
    np.testing.assert_allclose(
        fitted.standard_error**2, variance * (inverse**2).sum(1), rtol=1e-8
    )
    assert set(fitted.incident_count) == {len(rows)}


def test_collinear_terms_return_null_estimates(spark, tables):
    # With only two years, traffic is a linear function of the year.
    alarm_times = (NOON, NOON.replace(year=2015))
    incidents = [
        nyc(300 + n, alarm=alarm, alarm_level=level, zipcode=zipcode)
        for alarm in alarm_times
        for n, level in enumerate(("0 - Initial alarm", "7 - Signal 7-5", "other"))
        for zipcode in ("1", "2")
    ]
    traffic = [
        *(reading(alarm_times[0], volume) for volume in (10, 11, 13)),
        reading(alarm_times[1], 7),
    ]
    firehouses = [{"zipcode": "1"}]
    data_dir = tables(
        nyc_incidents=incidents, traffic_counts=traffic, nyc_firehouses=firehouses
    )
    result_df = response_driver_regression(spark, data_dir).drop("term")
    assert collect_sorted_rows(result_df) == [(None, None, 12)] * 6


@pytest.mark.parametrize("folder", ["awkward_dir", "delivered_dir"])
def test_adjusted_response_matches_dense_ridge_regression(spark, request, folder):
    check_adjusted_response(spark, request.getfixturevalue(folder))


def test_adjusted_response_with_thousands_of_effects(spark, tables, monkeypatch):
    draws = np.random.default_rng(3).integers(
        [200, 0, 0, 2013], [400, 2200, 40, 2024], (7000, 4)
    )
    data_dir = tables(
        nyc_incidents=[
            nyc(
                response,
                alarm=NOON.replace(year=year),
                zipcode=str(zipcode),
                incident_type=str(type_id),
            )
            for response, zipcode, type_id, year in draws.tolist()
        ]
    )
    check_adjusted_response(spark, data_dir)
    monkeypatch.setattr("turnout.operators.ridge.MAX_STEPS", 2)
    with pytest.raises(ArithmeticError, match="did not converge"):
        zip_adjusted_response(spark, data_dir)


def check_adjusted_response(spark, data_dir: str) -> None:
    rows = query_source_rows("FROM kept WHERE zipcode IS NOT NULL", data_dir)
    factor_columns = ("zipcode", "incident_type", "year")
    factors = [pd.get_dummies(rows[column], dtype=float) for column in factor_columns]
    design = np.hstack(factors)
    mean = rows.response_s.mean()
    penalty = 10 * np.eye(design.shape[1])
    effects = np.linalg.solve(
        design.T @ design + penalty, design.T @ (rows.response_s - mean)
    )
    responses_by_zip = rows.groupby("zipcode").response_s
    effects = effects[: len(responses_by_zip)]

    actual = to_pandas(zip_adjusted_response(spark, data_dir)).sort_values("zipcode")
    assert list(actual.zipcode) == list(factors[0].columns)
    assert list(actual.incident_count) == list(responses_by_zip.size())
    np.testing.assert_allclose(
        actual.mean_response_s, responses_by_zip.mean(), rtol=1e-12
    )
    expected = mean + effects - np.average(effects, weights=responses_by_zip.size())
    np.testing.assert_allclose(actual.adjusted_response_s, expected, rtol=1e-9)


def test_single_incident_is_not_adjusted(spark, tables):
    adjusted_df = zip_adjusted_response(spark, tables(nyc_incidents=[nyc()]))
    assert collect_sorted_rows(adjusted_df) == [("01234", 1, 300, 300)]


def test_response_prediction_beats_median_baseline_on_holdout(spark, delivered_dir):
    rows = query_source_rows("FROM nyc WHERE response_s > 0", delivered_dir)
    scored = to_pandas(response_time_prediction(spark, delivered_dir))
    assert sorted(scored.response_s) == sorted(rows.response_s[rows.year >= 2022])
    baseline_mae = (
        (scored.response_s - rows.response_s[rows.year < 2022].median()).abs().mean()
    )
    assert (
        scored.response_s - scored.predicted_response_s
    ).abs().mean() <= 0.95 * baseline_mae


def test_critical_probabilities_meet_auc_and_calibration_thresholds(
    spark, delivered_dir
):
    scored = to_pandas(critical_alarm_prediction(spark, delivered_dir))
    holdout = query_source_rows(
        "FROM nyc WHERE year >= 2022 AND alarm_level IS NOT NULL", delivered_dir
    )
    assert len(scored) == len(holdout)
    critical_count = scored.is_critical.sum()
    assert critical_count == (holdout.severity == "Critical Alarm").sum()
    mean_rank = scored.critical_probability.rank()[scored.is_critical].mean()
    assert (mean_rank - (critical_count + 1) / 2) / (
        len(scored) - critical_count
    ) >= 0.8
    assert 1 / 1.5 <= scored.critical_probability.sum() / critical_count <= 1.5


@pytest.mark.parametrize(
    "predict", [response_time_prediction, critical_alarm_prediction]
)
def test_predictions_avoid_target_leakage_and_handle_unseen_values(
    spark, tables, predict
):
    training_rows = [
        nyc(100 + 40 * n, alarm=NOON.replace(year=2013 + n), zipcode=f"{n % 2}")
        for n in range(8)
    ]
    unseen = {
        "zipcode": "new",
        "fire_box": None,
        "incident_type": None,
        "borough_label": None,
    }

    def get_predictions(training_rows: list[dict], **outcome) -> list[float]:
        holdout = [
            nyc(alarm=LATER, incident_id=1, **outcome),
            nyc(alarm=LATER, incident_id=2, units=9),
            nyc(alarm=datetime(9999, 1, 1), incident_id=3, **unseen),
        ]
        return [
            row[-1]
            for row in collect_sorted_rows(
                predict(spark, tables(nyc_incidents=training_rows + holdout))
            )
        ]

    predictions = get_predictions(training_rows)
    assert predictions[0] == predictions[1]
    relabelled_predictions = get_predictions(
        training_rows, response=9000, alarm_level="7 - Signal 7-5"
    )
    assert relabelled_predictions == pytest.approx(predictions)
    assert all(0 < value < 10_000 for value in predictions + get_predictions([]))


def test_predicts_zip_from_coordinates(spark, delivered_dir):
    scored = to_pandas(sf_zip_from_point(spark, delivered_dir))
    valid_rows = scored[
        scored.recorded_zipcode.str.fullmatch("(?!99999)[0-9]{5}", na=False)
    ]
    assert scored.predicted_zipcode.notna().all()
    assert (
        scored.groupby(["longitude", "latitude"]).predicted_zipcode.nunique().max() == 1
    )
    assert (valid_rows.predicted_zipcode == valid_rows.recorded_zipcode).mean() >= 0.95


def test_zip_model_trains_only_on_valid_zips_before_cutoff(spark, tables):
    excluded_rows = [
        sf(incident_id=1, zipcode="99999"),
        sf(incident_id=2, zipcode="94001", alarm=LATER, longitude=100.0, latitude=-0.0),
        sf(incident_id=3, zipcode="94001", alarm_text="n/a"),
        sf(incident_id=4, zipcode=None, longitude=None),
    ]
    for training_rows, zipcode in (([sf()], "94000"), ([], None)):
        scored_df = sf_zip_from_point(
            spark, tables(sf_incidents=training_rows + excluded_rows)
        )
        expected = [(incident_id, zipcode) for incident_id in (1, 2, 3)]
        assert (
            collect_sorted_rows(scored_df, "incident_id", "predicted_zipcode")
            == expected
        )


def test_forecast_beats_seasonal_naive_baseline(spark, delivered_dir):
    counts = query_source_rows(
        "SELECT borough, year, month(alarm_ts) AS month FROM nyc WHERE year IN (2022, 2023)",
        delivered_dir,
    ).value_counts()
    baseline, actual = counts.unstack("year").sort_index()[[2022, 2023]].to_numpy().T
    forecast = to_pandas(monthly_incident_forecast(spark, delivered_dir))
    forecast = forecast.sort_values(["borough", "month_start"])
    assert list(forecast.incident_count) == list(actual)
    assert (
        np.abs(forecast.forecast_count - actual).sum() < np.abs(baseline - actual).sum()
    )


def test_forecast_beats_monthly_mean_baseline_on_large_dataset(spark, delivered_dir):
    data_dir = delivered_dir.replace("sf0.01", "sf0.1")
    history = query_source_rows(
        "SELECT borough FROM nyc WHERE year BETWEEN 2013 AND 2022", data_dir
    ).borough
    forecast = to_pandas(monthly_incident_forecast(spark, data_dir))
    actual = forecast.incident_count
    baseline = forecast.borough.map(history.value_counts() / 120)
    assert history.count() >= 100_000
    assert (
        np.abs(forecast.forecast_count - actual).sum()
        <= 0.8 * np.abs(baseline - actual).sum()
    )


def test_response_prediction_fits_long_response_times(spark, tables):
    incidents = [
        nyc(response, alarm=alarm, zipcode=zipcode)
        for zipcode, response in (("00001", 2000), ("00002", 6000))
        for alarm in [NOON] * 500 + [LATER]
    ]
    scored_df = response_time_prediction(spark, tables(nyc_incidents=incidents))
    expected = [(pytest.approx(response, rel=0.05),) for response in (2000, 6000)]
    assert collect_sorted_rows(scored_df, "predicted_response_s") == expected


def test_forecast_extrapolates_trend_and_seasonality_from_history_only(spark, tables):
    history = [
        nyc(alarm=datetime(2013 + n, 3, 1)) for n in range(10) for _ in range(n + 1)
    ]
    data_dir = tables(nyc_incidents=[*history, nyc(alarm=datetime(2023, 7, 1))])
    forecast_df = monthly_incident_forecast(spark, data_dir)
    nonzero_df = forecast_df.where("incident_count > 0 OR forecast_count > 0")
    assert collect_sorted_rows(nonzero_df) == [
        ("Bronx", date(2023, 3, 1), 0, pytest.approx(11)),
        ("Bronx", date(2023, 7, 1), 1, 0),
    ]


def check_clusters(spark, data_dir: str, num_clusters: int) -> None:
    rows = query_source_rows(
        "SELECT city, zipcode, hour(alarm_ts) AS hour FROM incidents WHERE zipcode != '99999'",
        data_dir,
    )
    counts = rows.value_counts().unstack(fill_value=0).sort_index()
    counts = counts[counts.sum(axis=1) >= 30]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    actual = to_pandas(zip_demand_clusters(spark, data_dir))
    actual = actual.set_index(["city", "zipcode"]).sort_index()
    assert actual.incident_count.to_dict() == counts.sum(axis=1).to_dict()
    assert list(actual.cluster_no.unique()) == list(range(1, num_clusters + 1))
    centroids = profiles.groupby(actual.cluster_no).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids[None], axis=2)
    assigned_distances = distances[np.arange(len(actual)), actual.cluster_no - 1]
    np.testing.assert_allclose(actual.distance, assigned_distances, atol=1e-12)
    np.testing.assert_allclose(assigned_distances, distances.min(axis=1), atol=1e-9)


def test_clustering_converges(spark, delivered_dir):
    check_clusters(spark, delivered_dir, 4)


def test_equal_profiles_share_a_cluster(spark, tables):
    start_hour_by_zip = {"a": 3, "b": 15, "c": 3, "d": 3, "e": 15, "99999": 8}
    rows = [
        nyc(alarm=NOON.replace(hour=hour + n % 3), zipcode=zipcode)
        for zipcode, hour in start_hour_by_zip.items()
        for n in range(30)
    ]
    check_clusters(spark, tables(nyc_incidents=rows, sf_incidents=[sf()] * 29), 2)


def test_causal_delay_recovers_simulated_effect_despite_confounders(spark, tables):
    """Simulate a delay of 30 s per doubling of traffic in the Bronx and no effect in Queens.

    Both boroughs have confounders: responses are slower in the afternoon, in winter, for an incident
    type that is more common on congested days, and in weeks when the counter is on a busier road.
    """
    rng = np.random.default_rng(5)
    incidents, traffic = [], []
    for label, effect in (("2 - Bronx", 30), ("5 - Queens", 0)):
        road_effects = rng.normal(0, 0.5, 40)
        for day_index in range(400):
            day = datetime(2015, 1, 1) + timedelta(days=2 * day_index)
            seasonality = np.cos(2 * np.pi * 2 * day_index / 365.25)
            road_effect = road_effects[day_index // 10]
            congestion = rng.normal(0, 0.3)
            for hour, is_peak in ((3, 0), (16, 1)):
                volume = round(
                    200 * np.exp(congestion + road_effect + is_peak + 0.3 * seasonality)
                )
                location = {"borough": label[4:], "segment_id": day_index // 10}
                traffic.append(reading(day.replace(hour=hour), volume, **location))
                for _ in range(3):
                    is_slow = rng.random() < 0.5 + congestion / 2
                    baseline = (
                        300
                        + 50 * is_peak
                        + 25 * seasonality
                        + 30 * road_effect
                        + 60 * is_slow
                    )
                    response = round(
                        baseline + effect * congestion / log(2) + rng.normal(0, 15)
                    )
                    fields = {
                        "borough_label": label,
                        "incident_type": f"slow: {is_slow}",
                    }
                    incidents.append(
                        nyc(response, alarm=day.replace(hour=hour), **fields)
                    )

    data_dir = tables(nyc_incidents=incidents, traffic_counts=traffic)
    actual = {
        row.borough: row for row in traffic_causal_delay(spark, data_dir).collect()
    }
    assert actual["Bronx"].seconds_per_doubling == pytest.approx(30, abs=3)
    assert actual["Queens"].seconds_per_doubling == pytest.approx(0, abs=3)
    assert actual["Bronx"].standard_error_s == pytest.approx(
        15 / 2160**0.5 / 0.3 * log(2), rel=0.3
    )
    assert actual["Bronx"].delay_s == pytest.approx(30 / log(2) * 1.28 * 0.3, rel=0.2)
    assert actual["Manhattan"].day_count == 0 and actual["Manhattan"].delay_s is None


def test_causal_delay_handles_edge_case_rows(spark, awkward_dir):
    estimates = to_pandas(traffic_causal_delay(spark, awkward_dir)).set_index("borough")
    assert len(estimates) == 5 and not np.isinf(estimates.to_numpy(float)).any()


def test_causal_delay_returns_and_flags_estimates_from_sparse_data(
    spark, delivered_dir
):
    estimates = to_pandas(traffic_causal_delay(spark, delivered_dir)).set_index(
        "borough"
    )
    assert estimates.notna().all(axis=None)
    assert list(estimates.index[estimates.thin_evidence]) == ["Staten Island"]
