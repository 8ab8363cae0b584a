"""Check that the models beat their baselines on held-out departures without target leakage."""

from datetime import datetime, timedelta

import numpy
import pyarrow.parquet as pq
import pytest

from flapboard.models.clusters import cluster_hub_delay_profiles
from flapboard.models.forecast import forecast_final_delay
from flapboard.models.lateness import predict_late_departures
from tests import rows
from tests.comparing import assert_matches_statement


def read_table_rows(source, table_name):
    return pq.read_table(source / f"{table_name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def forecasts(spark, larger_sample):
    return sorted(forecast_final_delay(spark, larger_sample).collect())


@pytest.fixture(scope="module")
def predictions(spark, larger_sample):
    return sorted(predict_late_departures(spark, larger_sample).collect())


def test_forecast_mse_beats_last_known_delay_baseline(forecasts):
    baseline, actual, predicted = numpy.array([row[3:] for row in forecasts]).T
    assert len(actual) >= 1000
    assert numpy.mean((predicted - actual) ** 2) < 0.95 * numpy.mean(
        (baseline - actual) ** 2
    )


def test_forecast_has_no_leakage_from_later_sightings(
    spark, larger_sample, forecasts, tmp_path
):
    staged = read_table_rows(larger_sample, "staged_departures")
    for row in staged:
        scheduled = row["scheduled_departure_utc"]
        is_after_cutoff = scheduled >= datetime(2027, 1, 11) and row[
            "seen_utc"
        ] > scheduled - timedelta(hours=1)
        if is_after_cutoff and -3600 <= row["delay_seconds"] <= 172_800:
            row["delay_seconds"] = 7777
    perturbed_df = forecast_final_delay(
        spark, rows.write_tables(tmp_path, staged_departures=staged)
    )
    assert sorted(perturbed_df.collect()) == [
        (*row[:4], 7777, row[5]) for row in forecasts
    ]


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_forecast_covers_eligible_departures_with_little_training_data(
    spark, request, tables
):
    source = request.getfixturevalue(tables)
    forecast_df = forecast_final_delay(spark, source)
    assert all(numpy.isfinite(row.predicted_delay_s) for row in forecast_df.collect())
    assert_matches_statement(
        forecast_df.drop("predicted_delay_s"), source, "forecast_departures"
    )


def test_lateness_model_beats_base_rate_on_auc_and_brier_score(
    larger_sample, predictions
):
    training_labels = [
        row["delay_seconds"] >= 360
        for row in read_table_rows(larger_sample, "departure_records")
        if not row["is_canceled"]
        and row["scheduled_departure_local"] < datetime(2026, 12, 1)
    ]
    is_late = numpy.array([row.is_late for row in predictions])
    probabilities = numpy.array([row.late_probability for row in predictions])
    auc = (
        numpy.sign(probabilities[is_late][:, None] - probabilities[~is_late]).mean() + 1
    ) / 2
    assert len(is_late) >= 5000
    assert auc >= 0.65
    assert numpy.mean((probabilities - is_late) ** 2) < numpy.mean(
        (numpy.mean(training_labels) - is_late) ** 2
    )


def test_lateness_model_has_no_target_leakage(
    spark, larger_sample, predictions, tmp_path
):
    records = read_table_rows(larger_sample, "departure_records")
    for row in records:
        if row["scheduled_departure_local"] >= datetime(2026, 12, 1):
            row["delay_seconds"] = row["delay_first_seen_s"] = 900
    vehicles = read_table_rows(larger_sample, "vehicles")
    source = rows.write_tables(tmp_path, departure_records=records, vehicles=vehicles)
    perturbed_rows = sorted(predict_late_departures(spark, source).collect())
    assert perturbed_rows == [
        (row.record_id, True, row.late_probability) for row in predictions
    ]


@pytest.mark.parametrize("train_before", [datetime(2026, 12, 1), datetime(2000, 1, 1)])
def test_lateness_model_handles_unknown_vehicles_and_empty_training_set(
    spark, odd, train_before
):
    expected_ids = [
        row["record_id"]
        for row in read_table_rows(odd, "departure_records")
        if not row["is_canceled"] and row["scheduled_departure_local"] >= train_before
    ]
    result = predict_late_departures(spark, odd, train_before=train_before).collect()
    assert sorted(row.record_id for row in result) == sorted(expected_ids)
    assert all(0 <= row.late_probability <= 1 for row in result)


def test_hubs_are_assigned_to_nearest_centroid_in_compact_ordered_clusters(
    spark, larger_sample
):
    hubs = cluster_hub_delay_profiles(spark, larger_sample).collect()
    profiles = numpy.array([row[2:5] for row in hubs])
    labels = numpy.array([row.cluster_id for row in hubs])
    centroids = numpy.array(
        [profiles[labels == label].mean(axis=0) for label in range(3)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).all()
    assert (numpy.diff(centroids.sum(axis=1)) >= 0).all()
    assert (
        distances.min(axis=1).sum()
        <= ((profiles - profiles.mean(axis=0)) ** 2).sum() / 2
    )


def test_delay_profiles_are_shares_of_non_cancelled_departures(spark, odd):
    hubs_df = cluster_hub_delay_profiles(spark, odd)
    assert_matches_statement(hubs_df.drop("cluster_id"), odd, "hub_delay_profiles")
    assert {row.cluster_id for row in hubs_df.collect()} == {0, 1, 2}


def test_identical_profiles_share_a_cluster(spark, empty, tmp_path):
    delay_by_hub = {"A": 0, "B": 0, "C": 900}
    records = [
        rows.record(100 * ord(hub) + i, station_id=hub, delay_seconds=delay)
        for hub, delay in delay_by_hub.items()
        for i in range(30)
    ]
    stations = [rows.station(hub) for hub in delay_by_hub]
    source = rows.write_tables(tmp_path, departure_records=records, stations=stations)
    clusters_df = cluster_hub_delay_profiles(spark, source).select(
        "station_id", "cluster_id"
    )
    assert dict(clusters_df.collect()) == {"A": 0, "B": 0, "C": 1}
    assert cluster_hub_delay_profiles(spark, empty).isEmpty()
