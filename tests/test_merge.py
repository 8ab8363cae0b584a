"""Compare the set-based merge with a row-by-row reference implementation."""

import pytest

from flapboard.jobs.backlog import merge_staged_departures, validate_staged_departures
from flapboard.sources.schemas import DEPARTURE_KEY, DEPARTURE_RECORDS
from flapboard.sources.warehouse import Warehouse
from tests import rows
from tests.odd_network import generate_edge_case_network


def departure_key(row):
    return tuple(row[column] for column in DEPARTURE_KEY)


def reference_merge(stored, staged):
    """Upsert sightings in run order and return the records by key. New records have no ID."""
    null_record = dict.fromkeys(DEPARTURE_RECORDS.columns)
    records = {departure_key(row): {**null_record, **row} for row in stored}
    rejected_run_ids = {
        row["run_id"] for row in staged if not -3600 <= row["delay_seconds"] <= 172_800
    }
    for row in sorted(staged, key=lambda row: row["run_id"]):
        record = records.get(departure_key(row))
        if row["run_id"] in rejected_run_ids or (
            record and record["last_seen_run_id"] >= row["run_id"]
        ):
            continue
        updates = {
            column: row[column] for column in null_record if row.get(column) is not None
        }
        if record is None:
            record = records[departure_key(row)] = {
                **null_record,
                **updates,
                "observation_count": 0,
            }
            record["first_seen_utc"], record["first_seen_run_id"] = (
                row["seen_utc"],
                row["run_id"],
            )
            record["delay_first_seen_s"] = row["delay_seconds"]
        if updates.get("occupancy") == "unknown":
            del updates["occupancy"]
        updates["has_left"] |= record["has_left"]
        record.update(
            updates, last_seen_utc=row["seen_utc"], last_seen_run_id=row["run_id"]
        )
        record["observation_count"] += 1
    return records


@pytest.mark.parametrize("seed", [2, 3])
def test_merge_matches_row_by_row_reference(spark, tmp_path, seed):
    network = generate_edge_case_network(seed)
    result = merge_staged_departures(
        spark, rows.write_tables(tmp_path, **network)
    ).collect()

    stored_ids = {record["record_id"] for record in network["departure_records"]}
    actual = {departure_key(row): row.asDict() for row in result}
    for record in actual.values():
        if record["record_id"] not in stored_ids:
            record["record_id"] = None
    assert actual == reference_merge(
        network["departure_records"], network["staged_departures"]
    )
    assert len({row.record_id for row in result}) == len(actual) == len(result)


def test_merge_is_idempotent_for_records_and_rejected_sightings(spark, tmp_path):
    staged = [
        rows.sighting(2, delay_seconds=60),
        rows.sighting(3, delay_seconds=120),
        rows.sighting(3, vehicle_id="IC2", delay_seconds=172_801),
    ]
    source = rows.write_tables(tmp_path / "in", staged_departures=staged * 2)
    warehouse = Warehouse(spark, tmp_path / "out")
    first, second = (
        merge_staged_departures(spark, source, warehouse.folder).collect() for _ in "12"
    )

    assert first == second
    assert [(row.delay_seconds, row.observation_count) for row in first] == [(60, 1)]
    rejected = (
        warehouse.tables()["rejected_sightings"]
        .select("run_id", "vehicle_id")
        .collect()
    )
    assert sorted(rejected) == [(3, "IC1"), (3, "IC2")]


def test_record_ids_stay_unique_across_merges(spark, tmp_path):
    for run_id in (2, 3):
        vehicle_ids = [f"{run_id}-{i}" for i in range(900)]
        source = rows.write_tables(
            tmp_path / f"in{run_id}",
            departure_records=[rows.record(10**12, rows.MONDAY.replace(day=1))],
            staged_departures=[
                rows.sighting(run_id, vehicle_id=vehicle_id)
                for vehicle_id in vehicle_ids
            ],
        )
        merged_df = merge_staged_departures(spark, source, tmp_path / "out")
    assert merged_df.select("record_id").distinct().count() == merged_df.count() == 1801


def test_validation_quarantines_full_row_for_each_failed_rule(spark, tmp_path):
    source = rows.write_tables(
        tmp_path / "in",
        stations=[rows.station()],
        vehicles=[rows.vehicle()],
        staged_departures=[
            rows.sighting(1),
            rows.sighting(2, platform_code="9", delay_seconds=-3601, occupancy="low"),
        ],
    )
    validate_staged_departures(spark, source, tmp_path / "out")
    quarantine_df = Warehouse(spark, tmp_path / "out").tables()["quarantined_sightings"]
    assert sorted(
        quarantine_df.select("run_id", "rule", "bad_value", "occupancy").collect()
    ) == [
        (2, "delay_range", "-3601", "low"),
        (2, "unknown_platform", "9", "low"),
    ]
