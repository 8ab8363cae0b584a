"""Test commit atomicity, partition-level rewrites and concurrent writes."""

from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from flapboard.concurrency import run_concurrently
from flapboard.sources.changes import Append, Insert, Replace, Upsert
from flapboard.sources.journal import Journal
from flapboard.sources.literals import literal_df
from flapboard.sources.narrowing import filter_by_period
from flapboard.sources.schemas import STATIONS, STORED_TABLES, Table
from flapboard.sources.scratch import create_scratch_folder, get_shared_folder
from flapboard.sources.tables import open_tables
from flapboard.sources.warehouse import CommitConflict, Warehouse, open_warehouse
from tests import rows
from tests.comparing import assert_same_rows

NOTES = Table(
    "notes", "id int, dated date, text string", key=("id",), day_column="dated"
)
TOTALS = Table("totals")


@pytest.fixture
def notes(spark):
    def build_notes_df(*rows):
        dated_rows = [(note_id, f"2027-01-0{day}", text) for note_id, day, text in rows]
        return literal_df(spark, dated_rows, NOTES.schema)

    return build_notes_df


@pytest.fixture
def store(spark, tmp_path, notes):
    warehouse = Warehouse(spark, tmp_path / "a warehouse")
    warehouse.replace(NOTES, notes((1, 1, "one"), (2, 2, "two"), (3, 3, "three")))
    return warehouse


def collect_note_texts(tables):
    return sorted(row.text for row in tables["notes"].collect())


def test_upsert_rewrites_only_affected_partitions(store, notes):
    loads_before = store.tables().layouts["notes"].loads
    snapshot = store.commit(
        lambda _: [Upsert(NOTES, notes((2, 2, "deux"), (4, 2, "four")))]
    )
    loads_after = snapshot.layouts["notes"].loads
    assert collect_note_texts(snapshot) == ["deux", "four", "one", "three"]
    assert [day for day in loads_before if loads_before[day] != loads_after[day]] == [
        "2027-01-02"
    ]


def test_upsert_moves_row_when_partition_value_changes(store, notes):
    snapshot = store.commit(lambda _: [Upsert(NOTES, notes((1, 3, "moved")))])
    assert collect_note_texts(snapshot) == ["moved", "three", "two"]
    assert {row.dated for row in snapshot.read(NOTES, ["2027-01-03"]).collect()} == {
        date(2027, 1, 3)
    }


def test_replace_clears_target_partitions_without_new_rows(store, notes):
    change = Replace(NOTES, notes((9, 1, "nine")), ["2027-01-01", "2027-01-02"])
    assert collect_note_texts(store.commit(lambda _: [change])) == ["nine", "three"]


def test_insert_preserves_existing_rows(store, notes):
    snapshot = store.commit(
        lambda _: [Insert(NOTES, notes((1, 1, "again"), (4, 1, "four")))]
    )
    assert collect_note_texts(snapshot) == ["four", "one", "three", "two"]


def test_failed_write_leaves_all_tables_unchanged(spark, store, notes):
    failing_df = spark.range(1).select(raise_error("lost").cast("int").alias("total"))
    with pytest.raises(PySparkException):
        store.commit(lambda _: [Replace(NOTES, notes()), Replace(TOTALS, failing_df)])
    assert collect_note_texts(store.tables()) == ["one", "three", "two"]
    assert "totals" not in store.tables()


def test_reader_snapshot_is_isolated_from_later_commits(spark, store, notes):
    snapshot = open_tables(spark, store.folder)
    store.replace(NOTES, notes())
    assert collect_note_texts(snapshot) == ["one", "three", "two"]
    assert collect_note_texts(store.tables()) == []


def test_concurrent_commits_are_all_applied(spark, store, notes):
    def upsert_note(note_id):
        store.commit(lambda _: [Upsert(NOTES, notes((note_id, 1, str(note_id))))])

    run_concurrently(spark, [partial(upsert_note, note_id) for note_id in range(4, 8)])
    assert collect_note_texts(store.tables()) == [
        "4",
        "5",
        "6",
        "7",
        "one",
        "three",
        "two",
    ]
    assert store.tables().version == 5


def test_commit_raises_conflict_after_max_attempts(spark, store, monkeypatch):
    monkeypatch.setattr("flapboard.sources.warehouse.COMMIT_ATTEMPTS", 2)

    def plan_with_conflict(_):
        store.replace(TOTALS, spark.range(1))
        return [Replace(TOTALS, spark.range(5))]

    with pytest.raises(CommitConflict):
        store.commit(plan_with_conflict)
    assert store.tables()["totals"].count() == 1


def test_append_keeps_one_partition_per_day(store, notes):
    for note_id in (4, 5):
        snapshot = store.commit(
            lambda _, new_df=notes((note_id, 1, "more")): [Append(NOTES, new_df)]
        )
    assert collect_note_texts(snapshot) == ["more", "more", "one", "three", "two"]
    assert len({Path(path).parent for path in snapshot["notes"].inputFiles()}) == 3


def test_latest_version_is_resolved_after_each_commit(spark, tmp_path):
    store = Warehouse(spark, tmp_path)
    for version in range(10):
        assert store.tables().version == version
        store.replace(TOTALS, spark.range(0, version, numPartitions=1))


def test_journal_keeps_duplicates_and_reads_by_day(store, notes):
    journal = Journal(
        store.tables(), Table("received", NOTES.schema, day_column="dated")
    )
    assert journal.read().isEmpty() and journal.append(notes()) == []
    assert journal.append(notes((1, 1, "one"), (2, 2, "two"))) == [
        "2027-01-01",
        "2027-01-02",
    ]
    journal.append(notes((1, 1, "one")))
    assert [
        row.text for row in journal.read(["2027-01-01", "2027-01-09"]).collect()
    ] == ["one"] * 2
    assert journal.read().count() == 3


@pytest.fixture(scope="module")
def partitioned(spark, odd):
    """Return tables copied from another warehouse, since copying partitions them by day."""
    return open_warehouse(
        spark, open_warehouse(spark, odd, None).tables(), None
    ).tables()


def test_warehouse_can_be_initialized_from_another(spark, odd, partitioned):
    source_tables = open_tables(spark, odd)
    for table in STORED_TABLES:
        assert_same_rows(
            partitioned[table.name].collect(), source_tables[table.name].collect()
        )
    assert partitioned.layouts["departure_records"].base is None


@pytest.mark.parametrize("name", ["departure_records", "scheduled_departures"])
def test_period_filter_uses_local_dates_and_prunes_partitions(partitioned, name):
    new_year = date(2027, 1, 1)
    all_rows = partitioned[name].collect()
    expected = [
        row for row in all_rows if row.scheduled_departure_local.date() == new_year
    ]
    filtered_df = filter_by_period(partitioned, new_year, new_year)[name]
    assert_same_rows(filtered_df.collect(), expected)
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert expected and scan.metrics().apply("numPartitions").value() <= 3


def test_scratch_folder_is_created_in_shared_folder(spark):
    shared_uri = urlparse(get_shared_folder(spark))
    scratch_uri = urlparse(create_scratch_folder(spark, "trial"))
    assert Path(scratch_uri.path).parent == Path(shared_uri.path)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_parquet_source_ignores_files_added_after_opening(spark, tmp_path):
    folder = tmp_path / "stations.parquet"
    rows.write_rows(folder / "first.parquet", STATIONS, [rows.station("A")])
    tables = open_tables(spark, tmp_path)
    assert tables["stations"].count() == 1
    rows.write_rows(folder / "second.parquet", STATIONS, [rows.station("B")])
    assert tables["stations"].count() == 1
    assert open_tables(spark, tmp_path)["stations"].count() == 2
