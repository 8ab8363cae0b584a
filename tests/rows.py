"""Row builders and Parquet writers for small test tables, with overridable defaults."""

import json
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq

from flapboard.sources.schemas import DECLARED_TABLES, Table

MONDAY = datetime(2027, 1, 4, 7)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(9,6)": pa.decimal128(9, 6),
}
_SEEN_DEFAULTS = {"first_seen_utc": MONDAY, "last_seen_utc": MONDAY}


def write_rows(path: Path, table: Table, rows: list[dict]) -> None:
    """Write rows to a single Parquet file, filling missing columns with null."""
    assert all(row.keys() <= table.types.keys() for row in rows)
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, **rows: list[dict]) -> Path:
    """Write one Parquet file per declared table, leaving unspecified tables empty."""
    assert rows.keys() <= DECLARED_TABLES.keys()
    for name, table in DECLARED_TABLES.items():
        write_rows(folder / f"{name}.parquet", table, rows.get(name, []))
    return folder


def local(utc: datetime) -> datetime:
    localised = utc.replace(tzinfo=timezone.utc).astimezone(ZoneInfo("Europe/Brussels"))
    return localised.replace(tzinfo=None)


def epoch_seconds(utc: datetime) -> int:
    return int(utc.replace(tzinfo=timezone.utc).timestamp())


def station(station_id: str = "A", **given) -> dict:
    defaults = {
        "uic_code": "008800001",
        "country_code": "BE",
        "name": station_id,
        "is_hub": True,
    }
    return {"station_id": station_id, **defaults, **_SEEN_DEFAULTS, **given}


def vehicle(vehicle_id: str = "IC1", **given) -> dict:
    defaults = {"short_name": vehicle_id, "vehicle_number": "1", "type_code": "IC"}
    return {"vehicle_id": vehicle_id, **defaults, **_SEEN_DEFAULTS, **given}


def vehicle_type(type_code: str = "IC", **given) -> dict:
    return {"type_code": type_code, "label": type_code, "is_documented": True, **given}


def platform(station_id: str = "A", platform_code: str = "1") -> dict:
    return {"station_id": station_id, "platform_code": platform_code, **_SEEN_DEFAULTS}


def record(record_id: int, at: datetime = MONDAY, **given) -> dict:
    history = {"observation_count": 1, "delay_first_seen_s": 0}
    run_ids = {"first_seen_run_id": 1, "last_seen_run_id": 1}
    return {
        "record_id": record_id,
        **_departure_defaults(at),
        **_SEEN_DEFAULTS,
        **history,
        **run_ids,
        **given,
    }


def sighting(run_id: int, at: datetime = MONDAY, **given) -> dict:
    seen_utc = MONDAY + timedelta(minutes=run_id)
    return {
        "run_id": run_id,
        **_departure_defaults(at),
        "seen_utc": seen_utc,
        "landed_utc": seen_utc,
        **given,
    }


def ingestion_run(run_id: int, **given) -> dict:
    defaults = {"trigger_source": "timer", "requested_station": "A", "station_id": "A"}
    return {
        "run_id": run_id,
        **defaults,
        "started_utc": MONDAY,
        "status": "success",
        **given,
    }


def planned(schedule_id: int, at: datetime = MONDAY, **given) -> dict:
    defaults = {
        "station_id": "A",
        "gtfs_station_id": "tt:8800001",
        "loaded_utc": MONDAY,
    }
    time_fields = {
        "service_date": local(at).date(),
        "scheduled_departure_local": local(at),
    }
    return {"schedule_id": schedule_id, **defaults, **time_fields, **given}


def call(call_id: int, **given) -> dict:
    defaults = {
        "gtfs_station_id": "tt:8800001",
        "service_id": "daily",
        "departure_secs": 28_800,
    }
    return {"call_id": call_id, **defaults, "trip_id": f"trip{call_id}", **given}


def service_date(day: date = MONDAY.date(), **given) -> dict:
    return {"service_id": "daily", "service_date": day, "exception_type": 1, **given}


def entry(vehicle_id: str = "IC1", at: datetime = MONDAY, **given) -> dict:
    return {
        "vehicle": vehicle_id,
        "time": str(epoch_seconds(at)),
        "delay": "0",
        "platform": "1",
        **given,
    }


def board(entries, station_id: str = "A", **given) -> str:
    header = {
        "timestamp": str(epoch_seconds(MONDAY)),
        "stationinfo": {"id": station_id},
    }
    return json.dumps({**header, "departures": {"departure": entries}, **given})


def poll(run_id: int, payload: str | None, **given) -> dict:
    started_utc = MONDAY + timedelta(minutes=run_id)
    defaults = {
        "trigger_source": "timer",
        "requested_station": "A",
        "api_status_code": 200,
    }
    time_fields = {"started_utc": started_utc, "landed_utc": started_utc}
    return {"run_id": run_id, **defaults, **time_fields, "payload": payload, **given}


def catalogue_pull(run_id: int, stations: list, **given) -> dict:
    payload = json.dumps({"station": stations})
    return {"run_id": run_id, "started_utc": MONDAY, "payload": payload, **given}


def _departure_defaults(at: datetime) -> dict:
    return {
        "station_id": "A",
        "vehicle_id": "IC1",
        "scheduled_departure_utc": at,
        "scheduled_departure_local": local(at),
        "delay_seconds": 0,
        "is_canceled": False,
        "has_left": False,
        "is_extra": False,
    }
