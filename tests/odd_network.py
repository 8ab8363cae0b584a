"""Generate a small rail network dataset consisting mostly of edge cases.

All data is synthetic, including the truncated and malformed payloads.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests import rows

STATIONS = [
    "X.008800001",
    "X.008800002",
    "X.008400003",
    "X.008800004",
    "all",
    "X.unlisted",
]
TRAINS = ["IC1", "IC2", "S3", "L4", "Z5", "unlisted"]
PLATFORMS = ["1", "1", "2", "5a", "unknown", None]
OCCUPANCIES = ["low", "high", "unknown", "not reported", None]
DELAYS = [
    -3600,
    -61,
    -1,
    0,
    0,
    0,
    59,
    60,
    119,
    120,
    299,
    300,
    359,
    360,
    361,
    899,
    900,
    1800,
]

# Covers the repeated hour when DST ends, local midnight at New Year, New York's spring DST gap,
# the boundaries of both peak periods, non-zero seconds, and a date outside the default calendar.
TIMESTAMPS = [
    start + timedelta(minutes=minutes)
    for start in (
        datetime(2026, 10, 25, 0, 30),
        datetime(2026, 12, 31, 22, 45),
        datetime(2027, 1, 4, 4, 45),
        datetime(2027, 1, 4, 14, 59),
        datetime(2027, 1, 5, 5, 0, 30),
        datetime(2027, 3, 14, 1, 30),
        datetime(2028, 2, 29, 10, 45),
    )
    for minutes in (0, 15, 31, 60, 180)
]


def generate_edge_case_network(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name."""
    rng = Random(seed)
    keys = [
        (station_id, vehicle_id, at)
        for station_id in STATIONS
        for vehicle_id in TRAINS
        for at in TIMESTAMPS
    ]
    rng.shuffle(keys)
    existing_keys = keys[:700]
    incoming_keys = keys[670:730]
    return {
        **_make_dimensions(),
        "departure_records": [
            _random_record(rng, 3 * n - 50, key) for n, key in enumerate(existing_keys)
        ],
        "ingestion_runs": [
            _random_ingestion_run(rng, run_id) for run_id in range(0, 90, 3)
        ],
        "scheduled_departures": [
            _random_scheduled_departure(rng, schedule_id) for schedule_id in range(400)
        ],
        "staged_departures": _random_staged_departures(rng, incoming_keys),
        "board_polls": _random_polls(rng, incoming_keys),
        "catalogue_pulls": _random_catalogue_pulls(rng),
        "timetable_calls": [_random_call(rng, call_id) for call_id in range(200)],
        "service_dates": [
            rows.service_date(
                rows.local(rng.choice(TIMESTAMPS)).date()
                + timedelta(rng.choice([0, 0, 1])),
                service_id=rng.choice(["daily", "rare", "idle"]),
                exception_type=rng.choice([1, 1, 2]),
            )
            for _ in range(25)
        ],
    }


def _make_dimensions() -> dict[str, list[dict]]:
    coordinates = {"latitude": Decimal("50.1"), "longitude": Decimal("-4.000001")}
    return {
        "stations": [
            rows.station(
                STATIONS[0], name="Straßé", uic_code="008800001", **coordinates
            ),
            rows.station(
                STATIONS[1], name="Straßé", uic_code="008800002", latitude=Decimal(1)
            ),
            rows.station(
                STATIONS[2], name="Straßé", uic_code="008400003", country_code="NL"
            ),
            rows.station(STATIONS[3], name="all", uic_code="008800002"),
            rows.station(
                "all",
                name="Zèle",
                uic_code="008800009",
                is_hub=False,
                country_code="XX",
            ),
            rows.station("X.idle", is_hub=False, **coordinates),
        ],
        "vehicles": [
            rows.vehicle("IC1"),
            rows.vehicle("IC2", short_name=None, vehicle_number="1"),
            rows.vehicle("S3", short_name=None, vehicle_number=None, type_code="S"),
            rows.vehicle("L4", vehicle_number="4", type_code="L", service_line="9"),
            rows.vehicle("Z5", vehicle_number="5", type_code="unlisted"),
        ],
        "vehicle_types": [
            rows.vehicle_type("IC", label="Fast"),
            rows.vehicle_type("S", label="Fast", is_documented=False),
            rows.vehicle_type("L"),
            rows.vehicle_type("FUN"),
        ],
        "platforms": [
            rows.platform(station_id, code)
            for station_id in STATIONS[1:]
            for code in "12"
        ],
    }


def _random_observation(rng: Random, key: tuple) -> dict:
    return {
        "station_id": key[0],
        "vehicle_id": key[1],
        "at": key[2],
        "destination_station_id": rng.choice([*STATIONS, None]),
        "platform_code": rng.choice(PLATFORMS),
        "platform_is_normal": rng.choice([True, False, None]),
        "delay_seconds": rng.choice(DELAYS),
        "is_canceled": key[0] == "all" or rng.random() < 0.25,
        "has_left": rng.random() < 0.2,
        "is_extra": rng.random() < 0.2,
        "occupancy": rng.choice(OCCUPANCIES),
        "departure_connection": rng.choice(["a", "b", None]),
    }


def _random_record(rng: Random, record_id: int, key: tuple) -> dict:
    observation = _random_observation(rng, key)
    if rng.random() < 0.01:
        observation["delay_seconds"] = 2**31 - 1
    return rows.record(
        record_id,
        **observation,
        first_seen_utc=key[2] - timedelta(seconds=rng.choice([-30, 1, 3599])),
        observation_count=rng.choice([0, 1, 2, 7]),
        delay_first_seen_s=rng.choice(DELAYS),
        first_seen_run_id=rng.randrange(40),
        last_seen_run_id=rng.randrange(40),
    )


def _random_ingestion_run(rng: Random, run_id: int) -> dict:
    metric_columns = (
        "departures_returned",
        "rows_inserted",
        "rows_updated",
        "rows_skipped",
        "duration_ms",
    )
    age = timedelta(seconds=rng.choice([0, 3600, 3601, 3661, 86_399, 86_400]))
    return rows.ingestion_run(
        run_id,
        trigger_source=rng.choice(["timer", "Timer", "http"]),
        invocation_id=rng.choice(["first", "second", None]),
        requested_station=_random_requested_station(rng),
        station_id=rng.choice([*STATIONS, f"X.silent{run_id}", None]),
        started_utc=datetime(2027, 3, 14, 3, 30) - age,
        status=rng.choice(["success", "failed", "running"]),
        **{name: rng.choice([None, 0, 15, 2**31 - 1]) for name in metric_columns},
    )


def _random_requested_station(rng: Random) -> str:
    return rng.choice(
        [*STATIONS, "008800002", "\xa0STRASSÉ ", "Strasse", "Stra", " ", "X.7"]
    )


def _random_scheduled_departure(rng: Random, schedule_id: int) -> dict:
    departure_utc = rng.choice(TIMESTAMPS) + timedelta(
        minutes=rng.choice([0, 0, 0, 0.5, 1, 600])
    )
    return rows.planned(
        schedule_id,
        departure_utc,
        station_id=rng.choice(STATIONS),
        service_date=rows.local(departure_utc).date()
        - timedelta(rng.choice([0, 0, 0, 1])),
        train_number=rng.choice(["1", "4", "5", "6", None]),
        planned_platform=rng.choice(PLATFORMS),
    )


def _random_call(rng: Random, call_id: int) -> dict:
    stop_ids = [
        "tt:8800001",
        "8800002",
        "s008-800-001-77",
        "tt:8800009",
        "tt:88001",
        "bus",
        None,
    ]
    return rows.call(
        call_id,
        gtfs_station_id=rng.choice(stop_ids),
        service_id=rng.choice(["daily", "rare", "undated"]),
        departure_secs=rng.choice([0, 20_700, 21_600, 86_400, 108_000]),
        platform_code=rng.choice(["1", " ", "", None]),
        trip_short_name=rng.choice(["1", "\t1\xa0", "4", " ", None]),
    )


def _random_staged_departures(rng: Random, keys: list[tuple]) -> list[dict]:
    staged = []
    for run_id in range(1, 60):
        landed_utc = rng.choice(TIMESTAMPS) + timedelta(
            hours=48, seconds=rng.choice([0, 1])
        )
        batch = [
            rows.sighting(
                run_id, **_random_observation(rng, key), landed_utc=landed_utc
            )
            for key in rng.sample(keys, 5)
        ]
        batch[0]["delay_seconds"] = rng.choice([*DELAYS, 172_800, 172_801, -3601])
        staged += batch * rng.choice([1, 1, 2])
    return staged


def _random_description(rng: Random) -> dict | str | None:
    station_info = {
        "id": rng.choice([*STATIONS, " X.7 ", "X.", "X.0087" + "1" * 30, " ", None]),
        "name": rng.choice(["Nova", "\tÉtang\xa0", "\N{STATION}" * 130, " ", None]),
        "standardname": rng.choice(["Nova/Neuve", "", None]),
        "locationX": rng.choice(
            ["4.0000005", "-4.0000005", "0", "1000", "east", 4.5, None]
        ),
        "locationY": rng.choice([" 50.5 ", "0.0", "", None]),
        "@id": rng.choice(["https://boards.example/s", None]),
    }
    return rng.choice([station_info] * 6 + ["Nova", None])


def _random_board_entry(rng: Random, key: tuple):
    _, vehicle_id, departure_utc = key
    seconds = rows.epoch_seconds(departure_utc)
    flags = ["1", "0", " Yes ", "NO", True, False, "maybe", None]
    works_alert = {"header": " Works ", "description": "Buses replace trains."}
    alerts = [
        {"alert": works_alert},
        {"alert": [works_alert, {"header": "Strike"}, {"id": "2"}, "text"]},
    ]
    vehicle_info = {
        "name": rng.choice(
            [
                vehicle_id,
                vehicle_id,
                f" {vehicle_id}\n",
                "",
                None,
                " ",
                vehicle_id + "x" * 50,
            ]
        ),
        "shortname": rng.choice(["IC 1", "", None]),
        "number": rng.choice(["1", 4, None]),
        "type": rng.choice(
            ["IC", " ic ", "S41", "s1234567890", "S", "SX", "NIGHTTRAIN", ""]
        ),
    }
    fields = {
        "vehicle": vehicle_id,
        "vehicleinfo": rng.choice([vehicle_info] * 5 + [{}, "IC", [1]]),
        "time": rng.choice(
            [str(seconds)] * 9 + [seconds, f"\xa0{seconds}", seconds * 1000, "-"]
        ),
        "delay": rng.choice(
            [*map(str, DELAYS), 60, 60.0, "60.0", " +60\n", "soon", None]
        ),
        "canceled": rng.choice(flags),
        "left": rng.choice(flags),
        "isExtra": rng.choice(flags),
        "stationinfo": _random_description(rng),
        "platform": rng.choice(["1", "7", "?", "", 3]),
        "platforminfo": {
            "name": rng.choice(["2", " ? ", "", " ", "far-away-siding", None]),
            "normal": rng.choice(flags),
        },
        "occupancy": rng.choice(
            [{"name": "Low"}, {"name": "unknown"}, {}, " OVERCROWDED ", None]
        ),
        "departureConnection": rng.choice(["link", "l" * 210, None]),
        "alerts": rng.choice(
            [*alerts, {"number": "1"}, "0", True, {}, [], "", 0, False, None]
        ),
    }
    sampled_fields = {
        name: value for name, value in fields.items() if rng.random() < 0.93
    }
    return rng.choice([sampled_fields] * 15 + ["text", None, [], 7])


def _random_polls(rng: Random, keys: list[tuple]) -> list[dict]:
    valid_json = rows.board([rows.entry()])
    payloads = [
        *(
            None,
            "",
            "<html>",
            "[]",
            f"[{valid_json}]",
            "7",
            valid_json[:-9],
            valid_json + " and more",
            "{}",
        ),
        *(
            rows.board(entries)
            for entries in (None, "none", [], rows.entry("only"), {})
        ),
        rows.board([rows.entry()], " "),
        rows.board([], departures="none", timestamp="soon"),
        rows.board([rows.entry("new", delay="172801", platform="9")], "X.rejected"),
        rows.board([rows.entry(delay="172801"), rows.entry(delay="60")]),
    ]
    for _ in range(50):
        station_id = rng.choice(STATIONS)
        sampled_keys = rng.choices(
            [key for key in keys if key[0] == station_id] or keys, k=8
        )
        payloads.append(
            rows.board(
                [_random_board_entry(rng, key) for key in sampled_keys], station_id
            )
        )
    rng.shuffle(payloads)
    polls = [
        rows.poll(
            run_id,
            payload,
            requested_station=_random_requested_station(rng),
            trigger_source=rng.choice(["timer", "http"]),
            landed_utc=rng.choice(TIMESTAMPS),
        )
        for run_id, payload in enumerate(payloads, 1)
    ]
    polls.append(
        rows.poll(98, valid_json, api_status_code=None, requested_station="008800002")
    )
    polls.append(rows.poll(99, valid_json, api_status_code=503))
    return polls + rng.sample(polls, 10)


def _random_catalogue_pulls(rng: Random) -> list[dict]:
    pulls = [
        rows.catalogue_pull(
            run_id,
            [_random_description(rng) for _ in range(12)],
            started_utc=rng.choice(TIMESTAMPS),
        )
        for run_id in range(200, 205)
    ]
    malformed = enumerate(
        [None, "[]", '{"station": [{"id": "X.cut"}', "{}", '{"station": 1}'], 210
    )
    return (
        pulls
        + pulls[:1]
        + [rows.catalogue_pull(run_id, [], payload=text) for run_id, text in malformed]
    )
