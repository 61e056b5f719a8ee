"""Small synthetic extracts with frequent invalid values, ties and hot keys.

The data crosses a year boundary and includes infinities, blank and non-ASCII text, centuries-long
intervals, one trip duplicated hundreds of times and one driver with a third of the status reports.
"""

import csv
import io
import json
import math
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from ridegauge.sources.schemas import TRIP_COLUMNS
from tests.builders import make_arrow_table, at

CITIES = ["Alby"] * 4 + ['Öster, "Vik"', "alby "]
ZONES = ["A"] * 5 + ["B", "B", "C", "D", "a", "", "not-a-zone-and-far-too-long", None]
CELLS = ["c1", "c1", "c1", "c2", "c3", "c4", None]
DAYS = [
    "2023-12-30",
    "2023-12-31",
    "2024-01-01",
    "2024-01-06",
    "2024-01-07",
    "2024-02-29",
]

_rng = random.Random()


def _random_timestamp() -> datetime:
    hour = _rng.choice([0, 1, 2, 23])
    minute = _rng.choice([0, 0, 15, 30, 59])
    micros = _rng.choice([0, 0, 0, 1, 59_999_999])
    return at(_rng.choice(DAYS)) + timedelta(
        hours=hour, minutes=minute, microseconds=micros
    )


def _random_number(low: float, high: float, decimals: int = 2) -> float | None:
    if _rng.random() < 0.12:
        return _rng.choice(
            [None, math.nan, math.inf, -math.inf, 0.0, -high, high * 500]
        )
    return round(_rng.uniform(low, high), decimals)


def _place() -> dict:
    return {"city": _rng.choice(CITIES), "zone_id": _rng.choice(ZONES)}


def _random_period() -> dict:
    start = _random_timestamp()
    minutes = _rng.choice([-30, 0, 15, 30, 60, 60, 90, 3000])
    return _place() | {
        "start_time": start,
        "end_time": start + timedelta(minutes=minutes),
    }


def _random_trip(trip_id: str) -> dict:
    request_time = _random_timestamp()
    pickup_ts = request_time + timedelta(minutes=_rng.choice([-1, 0, 5, 5, 5]))
    dropoff_ts = pickup_ts + timedelta(minutes=_rng.choice([-2, 0, 4, 20, 70]))
    coord_columns = [
        f"{prefix}_{axis}"
        for prefix in ("pickup", "dropoff")
        for axis in ("lat", "lon")
    ]
    return {name: _random_number(-0.0199, 0.0199, 7) for name in coord_columns} | {
        "trip_id": trip_id,
        "request_time": request_time,
        "pickup_ts": _rng.choice([pickup_ts] * 7 + [None]),
        "dropoff_ts": _rng.choice([dropoff_ts] * 7 + [None]),
        "rider_id": _rng.choice([*"pqrstuvw", "", "門" * 64, "門" * 65, None]),
        "driver_id": _rng.choice(["hot"] * 4 + [*"defgh", "", None]),
        "distance_km": _random_number(0.5, 55),
        "duration_min": _random_number(1, 40, 0),
        "fare_amount": _random_number(10, 11),
        "payment_type": _rng.choice(
            ["cash", "card", " Cash ", "\tcard", " ", "", None]
        ),
        "surge_multiplier": _random_number(1, 1.4, 1),
        "status": _rng.choice(
            ["completed"] * 9 + ["cancelled"] * 3 + ["no_driver", " Completed", None]
        ),
        "city": _rng.choice([*CITIES, None]),
        "zone_id": _rng.choice(ZONES),
        "h3_pickup": _rng.choice(CELLS),
        "h3_dropoff": _rng.choice(CELLS),
    }


def _random_driver_report() -> dict:
    statuses = ["online"] * 4 + ["on_trip"] * 3 + ["offline", "ONLINE", None]
    return _place() | {
        "driver_id": _rng.choice(["hot"] * 8 + [*"defghijklmno"]),
        "driver_status_ts": _random_timestamp(),
        "current_status": _rng.choice(statuses),
        "city": _rng.choice([*CITIES, None]),
        "lat": _rng.choice([_random_number(-0.01, 0.01, 3)] * 9 + [90.5]),
        "lon": _random_number(-0.01, 0.01, 3),
    }


def _random_cancellation(trip_id: str) -> dict:
    return {
        "trip_id": trip_id,
        "cancel_time": _random_timestamp(),
        "cancelled_by": _rng.choice(
            ["rider", "rider", "driver", "driver", " driver", None]
        ),
        "cancel_reason": _rng.choice(
            ["price", "price", "other", "", "🚕" * 100, "x" * 101, None]
        ),
        "wait_time_sec": _rng.choice([None, -5, 0, 30, 31, 200, 2**31 - 1]),
        "eta_at_request": _rng.choice([None, 60, 125]),
    }


def _random_csv_line(trip: dict) -> str | None:
    tz = timezone(timedelta(minutes=_rng.choice([0, 330, -180])))
    fields = [trip[name] for name in TRIP_COLUMNS]
    fields = [
        v.astimezone(tz).isoformat() if isinstance(v, datetime) else v for v in fields
    ]
    if _rng.random() < 0.3:
        del fields[TRIP_COLUMNS.index("surge_multiplier")]
    buffer = io.StringIO()
    quoting = _rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    line = buffer.getvalue()
    malformed_lines = [
        None,
        "",
        line[:70],
        line + ",x,y",
        line.replace("-29T", "-30T"),
        ",".join(TRIP_COLUMNS),
    ]
    return _rng.choice([line] * 20 + malformed_lines)


def _zone(zone_id: str, name: str, *rings: list) -> dict:
    closed_rings = [[[x / 100, y / 100] for x, y in ring + ring[:1]] for ring in rings]
    return {
        "zone_id": zone_id,
        "name": name,
        "geom": json.dumps({"type": "Polygon", "coordinates": closed_rings}),
        "centroid_lat": 0.001,
        "centroid_lon": -0.002,
    }


def _with_duplicates(rows: list[dict], *key: str) -> list[dict]:
    unique_rows = list({tuple(row[name] for name in key): row for row in rows}.values())
    all_rows = unique_rows + _rng.choices(unique_rows, k=len(unique_rows) // 10)
    return _rng.sample(all_rows, len(all_rows))


def write_edge_case_extracts(output_dir: Path, seed: int = 7) -> None:
    _rng.seed(seed)
    trips = [_random_trip(f"t{n}") for n in range(600)]
    trips[0] |= {"status": "completed", "zone_id": "A", "h3_dropoff": "c1"}
    trips[1] |= {"pickup_lat": 90.0, "dropoff_lon": -180.5}
    trips[2] |= {"zone_id": "opens-last", "request_time": at("2024-03-01 00:10")}
    trips[3] |= {"zone_id": None, "request_time": at("2024-03-01 03:00")}
    long_event = {
        "zone_id": "B",
        "start_time": at("1900-01-01"),
        "end_time": at("2200-01-01"),
    }
    square = [(-1.5, -1.5), (1.5, -1.5), (1.5, 1.5), (-1.5, 1.5)]
    extracts = {
        "trips": _with_duplicates(trips, "trip_id") + trips[:1] * 300,
        "drivers": _with_duplicates(
            [_random_driver_report() for _ in range(500)],
            "driver_id",
            "driver_status_ts",
        ),
        "cancellations": _with_duplicates(
            [_random_cancellation(f"t{n}") for n in range(0, 640, 2)], "trip_id"
        ),
        "trip_updates": _with_duplicates(
            [
                _random_trip(f"t{_rng.randrange(550, 650)}") | {"update_id": n}
                for n in range(150)
            ]
            + [_random_trip(f"t{n}") | {"update_id": 150 + n} for n in (2, 3)],
            "update_id",
        ),
        "trip_lines": [
            {"line_text": _random_csv_line(_random_trip(f"u{n % 150}"))}
            for n in range(300)
        ],
        "surge_events": [long_event]
        + [
            _random_period() | {"multiplier": _rng.choice([1.5, 2.0, math.nan])}
            for _ in range(120)
        ],
        "local_events": [long_event]
        + [_random_period() | {"event_type": "concert"} for _ in range(40)],
        "weather": _with_duplicates(
            [
                {
                    "city": _rng.choice([*CITIES, "Elsewhere"]),
                    "time": _random_timestamp(),
                }
                | {
                    name: _random_number(0, 10, 0)
                    for name in ("temp_c", "precip_mm", "wind_kmh")
                }
                for _ in range(150)
            ],
            "city",
            "time",
        ),
        "zones": [
            _zone(
                "A",
                "Old Town",
                square,
                [(-0.1, -0.1), (1, -0.1), (-0.1, 1)],
                [(0.2, 0.2), (1.8, 0.2), (0.2, 1)],
            ),
            _zone("B", "Old Town", [(-2, -2), (2, -1), (0.1, 0), (2, 2), (-1, 2)]),
            _zone("C", 'Côte, "Est"')
            | {"geom": '{"type": "Polygon", "coordinates": [[[0, 0], [1'},
            _zone("D", "Docks") | {"geom": None, "centroid_lat": math.nan},
            _zone("E", "Unused", [(50, 50), (3000, 50), (50, 3000)]),
        ],
        "cell_zones": [
            {"cell": cell, "zone_id": zone}
            for cell, zone in {
                "c1": "A",
                "c2": "C",
                "c3": "?",
            }.items()
        ],
        "holidays": [
            {"country": country, "holiday_date": date(2024, 1, day)}
            for country, day in [("IN", 1), ("IN", 1), ("IN", 7), ("in", 6), ("XA", 6)]
        ],
    }
    for name, rows in extracts.items():
        pq.write_table(make_arrow_table(name, *rows), output_dir / f"{name}.parquet")
