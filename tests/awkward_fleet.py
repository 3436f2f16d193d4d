"""A small synthetic fleet dataset that combines many edge cases. All malformed text in it is synthetic too.

One trip holds a third of the points and one point has hundreds of duplicates. Trip IDs are shared between devices,
timestamps have fractional seconds and ties, IDs can be negative, and towns lie on the antimeridian and near a pole.
"""

import random
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq

from odograph.schemas import TABLES
from tests.builders import (
    START_S,
    make_arrow_table,
    at,
    make_message_rows,
    payload,
    make_point_rows,
    make_nmea_sentence,
)

SECONDS_PER_DAY = 86_400
DEVICE_IDS = (-3, 1, 2, 2**47)
TOWN_COORDINATES = (
    (39.6283, -98.3541),
    (-0.0003, 179.9997),
    (89.9, 5.0),
    (39.6141, -98.3713),
)
MALFORMED_PAYLOADS = (
    "",
    "null",
    "[]",
    "{}",
    '{"tripId":1',
    payload(lat="1"),
    payload(speed=None),
    payload(tripId=2**63),
)


def write(folder: Path, *, empty: bool = False) -> str:
    rng = random.Random(7)
    reports = list(_generate_reports(rng))
    points = _generate_points(rng, reports)
    payloads = _generate_payloads(rng, points)
    tables = {
        "trip_points": points,
        "gps_reports": reports,
        "point_messages": _generate_messages(rng, payloads),
        "spool_entries": [
            {"user_id": DEVICE_IDS[seq % 3], "seq": seq * 7 - 50, "payload": text}
            for seq, text in enumerate(rng.choices(payloads, k=200))
        ]
        + [{"user_id": 9, "seq": 1, "payload": payloads[0]}],
        "device_configs": _generate_configs(),
        "report_log_lines": _generate_log_lines(),
        "legacy_points": _generate_legacy_points(rng),
        "nmea_files": _files(
            _generate_nmea_log(rng, "\n"),
            _generate_nmea_log(rng, "\r\n"),
            "",
            "$*00\n$*0\r",
        ),
        "csv_files": _files(
            "\ufeff1,2\r\nlat,lon\n 3 , -4.5 ,x\n\n91,0\n1e1,.5\n0,0\nNaN,1\n1d,2\n5;6\n7,8\r",
            "",
        ),
        "gpx_files": _files(
            '<gpx><wpt lat="39.6283" lon="-98.3541"/><trkpt lat="89.9" lon="5"/></gpx>',
            "<gpx",
            '<gpx><rtept lat="89.9" lon="5"/><rtept lat="89.9" lon="5.1"/></gpx>',
        ),
        "drawn_areas": _generate_areas(rng),
        "erasure_requests": [
            {"request_id": n, "user_id": device_id, "requested_at": at(0)}
            for n, device_id in enumerate((2, 2, 8, None, 77))
        ],
    }
    for name, rows in tables.items():
        shuffled = [] if empty else rng.sample(rows, len(rows))
        pq.write_table(
            make_arrow_table(shuffled, TABLES[name]), folder / f"{name}.parquet"
        )
    return str(folder)


def _generate_fixes(rng: random.Random, num_fixes: int) -> Iterator[dict]:
    """Yield GPS fixes from a random walk that occasionally switches between stationary, slow and fast movement."""
    lat, lon = rng.choice(TOWN_COORDINATES)
    max_step_deg, speed = 0.0002, 10
    for i in range(num_fixes):
        if i > 200:
            max_step_deg, speed = 0.0000003, 0.2
        elif rng.random() < 0.06:
            max_step_deg, speed = rng.choice(
                [(0, 0), (0.0000003, 0.2), (0.0002, 10), (0.001, 40)]
            )
        lat += rng.uniform(-max_step_deg, max_step_deg)
        lon = (lon + rng.uniform(-max_step_deg, max_step_deg) + 180) % 360 - 180
        invalid_field = rng.choice(
            [
                {"lat": None},
                {"lon": 0.0},
                {"lat": 120.0},
                {"speed": None},
                {"speed": -1.0},
            ]
        )
        fix = {
            "lat": round(lat, 9),
            "lon": round(lon, 9),
            "speed": speed * rng.choice([1.0, 1.0, 1.3, 2.0]),
        }
        yield fix | invalid_field if i < 200 and rng.random() < 0.04 else fix


def _generate_reports(rng: random.Random) -> Iterator[dict]:
    for device_id in DEVICE_IDS:
        seq, online = -(10**12), True
        for i, fix in enumerate(_generate_fixes(rng, 1200 if device_id == 1 else 120)):
            seq += rng.choice([1, 1, 10**10])
            online = not online if rng.random() < 0.1 else online
            received_at = at(16 * 3600 - 60 + i + rng.random())
            fix_times = [
                at(16 * 3600 - 60 + i - drift).isoformat()
                for drift in [0] * 20 + [3, 5, -9]
            ]
            yield fix | {
                "user_id": device_id,
                "seq": seq,
                "trip_id": i // 50 % 2,
                "received_at": received_at,
                "is_online": rng.choice([True, None]) if online else False,
                "report_class": rng.choice(["TPV"] * 30 + ["SKY", "tpv", None]),
                "fix_mode": rng.choice([3] * 30 + [2, 1, None]),
                "fix_time": rng.choice(
                    [
                        *fix_times,
                        *fix_times,
                        fix_times[0][:19],
                        None,
                        "",
                        "2024-02-30T00:00:00Z",
                    ]
                ),
                "alt": rng.choice([None, 12.5]),
            }


def _generate_points(rng: random.Random, reports: list[dict]) -> list[dict]:
    rows = []
    for trip in range(40):
        ids = {"trip_id": (trip % 34 - 5) * 2**57 + 1, "user_id": DEVICE_IDS[trip % 4]}
        elapsed_s = rng.choice(
            [0, 0, 30, SECONDS_PER_DAY - 8 * 3600 - 20, 9 * SECONDS_PER_DAY]
        )
        for fix in _generate_fixes(
            rng, 1000 if trip == 7 else rng.choice([1, 2, 40, 70])
        ):
            elapsed_s += rng.choice([0, 0.5, 1, 1, 1, 1, 2, 5, 5, 10, 31, 60, 61])
            updated_at = at(
                elapsed_s
                + rng.choice([-5, 1, 3600, 3601, SECONDS_PER_DAY, 8 * SECONDS_PER_DAY])
            )
            altitude = rng.choice([None, 0.0, 5.0, 7.5, 9.0])
            rows.append(
                fix
                | ids
                | {"t": elapsed_s, "altitude": altitude, "updated_at": updated_at}
            )
    rows += rng.choices(rows, k=100) + [{"trip_id": 5, "user_id": 2, "t": 3}] * 400
    rows += [
        {"trip_id": 6, "lat": None},
        {"trip_id": 7, "user_id": 8, "t": -2e9, "lat": -90, "lon": 180},
    ]
    rows += [
        report | {"t": (report["received_at"] - at(0)).seconds}
        for report in reports[:100:2]
    ]
    ids = rng.sample(range(-1000, 10**9), len(rows))
    return make_point_rows(
        row | {"id": row_id} for row, row_id in zip(rows, ids, strict=True)
    )


def _generate_payloads(rng: random.Random, points: list[dict]) -> list[str]:
    point_payloads = [
        payload(
            tripId=row["trip_id"],
            userId=row["user_id"],
            timestamp=int(row["ts"].timestamp()),
            **{
                name: float(row[name] or 0)
                for name in ("lat", "lon", "altitude", "speed")
            },
        )
        for row in rng.sample(points, 80)
    ]
    edge_cases = [
        {"lat": 1000},
        {"lon": -999.999999994},
        {"lat": 1.000000005},
        {"lat": -1.000000005},
        {"speed": -0.0},
    ]
    edge_cases += [{"speed": 0}] + [
        {"timestamp": ts} for ts in (0, 1, 2**31 - 1, 2**31, START_S * 1000, 2**62)
    ]
    return [
        *point_payloads,
        *(payload(**edge_case) for edge_case in edge_cases),
        *MALFORMED_PAYLOADS,
    ]


def _generate_messages(rng: random.Random, payloads: list[str]) -> list[dict]:
    rows, elapsed_s = [], 0
    for i, value in enumerate(
        [*payloads, *rng.choices([*payloads, None, b"\xff{"], k=300)]
    ):
        elapsed_s += (
            SECONDS_PER_DAY if i % 90 == 89 else rng.choice([0, 0, 0.001, 10, 30, 60])
        )
        metadata = {
            "msg_partition": rng.choice([0, 0, 11]),
            "msg_offset": 1000 * (i + rng.randrange(9)),
        }
        metadata["msg_offset"] += i
        key = rng.choice([b"1", b"1", b"01", None] + [b"2"] * (i < 150))
        key = b"0xff" if i == 7 else key
        rows.append(metadata | {"t": elapsed_s, "value": value, "msg_key": key})
    return make_message_rows(rows)


def _generate_configs() -> list[dict]:
    base_config = {
        "expected_wifi_network": "Höfe",
        "current_network": "Höfe\n",
        "topic": "points",
    }
    return [
        base_config
        | {
            "user_id": -3,
            "shutdown_timer_s": 0,
            "max_drift_s": 2.5,
            "current_network": "höfe",
        },
        base_config
        | {
            "user_id": 1,
            "shutdown_timer_s": 25,
            "filter_empty_records": True,
            "topic": "trial",
        },
        base_config | {"user_id": 2**47, "max_drift_s": 30.0},
        base_config | {"user_id": 9},
        base_config | {"user_id": 10, "current_network": None},
    ]


def _generate_areas(rng: random.Random) -> list[dict]:
    """Generate self-intersecting polygons around each town, one very large polygon and several invalid ones."""
    polygons = [
        [
            (
                (lon + rng.uniform(-radius, radius) + 180) % 360 - 180,
                lat + rng.uniform(-radius, radius),
            )
            for _ in range(n)
        ]
        for lat, lon in TOWN_COORDINATES
        for radius, n in ((0.001, 3), (0.003, 5), (0.004, 40), (0.01, 9))
    ]
    polygons += [
        [(-170, 0), (5, 0), (5, 90), (-170, 90)],
        [],
        [(1, 1), (2, 2)],
        [*polygons[1], (None, 1)],
    ]
    rings = [[{"lon": lon, "lat": lat} for lon, lat in polygon] for polygon in polygons]
    user_ids = [None, None, *DEVICE_IDS]
    return [
        {"area_id": n, "user_id": rng.choice(user_ids), "corners": ring}
        for n, ring in enumerate([*rings, None])
    ]


def _generate_log_lines() -> list[dict]:
    prefix = (
        '{"userId":1,"tripId":-2,"seq":3,"received_at":"2024-03-04T08:00:00.5+05:30"'
    )
    suffixes = [
        "",
        ',"class":"TPV","mode":3,"lat":1,"online":false',
        ',"class":5',
        ',"time":null',
        ',"mode":2.5',
    ]
    suffixes += [
        ',"online":"yes"',
        ',"lat":"1"',
        ',"altitude":"x","nested":{"lat":[]}',
        ',"time":{}',
        ',"class":""',
    ]
    lines = [prefix + suffix + "}" for suffix in suffixes]
    lines += [
        prefix,
        prefix + "} x",
        prefix.replace("08:", "25:") + "}",
        *MALFORMED_PAYLOADS,
    ]
    names = ["a/b.jsonl", "../ü +%41*.log", "_hidden.gz", ""]
    return [
        {"log_name": name, "log_line": line} for name in names for line in lines * 2
    ]


def _generate_legacy_points(rng: random.Random) -> list[dict]:
    timestamps = [
        None,
        " ",
        "soon",
        "2019-02-29T01:00:00Z",
        " 2019-12-31T23:30:00.25-01:00 ",
        "1969-12-31T23:59:59.5",
    ]
    values = [None, 0.0, -1.0, 12.5, 1234.5]
    choices = {"ts": timestamps, "lat": values, "lng": values, "speed": values}
    return [
        {name: rng.choice(options) for name, options in choices.items()}
        for _ in range(90)
    ]


def _generate_nmea_log(rng: random.Random, line_ending: str) -> str:
    positions = [
        "4807.038,N,01131.000,E",
        "4807.03800,N,01131.0,E",
        "0030.5,S,17959.9,W",
        "0000.0,N,00100,E",
    ]
    lines = []
    for second in range(60):
        position = rng.choice(positions)
        date = rng.choice(["290224", "311299", "300224"])
        time = f"2359{second:02d}.500"
        knots = rng.choice(["", "22.4"])
        sentences = [
            make_nmea_sentence(
                f"GNRMC,{time},{rng.choice('AAAV')},{position},{knots},0,{date}"
            ),
            make_nmea_sentence(f"GPGGA,{time},{position},1,08,0.9,7").replace(
                ",7*", ",8*"
            ),
            make_nmea_sentence(
                f"GPGGA,{time},{position},1,08,0.9,{rng.choice(['', '545.4', '-3'])}"
            ),
            make_nmea_sentence(f"GPGGA,{time},{position},1,08,0.9,1.5,M"),
            rng.choice(
                [
                    "",
                    "noise",
                    make_nmea_sentence("GPTXT,µ*"),
                    make_nmea_sentence("GPRMC"),
                    make_nmea_sentence("GPGSA") + " ",
                ]
            ),
        ]
        lines += rng.sample(sentences, 4)
    return line_ending.join(lines)


def _files(*texts: str) -> list[dict]:
    return [
        {"file_id": n - 1, "user_id": -3, "file_name": "ü", "file_text": text}
        for n, text in enumerate(texts)
    ]
