"""Synthetic test data for a small transit network, with deliberately corrupted records.

Values are sampled from small pools, so ties, duplicate IDs, nulls and malformed text are common.
Keys are skewed: one trip, one vehicle and one feed each account for about a third of their table.
"""

import json
import random
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from kerbside.schemas import TIMETABLE_FILES, WEEKDAYS, WEEKEND
from tests.support import utc

ZONE = ZoneInfo("Australia/South")
TRIPS = [f"t{i}" for i in range(24)]
STOPS = [f"s{i}" for i in range(30)] + ["é", "\U0001f68c", "～", "S1", ""]
ROUTES = ["r1", "r2", "r3", "r4", "R1", ""]
SERVICES = ["wk", "we", "all", "odd", "none"]
SHAPES = ["a", "b", "c", "d", "e"]
NAMES = [
    "King William Rd",
    "Grenfell St / Currie St",
    "north tce",
    "North Tce",
    ' "Victoria Sq", west ',
    "Line\nbreak",
    "Back\\slash",
    "\U0001f68f",
    "",
    None,
]
# Daylight saving time starts on the second of these days.
DAYS = [date(2026, 10, 3), date(2026, 10, 4), date(2026, 10, 5), date(2026, 10, 6)]
BAD_NUMBERS = [
    "",
    "x",
    "1,5",
    "1e999",
    "NaN",
    "0x10",
    "1d",
    "\t1",
    "1\n",
    "١",
    "9" * 20 + "x",
]
BAD_TIMES = [None, "", "8:00", " 8:00:00", "8:00:00\n", "8:0:00", "9" * 17 + ":00:00"]


class NetworkGenerator(random.Random):
    """Random row generator for all raw tables."""

    def rarely(
        self, edge_cases: list, default: object, probability: float = 0.08
    ) -> object:
        return self.choice(edge_cases) if self.random() < probability else default

    def hot(self, values: list) -> object:
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def number(self, value: object) -> str | None:
        return self.rarely(
            [None, f" {value} ", self.choice(BAD_NUMBERS)], str(value), 0.09
        )

    def repeated(self, rows: list) -> list:
        return self.sample(
            rows + self.sample(rows, len(rows) // 10), len(rows) + len(rows) // 10
        )

    def clock(self, seconds: int) -> str | None:
        text = f"{seconds // 3600}:{seconds // 60 % 60:02}:{seconds % 60:02}"
        return self.rarely([*BAD_TIMES, "07:75:99", "0:00:00"], text)

    def timetable(self) -> dict[str, list]:
        routes = [
            {
                "route_id": self.rarely([None], route),
                "agency_id": self.choice(["1", "2", None]),
                "route_short_name": self.choice(["9", "10", "St. X", "10", None]),
                "route_long_name": self.choice(
                    ["Main st. loop", "Fast line", "MAIN ST.", None]
                ),
                "route_type": self.number(route_type),
            }
            for route, route_type in zip(
                ROUTES + ROUTES[:3], [3, 2, 3, 0, 701, 3, 3, 9, 712], strict=True
            )
        ]
        stops = [
            {
                "stop_id": self.rarely([None], stop),
                "stop_name": self.choice(NAMES),
                "stop_lat": self.number(round(-35 + self.randrange(12) * 0.0017, 6)),
                "stop_lon": self.number(round(138 + self.randrange(12) * 0.0019, 6)),
            }
            for stop in STOPS[2:] + STOPS[5:10]
        ]
        calendar = [
            {
                "service_id": self.rarely([None], service),
                **{
                    day: self.rarely([None, "2"], self.choice("110"))
                    for day in WEEKDAYS + WEEKEND
                },
                "start_date": self.rarely(
                    [None, "20260230", "2026101", "+020260928"], "20260928"
                ),
                "end_date": self.rarely([None, "20260901", "soon"], "20261011"),
            }
            for service in SERVICES + SERVICES[:2]
        ]
        trips = [
            {
                "route_id": self.rarely([None, "gone"], self.hot(ROUTES)),
                "service_id": self.rarely([None, "gone"], self.choice(SERVICES)),
                "trip_id": self.rarely([None], trip, 0.03),
                "direction_id": self.number(self.hot([0, 1])),
                "shape_id": self.rarely([None], self.choice(SHAPES)),
            }
            for trip in TRIPS[:-1] + TRIPS[3:9]
        ]
        shapes = [
            (
                self.rarely([None, "lone"], self.hot(SHAPES), 0.02),
                self.number(round(-35 + self.randrange(9) * 0.001, 4)),
                self.number(round(138 + self.randrange(9) * 0.001, 4)),
                self.number(self.randrange(12)),
                self.number(
                    self.choice(
                        [0, -1, 1.005, 2.675, 1e-3, self.randrange(3000) / 1000]
                    )
                ),
            )
            for _ in range(120)
        ]
        tables = {
            "routes": routes,
            "stops": stops,
            "calendar": calendar,
            "trips": trips,
        }
        tables |= {"shapes": shapes, "stop_times": self.stop_times()}
        return {f"gtfs_{name}": self.repeated(rows) for name, rows in tables.items()}

    def stop_times(self) -> list[dict]:
        self.calls, rows = [], []
        for _ in range(420):
            trip = self.hot(TRIPS)
            stop_index = self.randrange(-1, 9)
            stop = self.choice(STOPS) if self.random() < 0.3 else STOPS[stop_index]
            seconds = (
                5400
                + TRIPS.index(trip) * 3700
                + stop_index * 150
                + self.choice([0, 0, 30, -400])
            )
            sequence = stop_index * 3000
            self.calls.append((trip, sequence, stop, seconds))
            rows.append(
                {
                    "trip_id": self.rarely([None], trip, 0.02),
                    "stop_id": self.rarely([None], stop, 0.02),
                    "stop_sequence": self.number(sequence),
                    "arrival_time": self.clock(seconds),
                    "departure_time": self.clock(seconds + self.choice([0, 20])),
                    "shape_dist_traveled": self.number(
                        round(stop_index * self.choice([0.7, 0.7, 4]), 3)
                    ),
                }
            )
        return rows

    def areas(self) -> list[tuple]:
        def generate_ring(num_vertices: int) -> list[list[float]]:
            points = [
                [self.uniform(137.998, 138.024), self.uniform(-35.002, -34.978)]
                for _ in range(num_vertices)
            ]
            return [*points, points[0]]

        geometries = [
            {"type": "Polygon", "coordinates": [generate_ring(7)]},
            {"type": "Polygon", "coordinates": [generate_ring(4), generate_ring(3)]},
            {
                "coordinates": [
                    [generate_ring(5)],
                    [generate_ring(3), generate_ring(3)],
                ],
                "type": "MultiPolygon",
            },
            {"type": "Polygon", "coordinates": [generate_ring(9)]},
            {"type": "Polygon", "coordinates": [generate_ring(4)]},
            {"type": "Polygon", "coordinates": [generate_ring(6)]},
            {"type": "Polygon", "coordinates": [[]]},
            {"type": "LineString", "coordinates": generate_ring(3)},
        ]
        texts = [
            *map(json.dumps, geometries),
            '{"type": "Polygon", "coordinates": [[[1',
            "",
            None,
        ]
        names = ["O'DAL-VALE (2ND)", "TWIN", "twin", "OTHER", None, " ÉTANG  BAY"] + [
            "LOST"
        ] * 5
        return [
            (i, name, "FULL", text)
            for i, (name, text) in enumerate(zip(names, texts, strict=True))
        ]

    def report(self) -> tuple[str, int, str, date, datetime, datetime]:
        trip, sequence, stop, seconds = self.choice(self.calls)
        day = self.choice(DAYS)
        scheduled = datetime(day.year, day.month, day.day, tzinfo=ZONE) + timedelta(
            seconds=seconds
        )
        arrival = datetime.fromtimestamp(
            scheduled.timestamp() + self.randrange(-200, 4000), ZONE
        )
        fetched_at = datetime.fromtimestamp(
            scheduled.timestamp() // 900 * 900 - self.randrange(5) * 900, ZONE
        )
        return trip, sequence, stop, day, arrival, fetched_at

    def updates(self) -> list[dict]:
        rows = []
        for _ in range(2500):
            trip, sequence, stop, day, arrival, fetched_at = self.report()
            stale_timestamp = fetched_at - timedelta(hours=1)
            rows.append(
                {
                    "ingested_date": self.rarely(DAYS, fetched_at.date()),
                    "ingested_at": fetched_at,
                    "feed_timestamp": self.choice([fetched_at, stale_timestamp, None]),
                    "entity_id": self.choice(["e", "E", None]),
                    "trip_id": self.rarely([None, f" {trip}"], trip),
                    "route_id": self.rarely([None, *ROUTES], "r1", 0.2),
                    "direction_id": self.rarely([1, None], 0, 0.2),
                    "start_date": self.rarely(
                        [None, "2026-02-30", "2026-1-5", ""], str(day)
                    ),
                    "schedule_relationship": self.rarely(
                        [None, "CANCELED"], "SCHEDULED"
                    ),
                    "vehicle_id": self.hot(["v1", "v2", "v3", "V1", "", None]),
                    "vehicle_label": self.choice(["x", None]),
                    "trip_update_timestamp": self.choice(
                        [fetched_at, stale_timestamp, None]
                    ),
                    "stop_sequence": self.rarely([None], sequence),
                    "stop_id": self.rarely([None, *STOPS], stop),
                    "arrival_time": self.rarely([None], arrival),
                    "fetched_date": self.choice([None, fetched_at.date()]),
                    "fetched_at": self.choice(
                        [None, fetched_at, fetched_at + timedelta(microseconds=1)]
                    ),
                }
            )
        return self.repeated(rows)

    def statuses(self) -> list[tuple]:
        rows = []
        for _ in range(300):
            base_time = utc(
                self.choice(
                    ["2026-09-29 14:20", "2026-10-03 16:20", "2026-10-05 22:10"]
                )
            )
            polled_at = base_time + timedelta(
                minutes=self.randrange(25), microseconds=self.choice([0, 0, 1])
            )
            feed_timestamp = self.choice(
                [
                    None,
                    polled_at,
                    polled_at - timedelta(minutes=8),
                    polled_at + timedelta(days=1),
                ]
            )
            feed = self.hot(["trip_updates", "b", "c", "d", "e", "dead"])
            http_success = feed != "dead" and self.random() < 0.6
            rows.append(
                (
                    polled_at.date(),
                    polled_at,
                    feed,
                    feed_timestamp,
                    self.randrange(3),
                    http_success,
                    self.hot([None, ""]),
                )
            )
        return self.repeated(rows)

    def entity(self) -> tuple[dict, datetime]:
        trip, sequence, stop, day, arrival, fetched_at = self.report()
        stop_update = {"stop_sequence": sequence, "stop_id": stop}
        stop_update["arrival"] = {
            "time": self.rarely([0, None], int(arrival.timestamp()))
        }
        descriptor = {
            "trip_id": self.rarely(["", None], trip),
            "route_id": self.choice(ROUTES),
            "direction_id": self.choice([0, None]),
            "start_date": self.rarely(["", "2026", None], f"{day:%Y%m%d}"),
        }
        trip_update = {
            "trip": self.rarely([None], descriptor),
            "vehicle": self.choice([None, {"id": "v1", "label": ""}]),
            "timestamp": self.rarely([0, None], int(fetched_at.timestamp())),
            "stop_time_update": self.rarely(
                [None, [], [stop_update, {}, stop_update]], [stop_update], 0.2
            ),
        }
        return {
            "id": self.choice(["e", "", None]),
            "trip_update": self.rarely([None], trip_update),
        }, fetched_at

    def messages(self) -> list[tuple]:
        rows = []
        for _ in range(250):
            entity, fetched_at = self.entity()
            timestamps = [
                fetched_at.isoformat().encode(),
                b"2026-10-06T23:59:59Z",
                b"2026-10-06T23:00:00",
            ]
            headers = [
                {
                    "key": name,
                    "value": self.rarely(
                        [None, b"", b"junk"], self.choice(values), 0.2
                    ),
                }
                for name, values in self.choices(
                    [
                        ("fetched_at", timestamps),
                        ("fetch_time_local", timestamps),
                        (None, [b"x"]),
                    ]
                    + [("feed_timestamp", [b"0", b"1791000000"]), ("relay", [b"\xff"])],
                    k=self.randrange(5),
                )
            ]
            rows.append(
                ("gtfs.trip_updates", b"k", json.dumps(entity).encode(), headers)
            )
            status = {
                "feed_name": self.rarely([None, 7], "trip_updates"),
                "polled_at": self.rarely(
                    [None, "today"], self.choice(timestamps).decode()
                ),
                "feed_timestamp": self.rarely([None, 0, "1", 1.5], 1791000000, 0.3),
                "entity_count": self.rarely([None, "2", 2.0], 0),
                "http_success": self.rarely([None, 1, "true"], False),
                "error_message": self.choice([None, "", 503]),
            }
            rows.append(("gtfs.feed_status", b"", json.dumps(status).encode(), None))
        corrupted_rows = [
            (
                self.rarely(["GTFS.trip_updates", "other"], topic),
                self.rarely([None, b"\xff"], key),
                self.rarely(
                    [None, b"", value[:-1], value + b"}", b"\xff" + value, b"[]"], value
                ),
                headers,
            )
            for topic, key, value, headers in rows
        ]
        return [
            (i, *row, utc("2026-10-06"))
            for i, row in enumerate(self.repeated(corrupted_rows))
        ]

    def polls(self) -> list[tuple]:
        return [
            (
                poll_id,
                "trip_updates",
                "2026-10-07T09:00:00+10:30",
                self.choice([None, 0, 1791000000]),
                self.rarely(["", "timeout"], None, 0.3),
                self.rarely(
                    [None, []],
                    [self.rarely([None], self.entity()[0]) for _ in range(5)],
                    0.2,
                ),
            )
            for poll_id in range(30)
        ]

    def csv_file(self, header: str) -> str:
        fields = [
            "1",
            "2",
            '"1"',
            "",
            '""',
            " 1 ",
            '"a,""b"""',
            '""""',
            "back\\",
            '"\\"',
            "#",
            "é",
        ]
        num_columns = header.count(",") + 1
        lines = [
            ",".join(self.rarely(fields, "1", 0.3) for _ in range(num_columns))
            for _ in range(self.randrange(5))
        ]
        lines += self.rarely(
            [["1,2"], ['"open' + "," * (num_columns - 1)], [" "], ["", ""]], [], 0.05
        )
        header_line = self.rarely(
            [header.upper(), f"{header},x", header[:-12], ""], header, 0.03
        )
        bom_prefix = self.choice(["", "\ufeff", "\ufeff "])
        return bom_prefix + self.choice(["\n", "\r\n"]).join(
            [header_line, *lines, *self.choice([[], [""]])]
        )

    def downloads(self) -> list[tuple]:
        rows = []
        for feed in ("a", "b", "c"):
            versions = [
                {file.name: self.csv_file(file.header) for file in TIMETABLE_FILES}
                | {"agency.txt": self.choice(["x", "y"])}
                for _ in range(4)
            ]
            for hour in range(40 if feed == "a" else 12):
                downloaded_at = utc("2026-10-01") + timedelta(hours=hour)
                for name, content in self.hot(versions).items():
                    copies = self.rarely([[], ["replaced", content]], [content], 0.04)
                    rows += [(feed, downloaded_at, name, text) for text in copies]
        return [(i, *row) for i, row in enumerate(rows)]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    generator = NetworkGenerator(seed)
    return generator.timetable() | {
        "area_features": generator.areas(),
        "rt_trip_updates": generator.updates(),
        "rt_feed_status": generator.statuses(),
        "topic_messages": generator.messages(),
        "feed_polls": generator.polls(),
        "timetable_files": generator.downloads(),
    }
