"""Small fuzzed input tables with frequent malformed values, duplicates, ties and boundary cases.

All data is synthetic, including the deliberately corrupted text and archives.
"""

import csv
import io
import json
import math
import random
import zipfile
from datetime import date, datetime, timedelta

from placegraph.domain import CATEGORY_WEIGHTS

# Two adjacent towns, two that meet at the antimeridian, one around the north pole, and one
# that has no data. Town 909 has data but no row here.
_BOUNDING_BOXES = {
    901: (43.92, 43.932, 4.79, 4.802),
    902: (43.92, 43.932, 4.802, 4.814),
    903: (-16.8, -16.788, 179.988, 180.0),
    904: (-16.8, -16.788, -180.0, -179.988),
    905: (89.988, 90.0, -180.0, 180.0),
    906: (-1.0, 1.0, -1.0, 1.0),
}
_TOWN_IDS = (901, 901, 901, 902, 903, 904, 905, 909)
_FIRST_RECORD_NUMBER = (
    10_000_000  # avoids ID collisions when combined with the sample tables
)
_START_TIME = datetime(2026, 7, 6)

_EDGE_CASE_NUMBERS = (
    *(
        None,
        "",
        " ",
        "n/a",
        "200-300",
        "12,50",
        "NaN",
        "Infinity",
        "1e999",
        "5d",
        "0x1p3",
        "7\n",
    ),
    *("\t7", "0", "-0.5", "12.7", "-5", "+8", "1e2", ".5", "9.", " 14 ", "2147483647"),
    *("-2147483648", "2147483647.9", "3000000000"),
)
_EDGE_CASE_TEXTS = (
    *(
        None,
        "",
        "  ",
        "\t",
        "\u00a0",
        " padded ",
        "\u2003wide\u00a0",
        'a,"b"\\',
        "x\r\ny\rz\n",
    ),
    *("Théâtre Lune", "THEATRE-LUNE!", "The\u0301a\u0302tre Dune", "🎭", "null"),
)
_EDGE_CASE_DATES = (
    None,
    "",
    "2026-7-5",
    "2026-02-30",
    "2026-07-06\n",
    "2026-07-06T10:00",
    "2026-06-01",
)
_EDGE_CASE_TIMES = (None, "", "9:30", "24:00", "20:60", "20:00:00", "23:59", "00:00")
_EDGE_CASE_JSON = (
    None,
    True,
    False,
    0,
    0.0,
    7,
    -2.5,
    "",
    "0",
    "false",
    "12.7",
    "n/a",
    [],
    {},
    [1],
)
_FLAGS = (True, True, False, None)
_WORDS = (
    "lune",
    "Lune",
    "été",
    "nuit",
    "d'or",
    "cirque",
    "piano",
    "rire",
    "2026",
    "vent",
)


class _Fuzzer(random.Random):
    def mostly(self, default, edge_cases, probability=0.2):
        return self.choice(edge_cases) if self.random() < probability else default

    def number(self, low, high):
        return self.mostly(str(self.randint(low, high)), _EDGE_CASE_NUMBERS)

    def point(self, town):
        """Sample a coarse grid over the town's bounding box, so points repeat and distances tie."""
        south, north, west, east = _BOUNDING_BOXES.get(town, _BOUNDING_BOXES[901])
        lat = round(south + (north - south) * self.randint(0, 6) / 6, 6)
        return lat, round(west + (east - west) * self.randint(0, 6) / 6, 6)

    def spoil(self, record: dict, probability=0.15) -> dict:
        """Drop some of a JSON record's keys and give others a value of a random type."""
        retained_keys = (key for key in record if self.random() > probability / 2)
        return {
            key: self.mostly(record[key], _EDGE_CASE_JSON, probability)
            for key in retained_keys
        }

    def body(self, value) -> str | None:
        text = json.dumps(value, ensure_ascii=self.random() < 0.5)
        invalid = (
            None,
            "",
            "<html>",
            text[:-1],
            text + "}",
            text + " x",
            "null",
            "[]",
            "{}",
            "[3]",
        )
        return self.mostly(text, invalid, 0.12)


def generate_fuzzed_tables(seed: int) -> dict[str, list[dict]]:
    dice = _Fuzzer(seed)
    return {
        "towns": [
            {"town_id": town, "name": f"Town {town}", "postal_code": f"0{town}00"}
            | {"bike_network": "Pedal"}
            | dict(zip(("lat_min", "lat_max", "lon_min", "lon_max"), bbox))
            for town, bbox in _BOUNDING_BOXES.items()
        ],
        "bronze_shows": _make_snapshots(dice, _make_show, 130),
        "bronze_venues": _make_snapshots(dice, _make_venue, 80),
        "bronze_parkings": _make_snapshots(dice, _make_parking, 40),
        "bronze_bike_stations": _make_snapshots(dice, _make_bike_station, 16),
        "bronze_bus_stops": _make_snapshots(dice, _make_bus_stop, 60),
        "feed_payloads": _assign_record_numbers(
            dice, _make_payloads(dice), "payload_id"
        ),
        "graph_files": _assign_record_numbers(
            dice, [_make_graph_file(dice) for _ in range(90)], "file_id"
        ),
        "map_elements": _add_duplicates(
            dice, [_make_map_element(dice, n) for n in range(300)]
        ),
        "station_polls": _add_duplicates(
            dice, [_make_poll(dice, n) for n in range(900)]
        ),
        "api_requests": _add_duplicates(
            dice, [_make_request(dice) for _ in range(700)]
        ),
        **_make_street_network(dice),
        "visitors": _assign_record_numbers(
            dice, [_make_visitor(dice) for _ in range(100)], "visitor_id"
        ),
    }


def _make_street_network(dice):
    """Generate junctions for each town and segments with random lengths and highway types."""
    junctions, segments = [], []
    for town, (south, north, west, east) in _BOUNDING_BOXES.items():
        ids = range(-len(junctions) - 12, -len(junctions))
        lats = [None, math.nan, 91.0, *(dice.uniform(south, north) for _ in range(9))]
        junctions += [
            {
                "junction_id": n,
                "town_id": town,
                "lat": lat,
                "lon": dice.uniform(west, east),
            }
            for n, lat in zip(ids, lats)
        ]
        segments += [
            {
                "from_junction": dice.choice([*ids, None]),
                "to_junction": dice.choice([*ids, -(10**9)]),
                "length_m": dice.choice(
                    [None, math.nan, math.inf, -1.0, 0.0, *[120.0, 700.5] * 5]
                ),
                "highway": dice.choice([None, "", "motorway", "Motorway", "footway"]),
            }
            for _ in range(40)
        ]
    numbered = [segment | {"segment_id": -n} for n, segment in enumerate(segments, 1)]
    return {
        "street_junctions": junctions,
        "street_segments": _add_duplicates(dice, numbered),
    }


def _make_visitor(dice):
    return {
        "town_id": dice.choice(list(_BOUNDING_BOXES)),
        "tastes": dice.choice(
            [None, [], ["Danse", None, "Danse", "Théâtre"], ["", "Musique"]]
        ),
        "budget": dice.choice([None, math.nan, -5.0, 0.0, 12.5]),
        "travel_mode": dice.choice([None, "", "Car", "bus ", "taxi", "bike"]),
        "step_free": dice.choice([None, False, True]),
    }


def _assign_record_numbers(dice, records, column):
    dice.shuffle(records)
    return [
        record | {column: number}
        for number, record in enumerate(records, _FIRST_RECORD_NUMBER)
    ]


def _add_duplicates(dice, records):
    return records + dice.choices(records, k=len(records) // 5)


def _make_snapshots(dice, factory, count):
    """Generate five daily snapshots with missing towns, updates, ID changes, deletes and duplicates."""
    towns = [dice.choice(_TOWN_IDS) for _ in range(count)]
    current = [factory(dice, town, n) for n, town in enumerate(towns)]
    records = []
    for day in range(1, 6):
        skipped_towns = {town for town in set(_TOWN_IDS) if dice.random() < 0.2}
        for n, town in enumerate(towns):
            new_record = factory(dice, town, dice.randrange(count))
            field = dice.choice(list(new_record))
            current[n] = dice.mostly(
                current[n], [current[n] | {field: new_record[field]}], 0.4
            )
            daily_records = dice.mostly(
                [current[n]], ([], [current[n]] * 2, [current[n], new_record])
            )
            snapshot = {"town_id": town, "snapshot_date": date(2026, 7, day)}
            records += [
                record | snapshot
                for record in daily_records
                if town not in skipped_towns
            ]
    return _assign_record_numbers(dice, records, "record_no")


def _make_id(dice, prefix, n):
    return dice.mostly(
        f"{prefix}{n}", (None, "", "shared", f"{prefix}{n} ", f"É{n}"), 0.1
    )


def _make_show(dice, town, n):
    start_day = dice.randint(4, 8)
    venue_id = _make_id(dice, "venue", dice.randrange(90))
    start_time = f"{dice.randint(10, 23)}:{dice.choice((10, 14, 40))}"
    return {
        "id": _make_id(dice, "show", n),
        "external_id": dice.mostly(f"X{n}", (None, "", "X1")),
        "title": dice.mostly(" ".join(dice.choices(_WORDS, k=2)), _EDGE_CASE_TEXTS),
        "description": dice.mostly(
            ", ".join(dice.choices(_WORDS, k=3)), (None, "", "vent"), 0.5
        ),
        "category": dice.mostly(
            dice.choice([*CATEGORY_WEIGHTS]), (" Danse ", "other", None, "")
        ),
        "venue_id": dice.mostly(venue_id, ("venue1",) * 5 + ("",), 0.35),
        "date_start": dice.mostly(f"2026-07-0{start_day}", _EDGE_CASE_DATES, 0.1),
        "date_end": dice.mostly(
            f"2026-07-0{dice.randint(5, 9)}", (*_EDGE_CASE_DATES, "9999-12-31")
        ),
        "time_start": dice.mostly(start_time, _EDGE_CASE_TIMES),
        "duration_minutes": dice.mostly(
            dice.choice(("30", "60", "110")), (*_EDGE_CASE_NUMBERS, "1500")
        ),
        "price_min": dice.number(0, 3),
        "price_max": dice.number(0, 5),
        "remaining_seats": dice.number(0, 9),
        "language": dice.choice(("fr", None)),
        "pmr_accessible": dice.choice(_FLAGS),
        "surtitled": dice.choice(_FLAGS),
    }


def _make_place(dice, prefix, town, n):
    lat, lon = dice.point(town)
    return {
        "id": _make_id(dice, prefix, n),
        "name": dice.mostly(f"Place {n}", _EDGE_CASE_TEXTS, 0.3),
        "lat": dice.mostly(lat, (None, math.nan, 0.0, lon), 0.05),
        "lon": dice.mostly(lon, (None, math.nan, math.inf), 0.05),
        "pmr_accessible": dice.choice(_FLAGS),
    }


def _make_venue(dice, town, n):
    return _make_place(dice, "venue", town, n) | {
        "address": dice.choice(_EDGE_CASE_TEXTS),
        "city": dice.choice((f"Town {town}", None, "")),
        "postal_code": dice.choice((f"0{town}00", None, "")),
        "type": "theatre",
        "capacity": dice.number(5, 8),
        "pmr_spots": dice.number(0, 1),
    }


def _make_parking(dice, town, n):
    return _make_place(dice, "parking", town, n) | {
        "capacity": dice.number(998, 1001),
        "pmr_spots": dice.choice((None, 0, 2)),
        "hourly_rate_eur": dice.number(0, 2),
        "hourly_rate": dice.choice((None, dice.number(0, 2))),
        "open_24h": dice.choice(_FLAGS),
    }


def _make_bike_station(dice, town, n):
    return _make_place(dice, "station", town, n) | {
        "capacity": dice.number(3, 4),
        "available_bikes": dice.number(1, 2),
        "available_docks": dice.choice((None, dice.number(1, 2))),
        "network": dice.choice(("Pedal", "pedal", None)),
    }


def _make_bus_stop(dice, town, n):
    lines = dice.choices([*"ABCDEFGHIJ", "a", "", None], k=dice.randint(0, 3))
    return _make_place(dice, "stop", town, n) | {
        "lines": dice.mostly(lines, [None], 0.1),
        "shelter": dice.choice(_FLAGS),
    }


def _make_payloads(dice):
    payloads = []
    for town in set(_TOWN_IDS):
        # The first run replaces a stored snapshot; the last two straddle midnight UTC.
        for hours in dice.sample((-20, 0, 5, 20, 23.99, 24), dice.randint(1, 6)):
            responses = [
                ("shows", page, _make_show_page(dice, town)) for page in (1, 2, 2, 4)
            ]
            for feed, factory in _RESPONSE_FACTORIES.items():
                attempts = dice.randint(1, 2)
                responses += [
                    (feed, page, factory(dice, town)) for page in range(1, attempts + 1)
                ]
            for feed, page, response in responses:
                data = (
                    {"content": response}
                    if feed == "bus_stops"
                    else {"body": dice.body(response)}
                )
                payloads.append(
                    {
                        "town_id": town,
                        "feed": feed,
                        "run_at": _START_TIME + timedelta(hours=hours),
                    }
                    | {
                        "page_no": page,
                        "http_status": dice.mostly(200, (None, 299, 300, 503), 0.1),
                    }
                    | data
                )
    return payloads


def _make_record_list(dice, factory):
    records = [dice.spoil(factory()) for _ in range(dice.randint(0, 7))]
    return dice.mostly(
        records, ([*records, None], [*records, "{}"], None, "[]", {}), 0.1
    )


def _make_show_page(dice, town):
    events = _make_record_list(
        dice, lambda: _make_show(dice, town, dice.randrange(200)) | {"price_max": 9.0}
    )
    page = {"total": dice.randint(3, 14), "after": dice.mostly("next", ("", None))}
    return dice.spoil(page) | {"events": events}


def _make_overpass_response(dice, town):
    def make_element():
        point = dict(zip(("lat", "lon"), dice.point(town)))
        keys = (
            "addr:street",
            "addr:city",
            "addr:postcode",
            "amenity",
            "phone",
            "contact:phone",
        )
        tags = {
            key: dice.choice((None, "", key))
            for key in dice.sample((*keys, "website"), 4)
        }
        tags["name"] = dice.choice(_EDGE_CASE_TEXTS)
        tags["capacity"] = dice.mostly(dice.number(1, 9), [40, 0])
        tags["wheelchair"] = dice.choice(("yes", "limited", "Yes", None))
        return {
            "id": dice.randrange(40),
            "center": dice.spoil(point),
            "tags": tags,
            **point,
        }

    return {"elements": _make_record_list(dice, make_element)}


def _make_geojson(dice, town):
    def make_feature():
        lat, lon = dice.point(town)
        coordinates = dice.mostly(
            [lon, lat], ([], [lon], [[lon, lat]], [str(lon), lat], None)
        )
        text_keys = (
            "nom",
            "name",
            "NOM",
            "Nom",
            "adresse",
            "ADRESSE",
            "gestionnaire",
            "GESTIONNAIRE",
        )
        other_keys = (
            "nb_places",
            "CAPACITE",
            "nb_pmr",
            "PMR",
            "tarif_h",
            "TARIF_H",
            "ouvert_24h",
        )
        properties = {
            key: dice.choice(_EDGE_CASE_TEXTS) for key in dice.sample(text_keys, 5)
        }
        for key in dice.sample((*other_keys, "H24", "recharge_electrique"), 6):
            properties[key] = dice.choice(_EDGE_CASE_JSON)
        return {"geometry": {"coordinates": coordinates}, "properties": properties}

    return {"features": _make_record_list(dice, make_feature)}


def _make_station_list(dice, town):
    def make_station():
        return {
            "number": dice.mostly(dice.randint(1, 5), (1234, 3.0, -4)),
            "name": dice.choice(_EDGE_CASE_TEXTS),
            "position": dice.spoil(dict(zip(("lat", "lng"), dice.point(town)))),
            "position.lat": 1,
            "bike_stands": dice.mostly(20, _EDGE_CASE_NUMBERS),
            "available_bikes": dice.mostly(dice.randint(0, 25), _EDGE_CASE_NUMBERS),
        }

    return _make_record_list(dice, make_station)


def build_zip_archive(members: dict[str, list[list] | bytes]) -> bytes:
    """Build a ZIP archive of CSV files, each given as a list of rows or as raw bytes."""
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            if not isinstance(content, bytes):
                csv_buffer = io.StringIO()
                csv.writer(csv_buffer).writerows(content)
                content = csv_buffer.getvalue().encode("utf-8-sig")
            archive.writestr(name, content)
    return zip_buffer.getvalue()


def _make_gtfs_archive(dice, town):
    header = ["stop_name", "stop_lat", "stop_lon", "stop_id", "wheelchair_boarding"]
    stops = [header[: dice.mostly(5, (3, 4))]]
    for _ in range(dice.randint(0, 8)):
        lat, lon = (
            dice.mostly(degrees, _EDGE_CASE_NUMBERS, 0.1)
            for degrees in dice.point(town)
        )
        row = [
            dice.choice(_EDGE_CASE_TEXTS),
            lat,
            lon,
            f"0{dice.randint(1, 6)}",
            dice.choice("012"),
        ]
        stops.append(dice.mostly(row, ([], row[:3], [*row, "extra"])))

    def make_table(first_col, second_col, first_values, second_values):
        rows = [
            [dice.choice(first_values), dice.choice(second_values)] for _ in range(8)
        ]
        return dice.mostly(
            [[first_col, second_col], *rows], (b"", b"trip_id\n\xff\xfe"), 0.1
        )

    members = {
        dice.mostly("stops.txt", ["export/stops.txt"], 0.1): dice.mostly(
            stops, [b"\xff"], 0.05
        ),
        "routes.txt": make_table(
            "route_id", "route_short_name", "pqr", ("", "7", "N1")
        ),
        dice.mostly("trips.txt", ["other.txt"], 0.1): make_table(
            "trip_id", "route_id", "abcde", "pqrs"
        ),
        "stop_times.txt": make_table(
            "trip_id", "stop_id", "abcdef", ("01", "02", "03", "3", "")
        ),
    }
    content = build_zip_archive(members)
    return dice.mostly(content, (None, b"", content[:60]), 0.1)


def _make_catalog(dice, town):
    def make_resource():
        keys = ("url", "latest", "original_url")
        urls = {key: dice.choice(("", f"https://data.example/{key}")) for key in keys}
        return urls | {
            "format": dice.choice(("GeoJSON", "json", " json", "GTFS", "csv", "x"))
        }

    return {"resources": _make_record_list(dice, make_resource)}


_RESPONSE_FACTORIES = {
    "venues": _make_overpass_response,
    "parkings": _make_geojson,
    "bike_stations": _make_station_list,
    "bus_stops": _make_gtfs_archive,
    "parking_catalog": _make_catalog,
    "transit_catalog": lambda dice, town: [_make_catalog(dice, town), 5][
        : dice.mostly(2, [0])
    ],
}


def _make_graph_file(dice):
    def make_node():
        return {
            "id": f"n{dice.randrange(40)}",
            "label": "Ignored",
            "name": dice.choice(_EDGE_CASE_TEXTS),
            "date_start": "soon",
            "lat": dice.choice((1, 2.5)),
            "capacity": dice.choice((0, 3, 3000000000)),
            "open_24h": dice.choice(_FLAGS),
            "lines": dice.choice(([], ["A", None], ["B", 2])),
        }

    def make_edge():
        endpoints = {
            end: f"n{dice.choice((1, dice.randrange(50)))}" for end in ("from", "to")
        }
        return endpoints | {"type": dice.choice(("NEAR", "AT"))}

    stem = dice.choice(("events", "venues", "bike_stations", "taxi_ranks", "BIG2été"))
    prefix, factory = dice.choice((("nodes", make_node), ("edges", make_edge)))
    unrelated_names = ("manifest.json", "nodes_events.json.bak", "Nodes_events.json")
    return {
        "town_id": dice.choice(_TOWN_IDS),
        "export_date": date(2025, 7, dice.choice((4, 11, 18))),
        "file_name": dice.mostly(f"{prefix}_{stem}.json", unrelated_names, 0.1),
        "body": dice.body(_make_record_list(dice, factory)),
    }


def _make_map_element(dice, n):
    def make_point():
        lat, lon = dice.point(dice.choice(_TOWN_IDS))
        return {"lat": dice.mostly(lat, (None, math.nan, 0.5, 50.0)), "lon": lon}

    tags = {
        "amenity": dice.choice(("theatre", "arts_centre", "cinema", "Theatre", None)),
        "building": dice.choice(("civic", "house")),
        "name": dice.choice(_EDGE_CASE_TEXTS),
    }
    return make_point() | {
        "element_id": n // 3,
        "kind": ("node", "way", "relation")[n % 3],
        "center": dice.mostly(make_point(), [None]),
        "tags": dice.mostly(dice.sample(list(tags.items()), 2), (None, [])),
    }


def _make_poll(dice, n):
    minutes = (
        10 * dice.randrange(3 * 24 * 6) if n % 2 else dice.randrange(600, 690) + 0.5
    )
    polled_at = _START_TIME + timedelta(
        minutes=minutes, microseconds=dice.mostly(0, (1, -1))
    )
    delay = timedelta(hours=dice.mostly(0, (2, 30)), microseconds=dice.choice((0, 1)))
    return {
        "poll_id": _FIRST_RECORD_NUMBER + n,
        "station_id": f"station{dice.randrange(18) if n % 2 else dice.randrange(3)}",
        "town_id": dice.choice(_TOWN_IDS),
        "polled_at": polled_at,
        "received_at": polled_at + delay,
        "bike_stands": dice.mostly(2, (None, 0, 5), 0.1),
        "available_bikes": dice.mostly(
            dice.choice((0, 0, 0, 1, 2, 2)), (None, -1, 9), 0.1
        ),
    }


def _make_request(dice):
    paths = (
        "/metrics",
        "/metrics/",
        "/Metrics",
        "/",
        "/events",
        "/events/",
        "/venues/1",
        "/docs/",
    )
    offset = timedelta(minutes=5 * dice.randint(-9, 9), seconds=dice.choice((0, 9)))
    duration = dice.choice((5.0, 25.0, 5000.0, dice.uniform(0, 6000)))
    return {
        "request_id": dice.choice(("0000000a", "0000000b")),
        "logged_at": _START_TIME + offset,
        "method": dice.choice(("GET", "POST")),
        "path": dice.mostly(dice.choice(paths), [f"/probe/{dice.random()}"], 0.05),
        "status_code": dice.choice((200, 499, 500, 599, 600, None)),
        "duration_ms": dice.mostly(duration, (None, math.nan, math.inf, -1.0)),
    }
