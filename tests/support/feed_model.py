"""Plain Python reference implementation of feed validation and normalisation."""

import csv
import io
import json
import math
import re
import zipfile
from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime, time

from placegraph import schemas
from placegraph.domain import DATASETS

_LIST_KEYS = {"shows": "events", "venues": "elements", "parkings": "features"}


@dataclass
class Batch:
    town_id: int
    feed: str
    run_at: datetime
    records: list | None
    content: bytes | None = None

    @property
    def verdict(self) -> str:
        if self.records is None:
            return "failed"
        if not self.records:
            return "empty"
        return (
            "ok"
            if all(isinstance(record, dict) for record in self.records)
            else "non_object"
        )


def parse_response(payload: dict):
    """Parse a payload's JSON body, returning None for a non-2xx status or invalid JSON."""
    try:
        return (
            json.loads(payload["body"]) if payload["http_status"] // 100 == 2 else None
        )
    except (TypeError, ValueError):
        return None


def get_list_field(value, key: str) -> list | None:
    entries = value.get(key) if isinstance(value, dict) else False
    return [] if entries is None else entries if isinstance(entries, list) else None


def read_csv_member(content: bytes | None, name: str) -> list[dict] | None:
    try:
        text = zipfile.ZipFile(io.BytesIO(content)).read(name).decode("utf-8-sig")
    except (zipfile.BadZipFile, KeyError, UnicodeDecodeError):
        return None
    reader = csv.DictReader(io.StringIO(text, newline=""), restval="")
    return [defaultdict(str, row) for row in reader]


def extract_records(payload: dict) -> list | None:
    if payload["feed"] == "bus_stops":
        is_success = (payload["http_status"] or 0) // 100 == 2
        return read_csv_member(payload["content"], "stops.txt") if is_success else None
    value = parse_response(payload)
    if payload["feed"] == "bike_stations":
        return value if isinstance(value, list) else None
    return get_list_field(value, _LIST_KEYS[payload["feed"]])


def build_batches(payloads: list[dict]) -> list[Batch]:
    """Group payloads into batches of records, sorted by town, feed and run time."""
    pages_by_batch = defaultdict(dict)
    for payload in sorted(payloads, key=lambda row: row["payload_id"]):
        if payload["feed"] in DATASETS:
            page = payload["page_no"] if payload["feed"] == "shows" else 0
            pages_by_batch[payload["town_id"], payload["feed"], payload["run_at"]][
                page
            ] = payload
    return [
        Batch(
            *key,
            _read_pages([pages[n] for n in sorted(pages)]),
            pages[min(pages)]["content"],
        )
        for key, pages in sorted(pages_by_batch.items())
    ]


def _read_pages(pages: list[dict]) -> list | None:
    records = []
    for payload in pages:
        if (page_records := extract_records(payload)) is None:
            return None
        records += page_records
        page = _as_dict(parse_response(payload))
        total = _as_json_number(page.get("total")) or 0
        if page.get("after") in (None, "", [], {}) or len(records) >= total:
            break
    return records


def normalise_batch(batch: Batch, towns: list[dict]) -> list[dict]:
    """Return a batch's normalised live rows, or an empty list if its verdict is not "ok"."""
    town = next((town for town in towns if town["town_id"] == batch.town_id), {})
    snapshot = {"town_id": batch.town_id, "snapshot_date": batch.run_at.date()}
    normalised = (
        (position, _NORMALISERS[batch.feed](record, position, town | snapshot))
        for position, record in enumerate(
            batch.records if batch.verdict == "ok" else [], 1
        )
    )
    return [
        snapshot | {"position": position} | row for position, row in normalised if row
    ]


def _as_dict(value) -> dict:
    return value if isinstance(value, dict) else {}


def _as_text(value) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


def _as_json_number(value) -> float | None:
    return float(value) if type(value) in (int, float) else None


def _parse_float(value) -> float | None:
    decimal = re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", _as_text(value), re.ASCII
    )
    return float(decimal[0]) if decimal and math.isfinite(float(decimal[0])) else None


def _parse_int(value) -> int | None:
    number = _parse_float(value)
    return (
        int(number) if number is not None and -(2**31) <= int(number) < 2**31 else None
    )


def _normalise_show(record, position, town):
    def read_field(name, data_type):
        raw = record.get(name)
        return (
            _as_text(raw)
            if data_type == "string"
            else raw if type(raw) is bool else None
        )

    return {
        name: read_field(name, data_type)
        for name, data_type in schemas.RAW["shows"].items()
    }


def _normalise_venue(record, position, town):
    tags = {
        key: value
        for key, value in _as_dict(record.get("tags")).items()
        if value is not None
    }
    centre = _as_dict(record.get("center"))
    row = {
        axis: _as_json_number(record.get(axis)) or _as_json_number(centre.get(axis))
        for axis in ("lat", "lon")
    }
    row |= {
        "id": _as_text(record.get("id")),
        "name": tags.get("name", "").strip() or None,
    }
    if None in row.values():
        return None
    defaults = {
        "address": ("addr:street", ""),
        "city": ("addr:city", town.get("name")),
        "postal_code": ("addr:postcode", town.get("postal_code")),
        "type": ("amenity", "theatre"),
    }
    return (
        row
        | {column: tags.get(*source) for column, source in defaults.items()}
        | {
            key: tags.get(key) or tags.get(f"contact:{key}")
            for key in ("phone", "website")
        }
        | {"id": f"osm_{row['id']}", "capacity": _parse_int(tags.get("capacity") or 0)}
        | {
            "pmr_accessible": tags.get("wheelchair") in {"yes", "limited"},
            "pmr_spots": 0,
        }
    )


def _normalise_parking(record, position, town):
    column_specs = {
        "name": (_as_text, "", "nom name NOM"),
        "address": (_as_text, "", "adresse ADRESSE"),
        "operator": (_as_text, "", "gestionnaire GESTIONNAIRE"),
        "capacity": (_parse_int, 0, "nb_places CAPACITE"),
        "pmr_spots": (_parse_int, 0, "nb_pmr PMR"),
        "hourly_rate_eur": (_parse_float, 0, "tarif_h TARIF_H"),
        "open_24h": (bool, False, "ouvert_24h H24"),
        "electric_charging": (bool, False, "recharge_electrique"),
    }
    properties = _as_dict(record.get("properties"))
    row = {
        column: parse(next(filter(None, map(properties.get, keys.split())), default))
        for column, (parse, default, keys) in column_specs.items()
    }
    point = [*(get_list_field(record.get("geometry"), "coordinates") or []), None, None]
    row["lon"], row["lat"] = map(_as_json_number, point[:2])
    return row | {"id": f"parking_{town['town_id']}_{position:02}"}


def _normalise_bike_station(record, position, town):
    fields = {key: value for key, value in record.items() if value is not None}
    number = fields["number"] if type(fields.get("number")) is int else position
    stands, bikes = (
        _parse_int(fields.get(key, 0)) for key in ("bike_stands", "available_bikes")
    )
    lat, lon = (
        _as_json_number(_as_dict(fields.get("position")).get(key))
        for key in ("lat", "lng")
    )
    return {
        "id": f"velo_{town['town_id']}_{number:02}",
        "name": _as_text(fields.get("name", "")),
        "lat": lat,
        "lon": lon,
        "capacity": stands,
        "available_bikes": bikes,
        "available_docks": (
            None if None in (stands, bikes) else _parse_int(stands - bikes)
        ),
        "pmr_accessible": False,
        "network": town.get("bike_network"),
    }


def _normalise_bus_stop(record, position, town):
    point = {axis: _parse_float(record[f"stop_{axis}"] or 0) for axis in ("lat", "lon")}
    if "name" not in town or None in point.values():
        return None
    if not all(
        town[f"{axis}_min"] <= point[axis] <= town[f"{axis}_max"] for axis in point
    ):
        return None
    return point | {
        "id": f"bus_{town['town_id']}_{record['stop_id']}",
        "name": record["stop_name"].strip(),
        "lines": [],
        "pmr_accessible": record["wheelchair_boarding"] == "1",
        "shelter": False,
        "real_time_display": False,
    }


def find_stop_issue(record: dict, town: dict, seen_ids: set) -> str | None:
    if None in (_parse_float(record[name] or 0) for name in ("stop_lat", "stop_lon")):
        return "bad_coordinates"
    if not _normalise_bus_stop(record, 0, town):
        return "outside_town"
    return "repeated_id" if record["stop_id"] in seen_ids else None


def extract_departures(batch: Batch):
    """Yield (stop ID, departure time, trip ID) from a GTFS archive, skipping each trip's last stop."""
    stop_times = read_csv_member(batch.content, "stop_times.txt") or []
    max_seq = {}
    sequenced_rows = [(_parse_int(row["stop_sequence"]), row) for row in stop_times]
    sequenced_rows = [(seq, row) for seq, row in sequenced_rows if seq is not None]
    for seq, row in sequenced_rows:
        max_seq[row["trip_id"]] = max(seq, max_seq.get(row["trip_id"], seq))
    for seq, row in sequenced_rows:
        time_match = re.fullmatch(
            r"(\d\d?):([0-5]\d):([0-5]\d)", row["departure_time"], re.ASCII
        )
        if time_match and seq < max_seq[row["trip_id"]]:
            departure_time = time(
                int(time_match[1]) % 24, int(time_match[2]), int(time_match[3])
            )
            yield f"bus_{batch.town_id}_{row['stop_id']}", departure_time, row[
                "trip_id"
            ]


_NORMALISERS = dict(
    zip(
        DATASETS,
        (
            _normalise_show,
            _normalise_venue,
            _normalise_parking,
            _normalise_bike_station,
            _normalise_bus_stop,
        ),
    )
)
