"""Declared schemas of every stored table, as column names mapped to Spark SQL types.

The package never infers schemas: inference requires an extra pass over the data, and a single
unexpected value can change a column's type.
"""

from collections.abc import Mapping

from placegraph.domain import EDGE_SETS, NODE_SETS

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def to_struct_ddl(schema: Schema) -> str:
    """Return the DDL type for a struct with this schema."""
    return f"struct<{to_ddl(schema)}>"


def to_array_ddl(schema: Schema) -> str:
    """Return the DDL type for an array of structs with this schema."""
    return f"array<{to_struct_ddl(schema)}>"


# Raw records. Counts and prices remain strings, as delivered, until cleaning casts them.
RAW: Mapping[str, Schema] = {
    "shows": {
        "id": "string",
        "external_id": "string",
        "title": "string",
        "description": "string",
        "category": "string",
        "venue_id": "string",
        "date_start": "string",
        "date_end": "string",
        "time_start": "string",
        "duration_minutes": "string",
        "price_min": "string",
        "price_max": "string",
        "remaining_seats": "string",
        "language": "string",
        "pmr_accessible": "boolean",
        "surtitled": "boolean",
    },
    "venues": {
        "id": "string",
        "name": "string",
        "address": "string",
        "city": "string",
        "postal_code": "string",
        "lat": "double",
        "lon": "double",
        "type": "string",
        "capacity": "string",
        "pmr_accessible": "boolean",
        "pmr_spots": "string",
        "phone": "string",
        "website": "string",
    },
    "parkings": {
        "id": "string",
        "name": "string",
        "address": "string",
        "lat": "double",
        "lon": "double",
        "capacity": "string",
        "pmr_spots": "bigint",
        "hourly_rate_eur": "string",
        "hourly_rate": "string",
        "open_24h": "boolean",
        "operator": "string",
        "electric_charging": "boolean",
        "type": "string",
    },
    "bike_stations": {
        "id": "string",
        "name": "string",
        "lat": "double",
        "lon": "double",
        "capacity": "string",
        "available_bikes": "string",
        "available_docks": "string",
        "pmr_accessible": "boolean",
        "network": "string",
    },
    "bus_stops": {
        "id": "string",
        "name": "string",
        "lat": "double",
        "lon": "double",
        "lines": "array<string>",
        "pmr_accessible": "boolean",
        "shelter": "boolean",
        "real_time_display": "boolean",
    },
}

SNAPSHOT: Schema = {"town_id": "bigint", "snapshot_date": "date"}

INPUTS: Mapping[str, Schema] = {
    "towns": {
        "town_id": "bigint",
        "name": "string",
        "postal_code": "string",
        "bike_network": "string",
        "lat_min": "double",
        "lat_max": "double",
        "lon_min": "double",
        "lon_max": "double",
    },
    "feed_payloads": {
        "payload_id": "bigint",
        "town_id": "bigint",
        "feed": "string",
        "run_at": "timestamp",
        "page_no": "int",
        "http_status": "int",
        "body": "string",
        "content": "binary",
    },
    "graph_files": {
        "file_id": "bigint",
        "town_id": "bigint",
        "export_date": "date",
        "file_name": "string",
        "body": "string",
    },
    "map_elements": {
        "element_id": "bigint",
        "kind": "string",
        "lat": "double",
        "lon": "double",
        "center": "struct<lat: double, lon: double>",
        "tags": "map<string, string>",
    },
    "station_polls": {
        "poll_id": "bigint",
        "station_id": "string",
        "town_id": "bigint",
        "polled_at": "timestamp",
        "received_at": "timestamp",
        "bike_stands": "int",
        "available_bikes": "int",
    },
    "api_requests": {
        "request_id": "string",
        "logged_at": "timestamp",
        "method": "string",
        "path": "string",
        "status_code": "int",
        "duration_ms": "double",
    },
    "street_junctions": {
        "junction_id": "bigint",
        "town_id": "bigint",
        "lat": "double",
        "lon": "double",
    },
    "street_segments": {
        "segment_id": "bigint",
        "from_junction": "bigint",
        "to_junction": "bigint",
        "length_m": "double",
        "highway": "string",
    },
    "visitors": {
        "visitor_id": "bigint",
        "town_id": "bigint",
        "tastes": "array<string>",
        "budget": "double",
        "travel_mode": "string",
        "step_free": "boolean",
    },
    **{
        f"bronze_{dataset}": {"record_no": "bigint", **SNAPSHOT, **fields}
        for dataset, fields in RAW.items()
    },
}

# Snapshots written by ingestion. `position` orders the records within a snapshot.
BRONZE: Mapping[str, Schema] = {
    dataset: {**SNAPSHOT, "position": "bigint", **fields}
    for dataset, fields in RAW.items()
}

# Column types of live snapshots after normalisation. Fallback rows may contain arbitrary strings
# instead, plus two parking fields that no live feed provides.
_NORMALISED_NUMERIC_TYPES = {
    "capacity": "int",
    "pmr_spots": "int",
    "available_bikes": "int",
    "available_docks": "int",
    "hourly_rate_eur": "double",
    "position": "int",
}
NORMALISED: Mapping[str, Schema] = {
    dataset: {
        name: _NORMALISED_NUMERIC_TYPES.get(name, data_type)
        for name, data_type in fields.items()
        if dataset != "parkings" or name not in ("hourly_rate", "type")
    }
    for dataset, fields in BRONZE.items()
}

SILVER: Mapping[str, Schema] = {
    "shows": {
        "id": "string",
        "town_id": "bigint",
        "external_id": "string",
        "title": "string",
        "category": "string",
        "venue_id": "string",
        "date_start": "date",
        "date_end": "date",
        "time_start": "string",
        "duration_minutes": "int",
        "price_min": "double",
        "price_max": "double",
        "remaining_seats": "int",
        "language": "string",
        "pmr_accessible": "boolean",
        "surtitled": "boolean",
    },
    "venues": {
        "id": "string",
        "town_id": "bigint",
        "name": "string",
        "address": "string",
        "city": "string",
        "postal_code": "string",
        "lat": "double",
        "lon": "double",
        "type": "string",
        "capacity": "int",
        "pmr_accessible": "boolean",
        "pmr_spots": "int",
        "phone": "string",
        "website": "string",
    },
    "parkings": {
        "id": "string",
        "town_id": "bigint",
        "name": "string",
        "lat": "double",
        "lon": "double",
        "capacity": "int",
        "hourly_rate": "double",
        "open_24h": "boolean",
        "pmr_spots": "bigint",
        "type": "string",
    },
    "bike_stations": {
        "id": "string",
        "town_id": "bigint",
        "name": "string",
        "lat": "double",
        "lon": "double",
        "capacity": "int",
        "available_bikes": "int",
        "available_docks": "int",
        "network": "string",
        "pmr_accessible": "boolean",
    },
    "bus_stops": {
        "id": "string",
        "town_id": "bigint",
        "name": "string",
        "lat": "double",
        "lon": "double",
        "lines": "array<string>",
        "pmr_accessible": "boolean",
        "shelter": "boolean",
        "real_time_display": "boolean",
    },
}

# The venue fields that enrichment adds to shows, each as `venue_<field>`.
VENUE_DETAILS: Schema = {
    field: SILVER["venues"][field]
    for field in ("name", "address", "lat", "lon", "pmr_accessible", "capacity")
}
_VENUE_COLUMNS = {
    f"venue_{field}": data_type for field, data_type in VENUE_DETAILS.items()
}

STREET_COMPONENT: Schema = {
    "component_id": "bigint",
    "component_junctions": "bigint",
    "component_length_m": "double",
}

GOLD: Mapping[str, Schema] = {
    "walkable_junctions": {**INPUTS["street_junctions"], **STREET_COMPONENT},
    "walkable_segments": {**INPUTS["street_segments"], **STREET_COMPONENT},
    "shows_enriched": {**SILVER["shows"], **_VENUE_COLUMNS},
    "shows_enriched_live": {
        **SILVER["shows"],
        "snapshot_date": "date",
        **_VENUE_COLUMNS,
    },
    "shows_enriched_by_date": {
        "snapshot_date": "date",
        "id": "string",
        "title": "string",
        "venue_id": "string",
        "venue_version": "int",
        **_VENUE_COLUMNS,
    },
    "venue_history": {
        "id": "string",
        "version": "int",
        "valid_from": "date",
        "valid_to": "date",
        **VENUE_DETAILS,
    },
}

NODE_PROPERTIES: Schema = {
    field: SILVER[node_set.dataset][field]
    for node_set in NODE_SETS
    for field in node_set.properties
}
NODES: Schema = {"label": "string", "id": "string", **NODE_PROPERTIES}
EDGES: Schema = {"from_id": "string", "to_id": "string", "type": "string"}

# Nodes imported from export files. Their dates are unvalidated, so they remain strings.
IMPORTED_NODES: Schema = {**NODES, "date_start": "string", "date_end": "string"}

# The nine JSON datasets of the property graph.
GRAPH: Mapping[str, Schema] = {
    **{
        node_set.name: {
            field: NODES[field] for field in ("id", "label", *node_set.properties)
        }
        for node_set in NODE_SETS
    },
    **{
        edge_set.name: {"from": "string", "to": "string", "type": "string"}
        for edge_set in EDGE_SETS
    },
}
