"""Festival domain definitions: datasets, node and edge sets, and default parameters."""

from dataclasses import dataclass
from datetime import date

DATASETS = ("shows", "venues", "parkings", "bike_stations", "bus_stops")
PLACE_DATASETS = ("venues", "parkings", "bike_stations", "bus_stops")

# Maps each point of interest (POI) type to its dataset.
POI_DATASETS = {
    "parking": "parkings",
    "bike_station": "bike_stations",
    "bus_stop": "bus_stops",
}

FESTIVAL_START = date(2026, 7, 5)
FESTIVAL_END = date(2026, 7, 26)

# Assumed walking radius and speed for visitors.
WALKING_RADIUS_M = 500.0
WALKING_M_PER_MINUTE = 80.0

# Known show categories and their expected frequency per 60 shows.
CATEGORY_WEIGHTS = {
    "Théâtre": 30,
    "Danse": 12,
    "Musique": 8,
    "Cirque & Arts de la rue": 5,
    "Performance": 5,
}


@dataclass(frozen=True)
class NodeSet:
    """A node label with its source dataset and the properties to include."""

    label: str
    stem: str
    dataset: str
    properties: tuple[str, ...]

    @property
    def name(self) -> str:
        return f"nodes_{self.stem}"


@dataclass(frozen=True)
class EdgeSet:
    """A directed edge type. Proximity edges also specify the target POI type."""

    type: str
    stem: str
    to_label: str
    poi_kind: str | None = None

    @property
    def name(self) -> str:
        return f"edges_{self.stem}"


# Node labels and edge types, with the stems used in their dataset and export file names.
NODE_SETS = (
    NodeSet(
        "Event",
        "events",
        "shows",
        (
            "title",
            "category",
            "date_start",
            "date_end",
            "price_min",
            "price_max",
            "pmr_accessible",
        ),
    ),
    NodeSet(
        "Venue",
        "venues",
        "venues",
        ("name", "address", "lat", "lon", "capacity", "pmr_accessible"),
    ),
    NodeSet(
        "Parking",
        "parkings",
        "parkings",
        ("name", "lat", "lon", "capacity", "hourly_rate", "open_24h"),
    ),
    NodeSet(
        "BikeStation",
        "bike_stations",
        "bike_stations",
        ("name", "lat", "lon", "available_bikes", "capacity"),
    ),
    NodeSet(
        "BusStop",
        "bus_stops",
        "bus_stops",
        ("name", "lat", "lon", "lines", "pmr_accessible"),
    ),
)

SHOW_EDGES = EdgeSet("EVENT_AT_VENUE", "event_at_venue", "Venue")
PROXIMITY_EDGES = (
    EdgeSet("VENUE_NEAR_PARKING", "venue_near_parking", "Parking", "parking"),
    EdgeSet(
        "VENUE_NEAR_BIKE_STATION", "venue_near_bike", "BikeStation", "bike_station"
    ),
    EdgeSet("VENUE_NEAR_BUS_STOP", "venue_near_bus", "BusStop", "bus_stop"),
)
EDGE_SETS = (SHOW_EDGES, *PROXIMITY_EDGES)
