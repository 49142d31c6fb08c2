"""Column functions for positions: packing and unpacking the location pair, grid cells, distances, arrival."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlake.functions.payload import is_json_number

EARTH_RADIUS_KM = 6371.0
MICRO = 1_000_000


def pack_location(lat: Column, lon: Column) -> Column:
    """The `[lat, lon]` pair as sent on the wire; NULL when either coordinate is missing."""
    return F.when(lat.isNotNull() & lon.isNotNull(), F.array(lat.cast("double"), lon.cast("double")))


def unpack_location(text: Column) -> tuple[Column, Column]:
    """Latitude and longitude from landed location text such as `[13.5,100.25]`.

    Each is the array's first or second element when that element is a JSON number, else NULL. Text that is
    not a JSON array (for instance `13.1,100.2`) gives two NULLs. Values keep full double precision.
    """
    items = F.from_json(text, "array<variant>")

    def element(i: int) -> Column:
        item = F.get(items, i)
        return F.when(is_json_number(item), F.try_variant_get(item, "$", "double"))

    return element(0), element(1)


def grid_cell(degrees: Column, cells_per_degree: int = 10) -> Column:
    """Index of the grid cell holding a coordinate: floor(degrees × cells_per_degree); NULL for numbers far beyond
    any coordinate."""
    return F.floor(degrees * F.lit(cells_per_degree)).try_cast("int")


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees; NULL if any of these is."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(F.when(a > 1, 1.0).otherwise(a)))


def to_micro(degrees: Column) -> Column:
    """Degrees to integer millionths of a degree, rounded."""
    return F.round(degrees * F.lit(MICRO)).cast("long")


def has_arrived(lat: Column, lon: Column, o_lat: Column, o_lon: Column, d_lat: Column, d_lon: Column) -> Column:
    """Whether a position has reached or passed the destination on both axes, for any heading.

    The test is the quadrant beyond the destination seen from the origin: (pos − dest) × sign(dest − origin) ≥ 0
    on each axis, equality counting. An unknown position is not an arrival.
    """
    on_lat = (lat - d_lat) * F.signum(d_lat - o_lat) >= 0
    on_lon = (lon - d_lon) * F.signum(d_lon - o_lon) >= 0
    return F.coalesce(on_lat & on_lon, F.lit(False))


def route_step(o_lat: Column, o_lon: Column, d_lat: Column, d_lon: Column, n_steps: Column) -> tuple[Column, Column]:
    """Per-step movement in degrees of a straight route split into `n_steps` equal steps."""
    return (d_lat - o_lat) / n_steps, (d_lon - o_lon) / n_steps
