"""Grid-based spatial index for radius searches without enumerating pairs of locations.

Positions are converted to 3D Cartesian points, so the poles and the antimeridian need no special handling and a
great-circle radius becomes a chord length. Cities with the same coordinates form one *site*. Space is divided
into *cells* small enough that all sites in a cell are within range of each other. Each site has at most a few
dozen cells in range, regardless of density. Cells entirely within range can be processed as a unit; per-site
distance checks are needed only for cells that cross the radius boundary.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import join_lookup
from skyledger.runtime import materialize

EARTH_RADIUS_KM = 6371.0

AXES = ("x", "y", "z")

_INDEX_BITS = 20


@dataclass(frozen=True)
class SpatialIndex:
    """City locations and the candidate cells within range of each site.

    ``places`` holds each city's ``site``, ``cell`` and ``x``, ``y``, ``z`` coordinates. ``reach`` pairs each
    ``site`` and its coordinates (``from_x`` etc.) with every ``cell`` that may contain a site in range, including
    its own. Its ``whole`` column flags cells that are entirely within range.
    """

    places: DataFrame
    reach: DataFrame
    chord_km: float

    def in_reach(self) -> Column:
        """Return whether a point joined to a ``reach`` row is within the radius of that row's site."""
        return _within(
            [F.col(f"from_{axis}") - F.col(axis) for axis in AXES], self.chord_km
        )


def build_spatial_index(locations: DataFrame, radius_km: float) -> SpatialIndex:
    """Index ``locations``, which has one row per city, skipping rows with no ``latitude`` or ``longitude``."""
    if not 0.1 <= radius_km <= math.pi * EARTH_RADIUS_KM:
        raise ValueError(
            "the radius must lie between 100 metres and half the way around the Earth"
        )
    chord_km = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    coordinates = ["latitude", "longitude"]
    valid_locations = locations.select("location_id", *coordinates).dropna(
        subset=coordinates
    )

    cell_km = 0.999 * chord_km / math.sqrt(3)
    cell_id = _grid_id([F.floor(F.col(axis) / cell_km) for axis in AXES])
    points = (
        valid_locations.select(*coordinates)
        .distinct()
        .withColumns(_cartesian_coordinates())
    )
    sites = materialize(
        points.withColumns({"site": F.monotonically_increasing_id(), "cell": cell_id})
    )

    places = join_lookup(valid_locations, sites, coordinates).drop(*coordinates)
    return SpatialIndex(
        places, materialize(_find_cells_in_range(sites, chord_km)), chord_km
    )


def _cartesian_coordinates() -> dict[str, Column]:
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    return {
        "x": EARTH_RADIUS_KM * F.cos(latitude) * F.cos(longitude),
        "y": EARTH_RADIUS_KM * F.cos(latitude) * F.sin(longitude),
        "z": EARTH_RADIUS_KM * F.sin(latitude),
    }


def _grid_id(indexes: list[Column]) -> Column:
    return sum(
        F.shiftleft(index + (1 << _INDEX_BITS - 1), i * _INDEX_BITS)
        for i, index in enumerate(indexes)
    )


def _within(offsets: list[Column], chord_km: float) -> Column:
    return sum(offset * offset for offset in offsets) <= chord_km * chord_km


def _find_cells_in_range(sites: DataFrame, chord_km: float) -> DataFrame:
    """Pair each site with the cells whose sites' bounding box is in range; ``whole`` flags boxes entirely in range.

    Sites and cells are joined on the blocks of a coarser grid. Only a limited number of cells fit around a block,
    which bounds the number of candidates per site.
    """
    block_km = 4 * chord_km
    boxes = sites.groupBy("cell").agg(
        *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
    )
    for axis in AXES:
        first = (F.col(f"low_{axis}") - chord_km) / block_km
        last = (F.col(f"high_{axis}") + chord_km) / block_km
        boxes = boxes.withColumn(
            f"block_{axis}", F.explode(F.sequence(F.floor(first), F.floor(last)))
        )
    boxes = boxes.withColumn(
        "block", _grid_id([F.col(f"block_{axis}") for axis in AXES])
    )
    probes = sites.select(
        "site",
        *AXES,
        _grid_id([F.floor(F.col(a) / block_km) for a in AXES]).alias("block"),
    )

    below_min = [F.col(f"low_{axis}") - F.col(axis) for axis in AXES]
    above_max = [F.col(axis) - F.col(f"high_{axis}") for axis in AXES]
    nearest_offsets = [
        F.greatest(low, high, F.lit(0.0))
        for low, high in zip(below_min, above_max, strict=True)
    ]
    farthest_offsets = [
        F.least(low, high) for low, high in zip(below_min, above_max, strict=True)
    ]
    return (
        probes.join(boxes, "block")
        .filter(_within(nearest_offsets, chord_km))
        .select(
            "site", *AXES, "cell", _within(farthest_offsets, chord_km).alias("whole")
        )
        .withColumnsRenamed({axis: f"from_{axis}" for axis in AXES})
    )
