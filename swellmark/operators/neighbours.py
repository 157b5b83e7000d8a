"""Exact neighbour searches on station home positions, without a cross join.

Positions are mapped to the unit sphere and indexed in a grid of cubic cells. Euclidean distance orders
pairs the same way as great-circle distance, and the poles and the antimeridian need no special handling.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swellmark.functions.geometry import chord_length, distance_km, unit_vector
from swellmark.operators.components import component_roots
from swellmark.operators.ordered import top_n_per_group
from swellmark.workspace import materialize

AXES = ("x", "y", "z")
COORDINATE_COLUMNS = ["latitude", "longitude"]
# Cell size halves at each level: level 0 covers the globe with one cell, and the last has centimetre-scale cells.
N_GRID_LEVELS = 32
# Added to every search radius to allow for floating-point error.
DISTANCE_TOLERANCE = 1e-12
LINK_KM = 150.0
TILE_SIZE = 1000


def find_nearest_neighbours(home_positions: DataFrame, k: int = 3) -> DataFrame:
    """Find each station's ``k`` nearest neighbours at any distance, breaking ties by ascending name.

    The smallest cell containing a station and ``k`` others gives an upper bound on the search radius,
    and only cells within that radius are searched. Few stations can share such a cell, so the cost
    stays linear in both dense and sparse regions.
    """
    # Co-located stations share one search, and only the first k + 1 by name can be selected as neighbours.
    grid_index = (
        top_n_per_group(home_positions, COORDINATE_COLUMNS, ["station"], k + 1)
        .withColumns(unit_vector(F.col("latitude"), F.col("longitude")))
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(N_GRID_LEVELS - 1))))
        .withColumn("cell", _grid_cell(_cell_size()))
    )
    bbox_diagonal = F.sqrt(sum((F.max(axis) - F.min(axis)) ** 2 for axis in AXES))
    bounding_cells = (
        grid_index.groupBy("level", "cell")
        .agg(F.count("*").alias("n_stations"), bbox_diagonal.alias("reach"))
        .filter((F.col("n_stations") > k) | (F.col("level") == 0))
    )
    probes = (
        grid_index.join(bounding_cells, ["level", "cell"])
        .groupBy(*COORDINATE_COLUMNS, *AXES)
        .agg(F.max("level").alias("level"), F.min("reach").alias("reach"))
        .select(
            *COORDINATE_COLUMNS,
            "level",
            _explode_cells_in_radius(F.col("reach"), _cell_size()).alias("cell")
        )
    )
    targets = grid_index.select(
        "level",
        "cell",
        F.col("station").alias("neighbour"),
        F.struct(*COORDINATE_COLUMNS).alias("there"),
    )
    distance = distance_km(
        F.col("latitude"),
        F.col("longitude"),
        F.col("there.latitude"),
        F.col("there.longitude"),
    )
    candidates = probes.join(targets, ["level", "cell"]).select(
        *COORDINATE_COLUMNS, "neighbour", distance.alias("distance_km")
    )

    order_by = ["distance_km", "neighbour"]
    site_neighbours = top_n_per_group(candidates, COORDINATE_COLUMNS, order_by, k + 1)
    neighbours = home_positions.join(site_neighbours, COORDINATE_COLUMNS).filter(
        F.col("station") != F.col("neighbour")
    )
    return top_n_per_group(neighbours, ["station"], order_by, k).select(
        "station", "place", "neighbour", "distance_km"
    )


def find_connected_components(
    home_positions: DataFrame, link_km: float = LINK_KM, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find the connected components formed by linking stations within ``link_km``, and count each station's links.

    Cells are small enough that all stations in a cell are linked, so components are computed on the
    graph of cells, whose size is bounded by the Earth's surface area.
    """
    links = materialize(_count_links(home_positions, chord_length(link_km), tile_size))
    cell = F.col("cell").cast("string")
    other_cell = F.col("other_cell").cast("string")
    roots = component_roots(
        links.select(cell.alias("a"), other_cell.alias("b")).distinct()
    )
    stations = (
        links.groupBy("station", cell.alias("node"))
        .agg((F.sum("n_within") - 1).alias("n_links"))
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    components = stations.groupBy("root").agg(
        F.min("station").alias("group_name"), F.count("*").alias("group_size")
    )
    return stations.join(components, "root").select(
        "station", "group_name", "group_size", "n_links"
    )


def _count_links(home_positions: DataFrame, radius: float, tile_size: int) -> DataFrame:
    """For each station and its ``cell``, count the stations within ``radius`` in each ``other_cell``.

    Cells whose bounding box is entirely inside or outside the radius need no pairwise comparison.
    The rest are searched tile by tile, and tasks emit only counts, never station pairs.
    """
    cell_size = F.lit(radius / math.sqrt(3) * (1 - 1e-6))
    points = home_positions.withColumns(
        unit_vector(F.col("latitude"), F.col("longitude"))
    ).withColumn("cell", _grid_cell(cell_size))
    other_points = points.withColumnRenamed("cell", "other_cell")
    cell_stats = other_points.groupBy("other_cell").agg(
        F.count("*").alias("n_within"),
        F.ceil(F.count("*") / tile_size).alias("n_tiles"),
        F.struct(*[F.min(axis).alias(axis) for axis in AXES]).alias("low"),
        F.struct(*[F.max(axis).alias(axis) for axis in AXES]).alias("high"),
    )
    tiles = (
        other_points.join(cell_stats, "other_cell")
        .groupBy("other_cell", F.pmod(F.xxhash64("station"), "n_tiles").alias("tile"))
        .agg(F.collect_list(F.struct(*AXES)).alias("members"))
    )

    def is_in_radius(offsets: Iterable[Column]) -> Column:
        return sum(offset**2 for offset in offsets) <= radius**2

    bbox_offsets = [
        (F.col("low")[axis] - F.col(axis), F.col(axis) - F.col("high")[axis])
        for axis in AXES
    ]
    partly_in_radius = is_in_radius(
        F.greatest(*axis_offsets, F.lit(0.0)) for axis_offsets in bbox_offsets
    )
    fully_in_radius = is_in_radius(
        F.least(*axis_offsets) for axis_offsets in bbox_offsets
    )
    linked_points = F.filter(
        "members",
        lambda point: is_in_radius(point[axis] - F.col(axis) for axis in AXES),
    )

    candidates = points.withColumn(
        "other_cell", _explode_cells_in_radius(F.lit(radius), cell_size)
    ).join(cell_stats, "other_cell")
    boundary_counts = (
        candidates.filter(partly_in_radius & ~fully_in_radius)
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)))
        .join(tiles, ["other_cell", "tile"])
        .withColumn("n_within", F.size(linked_points))
    )
    return (
        candidates.filter(fully_in_radius)
        .unionByName(boundary_counts.select(candidates.columns))
        .groupBy("station", "cell", "other_cell")
        .agg(F.sum("n_within").alias("n_within"))
        .filter(F.col("n_within") > 0)
    )


def _cell_size() -> Column:
    return F.pow(0.5, F.col("level") - 2)


def _axis_index(coordinate: Column, cell_size: Column) -> Column:
    return F.floor((coordinate + 2) / cell_size)


def _grid_cell(cell_size: Column) -> Column:
    return F.array(*[_axis_index(F.col(axis), cell_size) for axis in AXES])


def _explode_cells_in_radius(radius: Column, cell_size: Column) -> Column:
    """Explode each row into the grid cells that cover all points within ``radius`` of its position."""
    xs, ys, zs = (
        F.sequence(
            _axis_index(F.col(axis) - radius - DISTANCE_TOLERANCE, cell_size),
            _axis_index(F.col(axis) + radius + DISTANCE_TOLERANCE, cell_size),
        )
        for axis in AXES
    )

    def build_plane_cells(x: Column) -> Column:
        return F.flatten(
            F.transform(ys, lambda y: F.transform(zs, lambda z: F.array(x, y, z)))
        )

    return F.explode(F.flatten(F.transform(xs, build_plane_cells)))
