"""Exact geospatial neighbour searches that stay fast in dense areas.

Points with identical coordinates are aggregated into one *site*. Sites are indexed in a 3D
Cartesian grid, which avoids special cases at the poles and the antimeridian, and each query site
probes the cells within its search radius. Only sparse cells are compared site by site. A dense cell
is tested by its bounding box and is pruned, accepted in full, or subdivided and searched again.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokelake.functions.geo import EARTH_RADIUS_METRES, distance_metres, to_cartesian
from spokelake.operators.components import connected_components
from spokelake.operators.frames import repartition_across_cores, union_all
from spokelake.operators.lookup import LookupTable
from spokelake.operators.ranks import top_per_key
from spokelake.workspace import materialize

MAX_SITES_PER_LEAF = 48

_AXES = ("x", "y", "z")
_POSITION_COLUMNS = ["latitude", "longitude"]
_SPLITS_PER_AXIS = 3
# Well above coordinate rounding error, so bounding box tests never decide borderline cases.
_TOLERANCE_METRES = 1e-6


def nearest_neighbours(points: DataFrame, k: int, radius_metres: float) -> DataFrame:
    """Return each point's ``k`` nearest neighbours within the radius, breaking ties by smaller id.

    ``points`` has a unique ``id``, ``latitude`` and ``longitude``. The result has ``id``, ``rank``,
    ``neighbour`` and ``metres``.
    """
    limit = k + 1  # Each point also matches itself.
    lowest_id_points = top_per_key(points, _POSITION_COLUMNS, ["id"], limit, "place")
    sites = _aggregate_sites(lowest_id_points, F.collect_list("id").alias("ids"))

    def prune_distant_cells(probes: DataFrame) -> DataFrame:
        kth_distance_bound = F.min(F.when(F.col("weight") >= limit, F.col("farthest")))
        bound = F.coalesce(
            kth_distance_bound.over(Window.partitionBy("visitor.site")),
            F.col("nearest"),
        )
        bounded = probes.withColumn("bound", bound + _TOLERANCE_METRES)
        return bounded.filter(F.col("nearest") <= F.col("bound"))

    pairs, _ = _search(sites, radius_metres, F.lit(False), prune_distant_cells)
    candidates = pairs.select(
        *_query_position_columns(), "metres", F.explode("ids").alias("neighbour")
    )
    closest = top_per_key(
        candidates, _POSITION_COLUMNS, ["metres", "neighbour"], limit, "place"
    )
    neighbour_lists = closest.groupBy(*_POSITION_COLUMNS).agg(
        F.array_sort(F.collect_list(F.struct("metres", "neighbour"))).alias("found")
    )
    neighbours = F.slice(
        F.filter("found", lambda entry: entry["neighbour"] != F.col("id")), 1, k
    )
    ranked = (
        LookupTable.of(neighbour_lists)
        .join(points, _POSITION_COLUMNS, "inner")
        .select("id", F.posexplode(neighbours))
    )
    return ranked.select(
        "id", (F.col("pos") + 1).alias("rank"), "col.neighbour", "col.metres"
    )


def single_linkage_clusters(points: DataFrame, radius_metres: float) -> DataFrame:
    """Cluster points that are connected by a chain of hops, each no longer than the radius.

    ``points`` has a unique ``id``, ``latitude`` and ``longitude``. The result has ``id``,
    ``cluster`` (its smallest id), ``size``, and ``links``: the number of other points in the radius.
    """
    sites = _aggregate_sites(points)
    # All sites in a compact cell are linked to each other, so one site can represent the cell.
    inner_radius = _chord_length(radius_metres) - _TOLERANCE_METRES
    is_compact = F.col("diagonal") <= inner_radius
    pairs, accepted_cells = _search(
        sites, radius_metres, is_compact & (F.col("farthest") <= inner_radius)
    )
    target = F.when(is_compact, F.col("leader")).otherwise(F.col("site"))
    edges = materialize(
        union_all([pairs, accepted_cells])
        .groupBy(F.col("visitor.site").alias("src"), target.alias("dst"))
        .agg(F.sum("weight").alias("weight"))
    )

    components = connected_components(edges).withColumnRenamed("node", "site")
    neighbour_counts = edges.groupBy(F.col("src").alias("site")).agg(
        (F.sum("weight") - 1).alias("links")
    )
    labelled = LookupTable.of(
        sites.join(neighbour_counts, "site")
        .join(components, "site", "left")
        .select(
            *_POSITION_COLUMNS,
            "weight",
            "links",
            F.coalesce("component", "site").alias("cluster"),
        )
    )
    cluster_sizes = labelled.derive(
        lambda df: df.groupBy("cluster").agg(F.sum("weight").alias("size"))
    )
    clustered = cluster_sizes.join(
        labelled.join(points, _POSITION_COLUMNS, "inner"), "cluster", "inner"
    )
    return clustered.select("id", "cluster", "size", "links")


def _aggregate_sites(points: DataFrame, *aggregates: Column) -> DataFrame:
    sites = points.groupBy(*_POSITION_COLUMNS).agg(
        F.min("id").alias("site"), F.count("*").alias("weight"), *aggregates
    )
    return materialize(sites.withColumns(to_cartesian(tuple(_POSITION_COLUMNS))))


def _chord_length(metres: float) -> float:
    """Convert a great-circle distance to the corresponding straight-line distance."""
    return (
        2
        * EARTH_RADIUS_METRES
        * math.sin(min(metres / EARTH_RADIUS_METRES, math.pi) / 2)
    )


def _query_position_columns() -> list[Column]:
    return [F.col("visitor")[name].alias(name) for name in _POSITION_COLUMNS]


def _search(
    sites: DataFrame,
    radius_metres: float,
    accept_cell: Column,
    prune: Callable[[DataFrame], DataFrame] = lambda probes: probes,
) -> tuple[DataFrame, DataFrame]:
    """Return each query site's (``visitor``) matches in the radius: single sites and whole cells.

    A probe pairs a query site with a cell. It has the ``nearest`` and ``farthest`` distance to the
    cell's bounding box, and the cell's ``diagonal``, ``weight`` and smallest site id (``leader``).
    Using these columns, ``accept_cell`` selects the cells to accept without expanding them, and
    ``prune`` may drop probes at every level.
    """
    search_radius = _chord_length(radius_metres) + _TOLERANCE_METRES
    # Cells are wider than a query's search box, so the box's corners hit every cell it overlaps.
    cell_size = 2 * search_radius + _TOLERANCE_METRES

    def grid_cell(*offsets: float) -> Column:
        shifted = [F.col(axis) + offset for axis, offset in zip(_AXES, offsets)]
        return F.array(*[F.floor(coordinate / cell_size) for coordinate in shifted])

    corner_cells = F.array_distinct(
        F.array(
            *[
                grid_cell(*corner)
                for corner in product((-search_radius, search_radius), repeat=3)
            ]
        )
    )
    query_site = F.struct("site", *_POSITION_COLUMNS, *_AXES).alias("visitor")
    queries = sites.select(query_site, F.explode(corner_cells).alias("parent"))
    members = sites.withColumns(
        {"parent": grid_cell(0, 0, 0), "cell": grid_cell(0, 0, 0)}
    )

    pairs, accepted_cells = [], []
    while True:
        cells = LookupTable.of(_summarise_cells(members), crowded=F.count_if("crowded"))
        candidates = cells.join(queries, "parent", "inner").withColumns(
            _bounding_box_distances()
        )
        probes = prune(candidates.filter(F.col("nearest") <= search_radius))
        members = members.drop("parent")
        if not cells.metrics["crowded"]:
            pairs.append(
                _filter_pairs_within_radius(
                    probes.filter(~accept_cell), members, radius_metres
                )
            )
            return union_all(pairs), union_all(
                [*accepted_cells, probes.filter(accept_cell)]
            )

        probes = materialize(probes)
        accepted_cells.append(probes.filter(accept_cell))
        pending_probes = repartition_across_cores(
            probes.filter(~accept_cell), "visitor.site"
        )
        dense_cells = cells.derive(
            lambda df: df.filter("crowded").select("cell", "leader", "low", "high")
        )
        leaf_members = dense_cells.join(members, "cell", "left_anti")
        pairs.append(
            _filter_pairs_within_radius(
                pending_probes.filter("NOT crowded"), leaf_members, radius_metres
            )
        )
        queries = pending_probes.filter("crowded").selectExpr(
            "visitor", "cell AS parent"
        )
        members = materialize(
            _split_dense_cells(dense_cells.join(members, "cell", "inner"))
        )


def _summarise_cells(members: DataFrame) -> DataFrame:
    cells = members.groupBy("parent", "cell").agg(
        F.min("site").alias("leader"),
        F.count("*").alias("sites"),
        F.sum("weight").alias("weight"),
        F.struct(*[F.min(axis).alias(axis) for axis in _AXES]).alias("low"),
        F.struct(*[F.max(axis).alias(axis) for axis in _AXES]).alias("high"),
    )
    diagonal = _euclidean_norm(
        [F.col("high")[axis] - F.col("low")[axis] for axis in _AXES]
    )
    return cells.withColumns(
        {
            "diagonal": diagonal,
            "crowded": (F.col("sites") > MAX_SITES_PER_LEAF) & (diagonal > 0),
        }
    )


def _split_dense_cells(members: DataFrame) -> DataFrame:
    """Reassign the members of each dense cell to child cells that subdivide its bounding box."""
    longest_side = F.greatest(
        *[F.col("high")[axis] - F.col("low")[axis] for axis in _AXES]
    )
    child_indices = [
        F.least(
            F.floor(
                (F.col(axis) - F.col("low")[axis]) / longest_side * _SPLITS_PER_AXIS
            ),
            F.lit(_SPLITS_PER_AXIS - 1),
        )
        for axis in _AXES
    ]
    reassigned = members.withColumns(
        {"parent": F.col("cell"), "cell": F.array(F.col("leader"), *child_indices)}
    )
    return reassigned.drop("leader", "low", "high")


def _bounding_box_distances() -> dict[str, Column]:
    below = [F.col("low")[axis] - F.col("visitor")[axis] for axis in _AXES]
    above = [F.col("visitor")[axis] - F.col("high")[axis] for axis in _AXES]
    return {
        "nearest": _euclidean_norm(
            [F.greatest(low, high, F.lit(0.0)) for low, high in zip(below, above)]
        ),
        "farthest": _euclidean_norm(
            [F.least(low, high) for low, high in zip(below, above)]
        ),
    }


def _euclidean_norm(components: list[Column]) -> Column:
    return F.sqrt(sum(component * component for component in components))


def _filter_pairs_within_radius(
    probes: DataFrame, members: DataFrame, radius_metres: float
) -> DataFrame:
    probes = probes.select("visitor", "cell", "leader", "diagonal")
    candidates = LookupTable.of(members.drop(*_AXES)).join(probes, "cell", "inner")
    metres = distance_metres(
        tuple(F.col("visitor")[name] for name in _POSITION_COLUMNS),
        tuple(_POSITION_COLUMNS),
    )
    return (
        candidates.withColumn("metres", metres)
        .filter(F.col("metres") <= radius_metres)
        .drop("cell", *_POSITION_COLUMNS)
    )
