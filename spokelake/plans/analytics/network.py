"""Station network analytics based on walking distance and trip routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokelake.bikeshare import POLL_KEY, ROUTE_KEY, STATION_POSITION_COLUMNS
from spokelake.functions.columns import all_not_null, sum_or_zero
from spokelake.functions.geo import is_valid_position
from spokelake.operators.communities import detect_communities
from spokelake.operators.frames import union_all
from spokelake.operators.pagerank import pagerank
from spokelake.operators.proximity import single_linkage_clusters, nearest_neighbours
from spokelake.operators.ranks import max_row_per_key
from spokelake.sources.tables import read_table
from spokelake.workspace import materialize

MAX_ALTERNATIVES = 3
ALTERNATIVE_RADIUS_METRES = 1000.0
WALK_RADIUS_METRES = 300.0


def get_station_positions(status: DataFrame) -> DataFrame:
    """Return each station's ``id`` and its latest valid position in the status feed."""
    valid_polls = status.filter(
        all_not_null(*POLL_KEY) & is_valid_position(STATION_POSITION_COLUMNS)
    )
    latest = max_row_per_key(
        valid_polls, ["stationid"], ["polled_at", *STATION_POSITION_COLUMNS]
    )
    return materialize(
        latest.select(F.col("stationid").alias("id"), *STATION_POSITION_COLUMNS)
    )


def build_route_graph(trips: DataFrame) -> DataFrame:
    """Return one edge from ``src`` to ``dst`` per route, with its trip count as ``weight``."""
    routes = (
        trips.filter(all_not_null(*ROUTE_KEY)).select(*ROUTE_KEY).toDF("src", "dst")
    )
    return routes.groupBy("src", "dst").agg(F.count("*").alias("weight"))


def nearest_stations(spark: SparkSession, source: str) -> DataFrame:
    """Find each station's three nearest alternatives within 1 km, for when it is empty or full."""
    positions = get_station_positions(read_table(spark, source, "station_status"))
    neighbours = nearest_neighbours(
        positions, MAX_ALTERNATIVES, ALTERNATIVE_RADIUS_METRES
    )
    return neighbours.withColumnsRenamed(
        {"id": "stationid", "rank": "neighbour_rank", "neighbour": "neighbour_id"}
    )


def station_walk_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster stations linked by walks of up to 300 m, to assess availability per cluster."""
    clusters = single_linkage_clusters(
        get_station_positions(read_table(spark, source, "station_status")),
        WALK_RADIUS_METRES,
    )
    return clusters.withColumnsRenamed(
        {
            "id": "stationid",
            "cluster": "cluster_id",
            "size": "cluster_size",
            "links": "link_count",
        }
    )


def station_rank(spark: SparkSession, source: str) -> DataFrame:
    """Rank stations by PageRank on the route graph, which shows where bikes end up over time."""
    routes = materialize(build_route_graph(read_table(spark, source, "trips")))
    metric_dfs = [
        pagerank(routes),
        routes.select(F.col("src").alias("node"), F.col("weight").alias("departures")),
        routes.select(F.col("dst").alias("node"), F.col("weight").alias("arrivals")),
    ]
    return (
        union_all(metric_dfs)
        .groupBy(F.col("node").alias("stationid"))
        .agg(
            F.max("score").alias("score"),
            sum_or_zero("departures").alias("departures"),
            sum_or_zero("arrivals").alias("arrivals"),
        )
    )


def station_communities(spark: SparkSession, source: str) -> DataFrame:
    """Use community detection to divide the network into service zones that most trips stay within."""
    routes = build_route_graph(read_table(spark, source, "trips")).filter(
        F.col("src") != F.col("dst")
    )
    return detect_communities(routes).withColumnsRenamed(
        {
            "node": "stationid",
            "community": "zone_id",
            "size": "zone_size",
            "strength": "trip_ends",
        }
    )
