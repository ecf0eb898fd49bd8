"""Standardise station names in trips and recover missing station ids by fuzzy name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokelake.bikeshare import open_lake, trip_ends
from spokelake.functions.columns import all_not_null
from spokelake.functions.text import lower_ascii
from spokelake.operators.lookup import LookupTable
from spokelake.operators.similarity import find_closest_matches
from spokelake.sinks.lake import CANONICAL
from spokelake.sources.tables import read_table
from spokelake.workspace import materialize

MAX_EDITS = 3


def count_spellings(trips: DataFrame) -> DataFrame:
    """Count each ``stationid`` and ``name`` pair across both trip endpoints, including nulls."""
    return trip_ends(trips, "name").groupBy("stationid", "name").count()


def choose_canonical_names(spellings: DataFrame) -> DataFrame:
    """Choose each station's most frequent name and count the occurrences that differ from it.

    Ties go to the lexicographically smallest name.
    """
    has_name = F.col("name").isNotNull()
    most_frequent = F.min(
        F.when(has_name, F.struct((-F.col("count")).alias("rarity"), "name"))
    )
    return (
        spellings.filter(all_not_null("stationid"))
        .groupBy("stationid")
        .agg(
            most_frequent["name"].alias("name"),
            F.sum("count").alias("mentions"),
            F.count("name").alias("spellings"),
            F.coalesce(F.sum("count") + most_frequent["rarity"], F.lit(0)).alias(
                "repaired"
            ),
        )
    )


def with_canonical_names(trips: DataFrame, canonical_names: LookupTable) -> DataFrame:
    """Replace station names with their canonical names. Endpoints without an id are unchanged."""
    repaired_trips = trips
    for endpoint in ("start", "end"):
        id_col, name_col = f"{endpoint}stationid", f"{endpoint}stationname"
        endpoint_lookup = canonical_names.derive(
            lambda df: df.select(
                F.col("stationid").alias(id_col), F.col("name").alias("chosen")
            )
        )
        repaired_trips = (
            endpoint_lookup.join(repaired_trips, id_col)
            .withColumn(name_col, F.coalesce("chosen", name_col))
            .drop("chosen")
        )
    return repaired_trips.select(*trips.columns)


def recover_station_ids(trips: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Match each name that occurs without an id to the closest known station by edit distance.

    ASCII case is ignored. Stations that share a name are grouped into one entry before matching.
    """
    spellings = materialize(count_spellings(trips))
    names_without_id = spellings.filter(
        F.col("stationid").isNull() & F.col("name").isNotNull()
    ).select(
        "name", F.col("count").alias("mentions"), lower_ascii("name").alias("query")
    )
    known_stations = materialize(
        choose_canonical_names(spellings)
        .filter(all_not_null("name"))
        .groupBy(lower_ascii("name").alias("known"))
        .agg(F.min("stationid").alias("stationid"), F.count("*").alias("stations"))
    )
    matches = (
        find_closest_matches(
            names_without_id.select("query").distinct(),
            known_stations.select("known"),
            max_edits,
        )
        .join(known_stations, "known")
        .groupBy("query", "edits")
        .agg(
            F.min("stationid").alias("stationid"), F.sum("stations").alias("candidates")
        )
    )
    names_with_matches = names_without_id.join(matches, "query", "left").fillna(
        {"candidates": 0}
    )
    return names_with_matches.select(
        "name", "mentions", "stationid", "edits", "candidates"
    )


def station_name_repair(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Publish trips with canonical station names; return each station's name and repair count."""
    trips = read_table(spark, source, "trips")
    canonical_names = LookupTable.of(choose_canonical_names(count_spellings(trips)))
    open_lake(spark, root).write(
        with_canonical_names(trips, canonical_names), CANONICAL, "namedtrips"
    )
    return canonical_names.rows


def station_id_recovery(spark: SparkSession, source: str) -> DataFrame:
    """Fuzzy-match the names of trip endpoints that have no station id to known stations."""
    return recover_station_ids(read_table(spark, source, "trips"))
