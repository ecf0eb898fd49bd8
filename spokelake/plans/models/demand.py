"""Station demand models: an hourly departure forecast and clustering by hourly usage profile."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokelake.functions.columns import all_not_null, typed_literal
from spokelake.functions.times import is_weekend, start_of_day
from spokelake.sources.tables import read_table
from spokelake.workspace import cached, materialize, materialize_with_metrics

FORECAST_START = date(2023, 6, 24)
TRAINING_WEEKS = 12
USAGE_CLUSTERS = 3
MIN_DEPARTURES = 20

_HOURS = range(24)
# At this many departures, a station's own hourly pattern weighs as much as the network-wide prior.
_PRIOR_DEPARTURES = 60
_STATIONS_PER_TASK = 20_000
_MIN_TASKS = 4


def _extract_departures(trips: DataFrame) -> DataFrame:
    return trips.filter(all_not_null("startstationid", "starttime")).select(
        F.col("startstationid").alias("stationid"),
        F.to_date("starttime").alias("day"),
        F.hour("starttime").alias("hour"),
    )


def forecast_week(
    trips: DataFrame, start: date = FORECAST_START, training_weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Return ``predicted`` and ``actual`` departures per station for the 168 hours from ``start``.

    The forecast distributes the station's weekly total over weekday and weekend hours. The
    distribution of a low-volume station is mostly noise, so it is smoothed towards the network's.
    """
    first_day = start - timedelta(weeks=training_weeks)
    last_day = start + timedelta(days=6)
    departures = _extract_departures(trips).filter(
        F.col("day").between(first_day, last_day)
    )
    day_slot = F.when(is_weekend("day"), 24).otherwise(0) + F.col("hour")
    days_ahead = F.datediff("day", F.lit(start))
    # Slots 0-47 are the weekday and weekend training hours; the rest are the forecast horizon.
    slot = F.when(days_ahead < 0, day_slot).otherwise(
        48 + 24 * days_ahead + F.col("hour")
    )
    is_training = F.col("slot") < 48
    slot_counts = materialize(
        departures.groupBy("stationid", slot.alias("slot")).count()
    )
    network_counts = dict(
        slot_counts.filter(is_training).groupBy("slot").sum("count").collect()
    )
    network_total = max(sum(network_counts.values()), 1)
    network_shares = typed_literal(
        [network_counts.get(slot, 0) / network_total for slot in range(48)],
        "array<double>",
    )
    station_counts = slot_counts.groupBy("stationid").agg(
        F.sum(F.when(is_training, F.col("count"))).alias("total"),
        F.map_from_entries(F.collect_list(F.struct("slot", "count"))).alias("counts"),
    )
    forecast_hours = (
        station_counts.filter(all_not_null("total"))
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(7 * 24 - 1))))
        .withColumn(
            "hour_start", F.timestamp_add("HOUR", "ahead", start_of_day(F.lit(start)))
        )
        .withColumns({"day": F.to_date("hour_start"), "hour": F.hour("hour_start")})
    )

    def get_slot_count(slot: Column) -> Column:
        return F.coalesce(F.try_element_at("counts", slot), F.lit(0))

    smoothed_count = get_slot_count(day_slot) + _PRIOR_DEPARTURES * F.get(
        network_shares, day_slot
    )
    share = smoothed_count / (F.col("total") + _PRIOR_DEPARTURES)
    training_days_of_type = training_weeks * F.when(is_weekend("day"), 2).otherwise(5)
    return forecast_hours.select(
        "stationid",
        "hour_start",
        get_slot_count(48 + F.col("ahead")).alias("actual"),
        (F.col("total") * share / training_days_of_type).alias("predicted"),
    )


def build_hourly_profiles(
    trips: DataFrame, min_departures: int = MIN_DEPARTURES
) -> DataFrame:
    """Return each station's ``departures``, ``peak_hour`` and ``profile`` of 24 hourly shares."""
    hourly_counts = _extract_departures(trips).groupBy("stationid", "hour").count()
    counts_array = F.expr(
        f"array({', '.join(f'sum(if(hour = {hour}, count, 0))' for hour in _HOURS)})"
    )
    station_counts = hourly_counts.groupBy("stationid").agg(
        F.sum("count").alias("departures"), counts_array.alias("counts")
    )
    return station_counts.filter(F.col("departures") >= min_departures).select(
        "stationid",
        "departures",
        (F.array_position("counts", F.array_max("counts")) - 1)
        .cast("int")
        .alias("peak_hour"),
        F.transform("counts", lambda count: count / F.col("departures")).alias(
            "profile"
        ),
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = USAGE_CLUSTERS
) -> DataFrame:
    """Add each profile's k-means ``cluster`` and its ``squared_distance`` to the cluster mean.

    No cluster is empty, unless there are fewer distinct profiles than clusters.
    """
    profiles, metrics = materialize_with_metrics(profiles, stations=F.count("*"))
    if not metrics["stations"]:
        return profiles.withColumns(
            {"cluster": F.lit(0), "squared_distance": F.lit(0.0)}
        )

    # K-means initialisation samples per partition, so partitioning and order must be deterministic.
    num_partitions = max(_MIN_TASKS, metrics["stations"] // _STATIONS_PER_TASK)
    partitioned_df = profiles.repartition(
        num_partitions, "stationid"
    ).sortWithinPartitions("stationid")
    with cached(
        partitioned_df.select(array_to_vector("profile").alias("features"))
    ) as features_df:
        # The block solver fails if there are fewer distinct points than clusters.
        model = KMeans(k=num_clusters, seed=1, maxIter=50, solver="row").fit(
            features_df
        )
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    mean_profile = F.array(*[F.expr(f"avg(profile[{hour}])") for hour in _HOURS])

    while True:
        distances = _squared_distances(centroids)
        assigned_df = profiles.withColumn(
            "cluster",
            (F.array_position(distances, F.array_min(distances)) - 1).cast("int"),
        )
        cluster_stats_df = assigned_df.groupBy("cluster").agg(
            mean_profile.alias("mean"),
            F.max(F.struct(F.array_min(distances).alias("distance"), "profile")).alias(
                "worst"
            ),
            (F.min("profile") < F.max("profile")).alias("is_mixed"),
        )
        cluster_stats = sorted(cluster_stats_df.collect())
        reseed_candidates = [row.worst for row in cluster_stats if row.is_mixed]
        if len(cluster_stats) == len(centroids) and (
            len(cluster_stats) == num_clusters or not reseed_candidates
        ):
            distances_to_means = _squared_distances([row.mean for row in cluster_stats])
            return assigned_df.withColumn(
                "squared_distance", F.get(distances_to_means, "cluster")
            )
        # Drop empty clusters and reseed one with the profile farthest from its centroid.
        centroids = [centroids[row.cluster] for row in cluster_stats]
        if reseed_candidates:
            centroids.append(max(reseed_candidates).profile)


def _squared_distances(centroids: Sequence[Sequence[float]]) -> Column:
    def squared_distance_to(centroid: Column) -> Column:
        squared_diffs = F.zip_with(
            "profile", centroid, lambda share, mean: F.pow(share - mean, 2)
        )
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    return F.transform(
        typed_literal(centroids, "array<array<double>>"), squared_distance_to
    )


def station_demand_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Forecast every station's departures for each hour of the last week of June 2023."""
    return forecast_week(read_table(spark, source, "trips"))


def station_usage_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster stations by hourly departure profile to separate home, office and leisure usage."""
    return cluster_profiles(
        build_hourly_profiles(read_table(spark, source, "trips"))
    ).drop("profile")
