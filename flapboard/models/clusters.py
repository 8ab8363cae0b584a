"""Cluster hubs by delay profile, such as frequent small delays versus rare severe ones."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, array_position, col

from flapboard.concurrency import run_concurrently
from flapboard.functions.frames import aggregate
from flapboard.plans.departures import all_departures
from flapboard.plans.stations import MIN_HUB_TRAINS
from flapboard.sources.scratch import checkpoint_df
from flapboard.sources.tables import Source, open_tables

# Each feature is the share of a hub's non-cancelled departures that match the SQL predicate.
PROFILE_FEATURES = {
    "share_small": "delay_bucket = '1-5 min'",
    "share_medium": "delay_bucket = '5-15 min'",
    "share_severe": "delay_bucket IN ('15-30 min', '30+ min')",
}

# K-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost fit.
_SEEDS = range(4)


def cluster_hub_delay_profiles(
    spark: SparkSession,
    source: Source,
    *,
    clusters: int = 3,
    min_trains: int = MIN_HUB_TRAINS,
) -> DataFrame:
    """Return each hub's delay profile and k-means cluster, numbered from most to least punctual."""
    tables = open_tables(spark, source)
    profiles = aggregate(
        all_departures(tables).where("NOT is_canceled"),
        "station_id",
        trains_measured="count(*)",
        **{
            name: f"count_if({predicate}) / count(*)"
            for name, predicate in PROFILE_FEATURES.items()
        },
    ).where(col("trains_measured") >= min_trains)
    hubs = checkpoint_df(
        profiles.join(tables["stations"].where("is_hub"), "station_id", "semi")
    )
    centroids = sorted(
        _fit_centroids(hubs, clusters), key=lambda centroid: (sum(centroid), centroid)
    )
    return hubs.withColumn("cluster_id", _nearest_centroid(centroids))


def _fit_centroids(hubs: DataFrame, num_clusters: int) -> list[list[float]]:
    distinct_profiles = hubs.select(*PROFILE_FEATURES).distinct().take(num_clusters + 1)
    if len(distinct_profiles) <= num_clusters:
        return [list(profile) for profile in distinct_profiles]

    features_df = VectorAssembler(
        inputCols=list(PROFILE_FEATURES), outputCol="features"
    ).transform(hubs)
    estimators = [
        KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-6) for seed in _SEEDS
    ]
    models = run_concurrently(
        hubs.sparkSession, [partial(kmeans.fit, features_df) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    distances = array(
        *(
            sum(
                (col(feature) - value) ** 2
                for feature, value in zip(PROFILE_FEATURES, centroid, strict=True)
            )
            for centroid in centroids
        )
    ).cast("array<double>")
    return (array_position(distances, array_min(distances)) - 1).cast("int")
