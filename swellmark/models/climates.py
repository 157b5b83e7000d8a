"""Cluster stations by climate, using k-means on median wind speed, pressure and temperature."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swellmark.functions.fields import AIR_PRESSURE, AIR_TEMPERATURE, WIND_SPEED
from swellmark.functions.statistics import span
from swellmark.operators.ordered import top_n_per_group
from swellmark.operators.reading_profiles import compute_series_medians
from swellmark.operators.readings import filter_by_fields, pivot_fields
from swellmark.workspace import materialize

CLIMATE_FEATURES = {
    "wind": WIND_SPEED,
    "pressure": AIR_PRESSURE,
    "temperature": AIR_TEMPERATURE,
}
N_CLUSTERS = 5


def cluster_climates(
    values: DataFrame, n_clusters: int = N_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Return each station's cluster and its distance to the cluster centroid.

    ``is_typical`` marks the station closest to each centroid. Empty clusters are reseeded, so the
    result has fewer than ``n_clusters`` clusters only if there are fewer distinct feature vectors.
    """
    medians = compute_series_medians(
        filter_by_fields(values, *CLIMATE_FEATURES.values())
    ).withColumnRenamed("median", "value")
    stations = materialize(
        pivot_fields(medians, ["station"], **CLIMATE_FEATURES).dropna()
    )
    points = stations.withColumn("point", _standardize_features(stations))
    k = points.select("point").distinct().limit(n_clusters).count()

    clustered, empty_clusters = _with_distances(_assign(points, k, seed), k)
    for cluster_no in empty_clusters:
        clustered, _ = _with_distances(_reseed_empty_cluster(clustered, cluster_no), k)
    typical_stations = top_n_per_group(
        clustered, ["cluster_no"], ["distance", "station"]
    )
    return clustered.join(
        typical_stations.select("station", "place"), "station", "left"
    ).select(
        "station",
        *CLIMATE_FEATURES,
        "cluster_no",
        "distance",
        F.col("place").isNotNull().alias("is_typical")
    )


def _standardize_features(stations: DataFrame) -> Column:
    # Floating-point error can give a constant feature a nonzero stddev, so check its range instead.
    feature_stats = stations.select(
        *[
            F.struct(F.avg(name), F.when(span(F.col(name)) > 0, F.stddev_pop(name)))
            for name in CLIMATE_FEATURES
        ]
    ).first()
    z_scores = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(CLIMATE_FEATURES, feature_stats)
    ]
    return F.array(*z_scores)


def _assign(points: DataFrame, k: int, seed: int) -> DataFrame:
    if k < 2:
        return points.withColumn("cluster_no", F.lit(0))
    vectors = points.withColumn("features", array_to_vector(F.col("point")))
    model = KMeans(
        k=k, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster_no"
    ).fit(vectors)
    return model.transform(vectors).drop("features")


def _with_distances(clustered: DataFrame, k: int) -> tuple[DataFrame, list[int]]:
    """Add each station's distance to its centroid, and also return the IDs of empty clusters."""
    dimensions = range(len(CLIMATE_FEATURES))
    point = F.col("point")
    centroids = dict(
        clustered.groupBy("cluster_no")
        .agg(F.array(*[F.avg(point[dim]) for dim in dimensions]))
        .collect()
    )
    centroid = F.get(
        F.lit([centroids.get(cluster_no) for cluster_no in range(k)]).cast(
            "array<array<double>>"
        ),
        "cluster_no",
    )
    distance = F.sqrt(sum((point[dim] - centroid[dim]) ** 2 for dim in dimensions))
    return clustered.withColumn("distance", distance), [
        cluster_no for cluster_no in range(k) if cluster_no not in centroids
    ]


def _reseed_empty_cluster(clustered: DataFrame, cluster_no: int) -> DataFrame:
    """Reassign the point farthest from its centroid, and any duplicates of it, to an empty cluster."""
    farthest_point = clustered.select(F.max_by("point", "distance")).first()[0]
    new_cluster_no = F.when(
        F.col("point") == F.lit(farthest_point), cluster_no
    ).otherwise(F.col("cluster_no"))
    return clustered.withColumn("cluster_no", new_cluster_no)
