"""Cluster sites into peer groups by their material mix."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockledger.execution import checkpoint, join_group_aggregates, written
from dockledger.operators.ranking import with_position
from dockledger.operators.records import (
    exclude_placeholders,
    merge_totals,
    aggregate_records,
)

NUM_CLUSTERS = 5
MIN_RECORDS = 30

# K-means can converge to a poor local optimum, so the best of several initializations is kept.
NUM_INITIALIZATIONS = 3


def cluster_sites(
    records: DataFrame, num_clusters: int = NUM_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Assign a ``cluster_no`` and ``distance`` to each site with enough positive-weight records.

    A site's profile is each material class's share of its weight. ``distance`` is the Euclidean
    distance, over all classes, from that profile to the cluster centroid.
    """
    shares = _build_site_profiles(records)
    assignments = checkpoint(
        _assign_clusters(_vectorize_profiles(shares), num_clusters, seed)
    )
    shares = shares.drop("record_count").join(assignments, "site_name")

    cluster_sizes = assignments.groupBy("cluster_no").count()
    share_sums = shares.groupBy("cluster_no", "material_class").agg(
        F.sum("share").alias("sum")
    )
    # Both broadcast tables have only one row per cluster.
    centroids = written(
        share_sums.join(F.broadcast(cluster_sizes), "cluster_no").select(
            "cluster_no",
            "material_class",
            (F.col("sum") / F.col("count")).alias("mean"),
        )
    )
    share, mean = F.col("share"), F.col("mean")
    squared_norms = centroids.groupBy("cluster_no").agg(F.sum(mean**2).alias("norm"))

    # Absent classes add their squared means: the sum over all classes minus the site's own classes.
    absent_class_term = F.greatest(F.max("norm") - F.sum(mean**2), F.lit(0.0))
    return (
        shares.join(centroids, ["cluster_no", "material_class"])
        .join(F.broadcast(squared_norms), "cluster_no")
        .groupBy("site_name", "record_count", "cluster_no")
        .agg(F.sqrt(F.sum((share - mean) ** 2) + absent_class_term).alias("distance"))
    )


def _build_site_profiles(records: DataFrame) -> DataFrame:
    group_keys = ["site_name", "material_class"]
    aggregated = aggregate_records(records.filter(F.col("weight") > 0), group_keys)
    totals = exclude_placeholders(checkpoint(aggregated), *group_keys)
    sites = merge_totals(totals, ["site_name"]).withColumnRenamed("weight", "total")
    eligible_sites = sites.filter(F.col("record_count") >= MIN_RECORDS)
    return join_group_aggregates(
        totals.drop("record_count"), eligible_sites, ["site_name"]
    ).select(
        *group_keys, "record_count", (F.col("weight") / F.col("total")).alias("share")
    )


def _vectorize_profiles(shares: DataFrame) -> DataFrame:
    """Convert each site's profile to a sparse vector with one dimension per material class."""
    class_index = written(
        with_position(shares.select("material_class").distinct(), ["material_class"])
    )
    site_keys = ["site_name", "record_count"]
    entry = F.struct(F.col("position").alias("axis"), "share")
    by_site = shares.join(class_index, "material_class").groupBy(site_keys)
    profiles = by_site.agg(F.sort_array(F.collect_list(entry)).alias("mix"))

    # Spark has no SQL function that builds a sparse vector, but it can parse the serialized form.
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(class_index.count() + 1).alias("size"),
        F.col("mix.axis").alias("indices"),
        F.col("mix.share").alias("values"),
    )
    vector_json = F.to_json(F.struct(vector_struct.alias("vector")))
    vector = F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
    return checkpoint(
        profiles.select(*site_keys, vector.alias("features")).sortWithinPartitions(
            site_keys
        )
    )


def _assign_clusters(vectors: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    if vectors.isEmpty():
        return vectors.drop("features").withColumn("cluster_no", F.lit(1))
    # MLlib's block solver fails when there are fewer distinct profiles than clusters.
    params = {"k": num_clusters, "solver": "row", "maxIter": 50, "tol": 1e-6}
    estimators = [KMeans(seed=seed + i, **params) for i in range(NUM_INITIALIZATIONS)]
    inherit_session = inheritable_thread_target(vectors.sparkSession)
    with ThreadPoolExecutor(NUM_INITIALIZATIONS) as pool:
        futures = [
            pool.submit(inherit_session(estimator.fit), vectors)
            for estimator in estimators
        ]
    best_model = min((future.result() for future in futures), key=_model_sort_key)

    # Number clusters by sorted centroid so that numbering does not depend on the initialization.
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    cluster_ids = F.lit(
        [sorted(centroids, reverse=True).index(centroid) + 1 for centroid in centroids]
    )
    assignments = best_model.transform(vectors).withColumn(
        "cluster_no", F.get(cluster_ids, "prediction")
    )
    return assignments.drop("features", "prediction")


def _model_sort_key(model: KMeansModel) -> tuple[int, float]:
    return -len(model.clusterCenters()), model.summary.trainingCost
