"""Title clustering: k-means over TF-IDF vectors of job names.

Every named row is a point, so common titles weigh more. Rows with the same
name have the same vector, so the names are counted once, and features, k-means
and labels all work on the distinct names with their row counts as weights: the
same objective over far fewer points. Rows then look up the label of their name.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.ml.features import CLUSTER_FEATURES, fit_title_features
from hirelens.operators.ranking import count_by, top_k_per_group
from hirelens.plans.workspace import stored

# k-means depends on how its points are laid out, so the layout is fixed: the same
# rows give the same clusters on every cluster and in every query.
POINT_PARTITIONS = 32


@dataclass
class TitleClusters:
    features: PipelineModel
    kmeans: KMeansModel
    assignments: DataFrame  # job_name, cluster: one row per input row


def _name_counts(named_rows: DataFrame) -> DataFrame:
    return stored(count_by(named_rows.select("job_name"), ["job_name"], "rows"), "job-name-counts")


def _weighted_points(name_counts: DataFrame, features: PipelineModel) -> DataFrame:
    points = name_counts.select("job_name", F.col("rows").cast("double").alias("weight"))
    return features.transform(points.repartition(POINT_PARTITIONS, "job_name").sortWithinPartitions("job_name"))


def _fit_kmeans(points: DataFrame, k: int, seed: int, max_iter: int = 20, tol: float = 1e-4) -> KMeansModel:
    """k-means over weighted points, with fewer clusters if there are fewer different points.

    MLlib fails where it is asked for more clusters than that. It also needs at
    least two different points.
    """
    different = points.select("features").distinct().limit(k).count()
    return KMeans(k=max(2, different), seed=seed, maxIter=max_iter, tol=tol, weightCol="weight").fit(points)


def cluster_titles(
    named_rows: DataFrame,
    k: int = 10,
    num_features: int = CLUSTER_FEATURES,
    seed: int = 42,
    max_iter: int = 20,
    tol: float = 1e-4,
) -> TitleClusters:
    """Fit k-means on the rows' title vectors and label every row with its cluster."""
    names = _name_counts(named_rows)
    features = fit_title_features(names, num_features)
    points = _weighted_points(names, features).cache()
    kmeans = _fit_kmeans(points, k, seed, max_iter, tol)
    labels = kmeans.transform(points).select("job_name", F.col("prediction").cast("int").alias("cluster"))
    labels = stored(labels, "job-name-clusters")
    points.unpersist()
    assignments = named_rows.select("job_name").join(labels, "job_name")
    return TitleClusters(features, kmeans, assignments)


def cluster_sizes(assignments: DataFrame) -> DataFrame:
    """Rows per cluster number."""
    return count_by(assignments, ["cluster"], "postings")


def choose_cluster_count(
    named_rows: DataFrame,
    ks: Sequence[int] = (2, 4, 6, 8, 10, 12, 15, 20),
    num_features: int = CLUSTER_FEATURES,
    seed: int = 42,
) -> DataFrame:
    """Training cost and weighted silhouette of a k-means fit for each ``k``.

    The features are fitted once and the weighted distinct points cached, so
    each ``k`` costs only its own k-means iterations.
    """
    names = _name_counts(named_rows)
    features = fit_title_features(names, num_features)
    points = _weighted_points(names, features).select("job_name", "weight", "features").cache()
    evaluator = ClusteringEvaluator(featuresCol="features", weightCol="weight", predictionCol="prediction")
    spark = named_rows.sparkSession
    results = []
    for k in ks:
        model = _fit_kmeans(points, k, seed)
        predicted = model.transform(points)
        clusters = len(model.clusterCenters())
        silhouette = evaluator.evaluate(predicted) if clusters > 1 else None
        results.append((int(k), clusters, float(model.summary.trainingCost), silhouette))
    points.unpersist()
    return spark.createDataFrame(
        results, "k int, clusters int, training_cost double, silhouette double"
    )


def adjacent_titles(assignments: DataFrame, n: int = 5) -> DataFrame:
    """For each name, the ``n`` most common other names of its cluster.

    Only the top n + 1 names per cluster can be adjacent to anything, so they
    are ranked once per cluster (a partial group limit keeps the shuffle to
    n + 1 rows per task and cluster) and joined to the names: each name meets
    at most n + 1 candidates, and no pairs of names are formed.
    """
    counts = count_by(assignments, ["cluster", "job_name"], "postings")
    leaders = top_k_per_group(counts, ["cluster"], "postings", ["job_name"], n + 1, "leader_rank")
    # At most (n + 1) rows per cluster: bounded by the parameters, so broadcast.
    candidates = F.broadcast(
        leaders.select(
            "cluster",
            F.col("job_name").alias("adjacent_name"),
            F.col("postings").alias("adjacent_postings"),
        )
    )
    names = counts.select("cluster", "job_name")
    pairs = names.join(candidates, "cluster").where(F.col("job_name") != F.col("adjacent_name"))
    w = Window.partitionBy("job_name").orderBy(
        F.col("adjacent_postings").desc(), F.col("adjacent_name").asc()
    )
    ranked = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        "job_name", "rank", "adjacent_name", F.col("adjacent_postings").alias("postings")
    )


def cluster_terms(result: TitleClusters, n: int = 5) -> DataFrame:
    """Per cluster, the ``n`` non-empty terms with the highest mean TF-IDF weight over its rows.

    A term's weight in a row is its count in the row's job name times the
    IDF of its hash bucket (the clustering's own feature model). Names are
    counted per cluster first, terms are expanded per distinct name, and the
    per-bucket IDF (at most ``num_features`` values) is broadcast.
    """
    from pyspark.ml.functions import vector_to_array

    from hirelens.ml.features import title_terms

    spark = result.assignments.sparkSession
    hashing_stage, weighting = result.features.stages[2], result.features.stages[3]
    idf_values = [float(v) for v in weighting.getScalingVec().toArray()]
    idf = spark.createDataFrame(list(enumerate(idf_values)), "bucket int, idf double")

    per_name = count_by(result.assignments, ["cluster", "job_name"], "rows")
    cluster_rows = count_by(result.assignments, ["cluster"], "cluster_rows")
    names = per_name.select("job_name").distinct()
    terms = title_terms(names).select("job_name", F.explode("terms").alias("term")).where(F.col("term") != "")
    term_counts = count_by(terms, ["job_name", "term"], "tf")
    vocabulary = term_counts.select("term").distinct().select(
        "term", F.array("term").alias("__one")
    )
    one_hot = hashing_stage.copy(
        {hashing_stage.inputCol: "__one", hashing_stage.outputCol: "__v"}
    ).transform(vocabulary)
    buckets = one_hot.select(
        "term", (F.array_position(vector_to_array("__v"), 1.0) - 1).cast("int").alias("bucket")
    )
    weighted = (
        term_counts.join(buckets, "term")
        .join(F.broadcast(idf), "bucket")
        .join(per_name, "job_name")
        .groupBy("cluster", "term")
        .agg(F.sum(F.col("rows") * F.col("tf") * F.col("idf")).alias("total"))
        .join(cluster_rows, "cluster")
        .select("cluster", "term", (F.col("total") / F.col("cluster_rows")).alias("mean_weight"))
    )
    ranked = top_k_per_group(weighted, ["cluster"], "mean_weight", ["term"], n)
    return ranked.select("cluster", "rank", "term", "mean_weight")
