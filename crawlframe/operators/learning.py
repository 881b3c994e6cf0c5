"""Models for imputing missing values in scraped records: text classification, k-means and price regression."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.operators.classifier import WordClassifier
from crawlframe.reporting import report
from crawlframe.sources.checkpoints import checkpoint, checkpoint_measuring

_CLUSTERING_ATTEMPTS = 5


def is_held_out(text_col: str) -> Column:
    """Flag about 20% of texts as holdout. Only the text is hashed, so the split is deterministic and ignores labels."""
    return F.pmod(F.xxhash64(text_col), 5) == 0


def report_held_out(df: DataFrame, is_correct: Column, metric: str) -> None:
    """Report the percentage of ``held_out`` rows that a model predicted correctly."""
    total, correct = (
        df.filter("held_out").agg(F.count("*"), F.count_if(is_correct)).first()
    )
    report(
        f"{metric}: {correct / total:.1%} of {total} held out."
        if total
        else f"{metric}: nothing was held out."
    )


def predict_labels(texts: DataFrame, output_dir: str) -> DataFrame:
    """Replace ``words`` with a ``predicted`` label, training on rows that have a ``label`` and aren't ``held_out``.

    Saves the model, scores with the reloaded copy and reports its holdout accuracy.
    """
    model = WordClassifier.fit(
        texts.filter(F.isnotnull("label") & ~F.col("held_out"))
    ).saved_and_reloaded(output_dir)
    predictions = (
        model.suggest(texts, 1)
        .withColumn("predicted", F.get("suggested", 0))
        .drop("suggested")
    )
    report_held_out(predictions, F.col("predicted") == F.col("label"), "Accuracy")
    return predictions


def cluster_vectors(df: DataFrame, num_clusters: int) -> tuple[DataFrame, DataFrame]:
    """Run k-means on the array column ``vector``, which is read twice.

    Returns the rows with their ``cluster`` and ``distance`` to its centroid, and each ``cluster`` with its centroid as
    ``centre``. Vectors are deduplicated before fitting and weighted by their count.
    """
    # Treat vectors that differ only by floating-point error as duplicates.
    weighted = df.groupBy(
        F.transform("vector", lambda value: value.cast("float")).alias("vector")
    ).count()
    weighted, num_distinct = checkpoint_measuring(weighted, F.count("*"))
    points = weighted.withColumn("_point", array_to_vector("vector"))
    assigned = df.withColumn("_point", array_to_vector("vector"))
    if num_distinct < 2:
        assigned = assigned.withColumn("cluster", F.lit(0))
    else:
        kmeans = KMeans(
            featuresCol="_point",
            weightCol="count",
            predictionCol="cluster",
            k=num_clusters,
            maxIter=200,
        )
        # A cluster can become empty during fitting. Retry with a new seed and more initialisation steps.
        for attempt in range(_CLUSTERING_ATTEMPTS):
            model = kmeans.setParams(
                seed=attempt, initSteps=2 + 2 * attempt, tol=1e-3
            ).fit(points)
            num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
            if num_non_empty == min(num_clusters, num_distinct):
                break
        else:
            report(
                f"Only {num_non_empty} of {num_clusters} clusters have members, after {_CLUSTERING_ATTEMPTS} attempts."
            )
        assigned = model.transform(assigned)
    centroid = vector_to_array(Summarizer.mean(F.col("_point"))).alias("centre")
    centroids = checkpoint(assigned.groupBy("cluster").agg(centroid))
    distance = euclidean_length(
        F.zip_with("vector", "centre", lambda value, mean: value - mean)
    )
    members = assigned.join(F.broadcast(centroids), "cluster")
    return members.select(*df.columns, "cluster", distance.alias("distance")), centroids


def euclidean_length(vector: Column) -> Column:
    """Return the Euclidean (L2) norm of a numeric array."""
    return F.sqrt(
        F.aggregate(
            vector, F.lit(0.0), lambda acc, value: acc + value.cast("double") ** 2
        )
    )


def fit_fixed_effects(
    df: DataFrame, group_cols: Sequence[str], x: str, y: str
) -> DataFrame:
    """Fit ``y = level + slope * x`` by least squares, with a per-group intercept ``level`` and a shared ``slope``.

    The solution uses each group's means and co-moments, so it needs one aggregation and no design matrix regardless
    of the number of groups. The slope is 0 if ``x`` is constant within every group.
    """
    moments = df.groupBy(*group_cols).agg(
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
        (F.covar_pop(x, y) * F.count("*")).alias("xy"),
        (F.var_pop(x) * F.count("*")).alias("xx"),
    )
    moments, slope = checkpoint_measuring(
        moments, F.coalesce(F.try_divide(F.sum("xy"), F.sum("xx")), F.lit(0.0))
    )
    return moments.select(
        *group_cols,
        (F.col("mean_y") - slope * F.col("mean_x")).alias("level"),
        F.lit(slope).alias("slope"),
    )
