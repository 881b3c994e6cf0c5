"""Save and load span classifiers so that later batches are scored consistently across Spark applications.

A saved model is two Parquet tables: ``reliabilities`` (one row per labeler) and ``weights`` (one per hashed feature).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm.personal_kinds import ENTITY_TYPES, EntityType
from crawlframe.llm.weak_supervision import LabelModel, SpanClassifier

_RELIABILITIES_SCHEMA = (
    "kind string, bit int, labeler string, vote int, true_share double, on_false double, on_true double, "
    "precision double"
)
_WEIGHTS_SCHEMA = "feature long, weight double"


def get_labeler_reliabilities(
    spark: SparkSession,
    classifier: SpanClassifier,
    entity_types: Sequence[EntityType] = ENTITY_TYPES,
) -> DataFrame:
    """Return each labeler's learned firing rates on false (``on_false``) and true (``on_true``) spans of its ``kind``.

    ``true_share`` is the entity type's positive class prior. ``precision`` is the labeler's fraction of correct votes.
    """
    rows = []
    for entity_type in entity_types:
        model = classifier.label_models[entity_type.name]
        for bit, (labeler, (on_false, on_true)) in enumerate(
            zip(entity_type.labelers, model.rates, strict=True)
        ):
            joint_true = model.share * on_true
            joint_false = (1 - model.share) * on_false
            precision = (joint_true if labeler.vote > 0 else joint_false) / (
                joint_true + joint_false
            )
            rows.append(
                (
                    entity_type.name,
                    bit,
                    labeler.name,
                    labeler.vote,
                    model.share,
                    on_false,
                    on_true,
                    precision,
                )
            )
    return spark.createDataFrame(rows, _RELIABILITIES_SCHEMA)


def save_span_classifier(
    spark: SparkSession,
    classifier: SpanClassifier,
    model_dir: str,
    entity_types: Sequence[EntityType] = ENTITY_TYPES,
) -> None:
    """Save a classifier trained for ``entity_types``. Fails if a model already exists in ``model_dir``."""
    weights = (
        spark.createDataFrame([], _WEIGHTS_SCHEMA)
        if classifier.weights is None
        else classifier.weights
    )
    weights.write.parquet(f"{model_dir}/weights")
    # Write this table last so that a partially saved model can't be loaded.
    reliabilities = get_labeler_reliabilities(
        spark, classifier, entity_types
    ).withColumn("width", F.lit(classifier.width))
    reliabilities.coalesce(1).write.parquet(f"{model_dir}/reliabilities")


def load_span_classifier(
    spark: SparkSession,
    model_dir: str,
    entity_types: Sequence[EntityType] = ENTITY_TYPES,
) -> SpanClassifier:
    """Load a classifier for ``entity_types``, which may be a subset of the trained types. Weights remain a DataFrame.

    Votes are positional, so this raises ``ValueError`` if labelers differ from the saved ones in name, vote or order.
    """
    saved_rows = sorted(spark.read.parquet(f"{model_dir}/reliabilities").collect())
    models = {}
    for entity_type in entity_types:
        rows = [row for row in saved_rows if row.kind == entity_type.name]
        if not rows or [(row.labeler, row.vote) for row in rows] != [
            (labeler.name, labeler.vote) for labeler in entity_type.labelers
        ]:
            raise ValueError(
                f"{model_dir} wasn't trained with these labelers for {entity_type.name}."
            )
        models[entity_type.name] = LabelModel(
            rows[0].true_share, tuple((row.on_false, row.on_true) for row in rows)
        )
    weights = spark.read.schema(_WEIGHTS_SCHEMA).parquet(f"{model_dir}/weights")
    return SpanClassifier(models, saved_rows[0].width, weights, weights.count())
