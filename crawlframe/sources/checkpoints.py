"""Checkpoint intermediate results to the shared folder, so they are computed once and survive executor loss.

Checkpoints are Parquet tables, so later steps get column pruning and accurate size statistics.
``DataFrame.checkpoint`` would propagate the size estimate and the inferred constraints of the plan it replaces. In
iterative self-joins the estimate grows until planning stalls, and the constraints can break a later union.
"""

from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation

from crawlframe.sources.folders import remove_scratch_folder, scratch_folder

_CHECKPOINT_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise the DataFrame and truncate its lineage. Row order isn't preserved."""
    spark = df.sparkSession
    folder = scratch_folder(spark)
    df.write.parquet(f"{folder}/rows")
    checkpointed = spark.read.schema(df.schema).parquet(f"{folder}/rows")
    _CHECKPOINT_FOLDERS[checkpointed] = folder
    return checkpointed


def checkpoint_measuring(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Checkpoint the DataFrame and compute one aggregate metric in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(df.observe(observation, metric.alias("measure")))
    return checkpointed, observation.get["measure"]


def release_checkpoints(*checkpoints: DataFrame) -> None:
    """Delete the files of checkpoints that won't be read again. DataFrames that aren't checkpoints are ignored."""
    for df in checkpoints:
        if folder := _CHECKPOINT_FOLDERS.pop(df, None):
            remove_scratch_folder(df.sparkSession, folder)
