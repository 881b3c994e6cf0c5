"""Helpers for running streaming queries and writing to their sinks.

Crawl log rows can arrive days late or be duplicated, and neither may affect the results. The queries therefore use
no watermarks, and no streaming state, which would grow without bound. State is kept in tables instead, and a batch
reads only the days or partitions it touches. Any sink may receive a replayed batch after a failure.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from crawlframe.operators.joins import lookup
from crawlframe.sources.daily_log import DailyLog
from crawlframe.sources.keyed_table import KeyedTable


def append_to_table(stream: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Append the stream's available rows to the Parquet table ``name`` exactly once, and return the table."""
    path = f"{output_dir}/{name}"
    _drain(stream.writeStream.format("parquet").option("path", path), output_dir, name)
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def upsert_earliest(
    stream: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_dir: str,
    name: str,
    divided_by: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert the earliest row per key, according to ``order_by``, into the table ``name`` and return the table."""
    table = KeyedTable(
        stream.sparkSession, f"{output_dir}/{name}", stream.schema, keys, divided_by
    )
    for_each_batch(
        stream,
        lambda batch: table.merge(batch, order_by, keep_latest=False),
        output_dir,
        name,
    )
    return table.read()


@dataclass(frozen=True)
class SummarySpec:
    """An incremental aggregation grouped by ``groups``. Each group must fall within a single ``day`` partition.

    ``totals`` maps column names to aggregate functions whose results can be re-aggregated: ``sum``, ``min`` or ``max``.
    The ``derived`` columns are computed from those aggregates.
    """

    groups: Sequence[str]
    day: Column
    totals: Mapping[str, Callable[[str], Column]]
    derived: Mapping[str, Column]

    def of(self, df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Aggregate ``df``, which may contain both raw and previously aggregated rows."""
        aggs = (agg_func(name).alias(name) for name, agg_func in self.totals.items())
        return (
            df.groupBy(*self.groups)
            .agg(*aggs, *extra_aggs)
            .withColumns(dict(self.derived))
        )


def maintain_summary(
    stream: DataFrame, key: str, summary: SummarySpec, output_dir: str, name: str
) -> DataFrame:
    """Incrementally aggregate the stream, deduplicated by ``key``, into the table ``name`` and return the table.

    A log records the batch in which each row first appeared, and a batch merges only its new rows into the stored
    aggregates. Each group stores the last batch applied to it, so replaying a batch after a failure is idempotent.
    """
    spark = stream.sparkSession
    last_batch = F.max("batch").alias("batch")
    dated_stream = stream.withColumns({"day": summary.day, "batch": F.lit("")})
    dedup_log = DailyLog(
        spark, f"{output_dir}/{name}_log", dated_stream.schema, [key], "day"
    )
    schema = summary.of(dated_stream, last_batch).schema
    table = KeyedTable(
        spark, f"{output_dir}/{name}", schema, summary.groups, [summary.day]
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        # Batch IDs restart if the checkpoint is lost, but the query ID changes too, so the pair stays unique.
        batch_key = F.lit(
            f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}/{batch_id}"
        )
        logged_rows = dedup_log.add(batch.withColumn("batch", batch_key))
        new_rows = logged_rows.filter(F.col("batch") == batch_key).drop("batch")
        combined = new_rows.unionByName(
            table.read(touched_by=batch), allowMissingColumns=True
        )
        aggregated = summary.of(combined, last_batch, F.count(key).alias("fresh"))
        updates = aggregated.filter(
            (F.col("fresh") > 0) & ~F.col("batch").eqNullSafe(batch_key)
        )
        table.upsert(updates.withColumn("batch", batch_key))

    _drain(dated_stream.writeStream.foreachBatch(upsert_batch), output_dir, name)
    return table.read().drop("batch")


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame], object],
    output_dir: str,
    name: str,
) -> None:
    """Call ``handler`` on each available micro-batch. A batch may be replayed after a failure."""
    _drain(
        stream.writeStream.foreachBatch(lambda batch, _: handler(batch)),
        output_dir,
        name,
    )


def _drain(writer: DataStreamWriter, output_dir: str, name: str) -> None:
    query = (
        writer.option("checkpointLocation", f"{output_dir}/progress/{name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
