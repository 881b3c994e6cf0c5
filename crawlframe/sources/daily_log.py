"""A persistent table with idempotent appends that tolerates duplicate and late-arriving rows."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crawlframe.sources.checkpoints import checkpoint_measuring, release_checkpoints
from crawlframe.sources.folders import create_folder


class DailyLog:
    """An append-only Parquet table partitioned by the date column ``day``.

    ``keys`` must identify a row and be non-null. Duplicates must have the same day, as a batch is deduplicated only
    against the partitions it affects. With an ``hour`` column, files are sorted by hour, and only the affected hours of
    those days are read. An interrupted append leaves only complete rows, and retrying it writes the rest.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        day: str,
        hour: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.day = day
        self.periods = [day, hour] if hour else [day]
        create_folder(spark, path)

    def read(self) -> DataFrame:
        """Read all stored rows."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def add(self, df: DataFrame) -> DataFrame:
        """Append the rows with new keys, and return all stored rows for the days or hours in the batch."""
        deduplicated = df.select(*self.schema.names).dropDuplicates(self.keys)
        batch, periods = checkpoint_measuring(
            deduplicated, F.struct(*map(F.collect_set, self.periods))
        )
        period_filter = reduce(
            and_,
            (F.col(name).isin(values) for name, values in zip(self.periods, periods)),
        )
        new_rows = batch.join(
            self.read().filter(period_filter).select(*self.keys), self.keys, "left_anti"
        )
        sorted_rows = new_rows.hint("rebalance", self.day).sortWithinPartitions(
            *self.periods
        )
        sorted_rows.write.partitionBy(self.day).mode("append").parquet(self.path)
        release_checkpoints(batch)
        return self.read().filter(period_filter)
