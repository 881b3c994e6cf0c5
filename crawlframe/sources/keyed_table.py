"""Upsert rows into partitioned Parquet tables that persist across runs."""

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crawlframe.operators.dedup import keep_first, keep_last
from crawlframe.operators.joins import lookup
from crawlframe.sources.checkpoints import checkpoint_measuring, release_checkpoints
from crawlframe.sources.folders import create_marker, list_markers, read_marker

_MERGE, _PART = "_merge", "_part"


class _Manifest(NamedTuple):
    """A table snapshot: the partition count (``parts``) and a (merge ID, partition) pair for each of ``folders``."""

    parts: int
    folders: list[tuple[str, int]]


class KeyedTable:
    """A persistent table with one row per key. Supports only one writer at a time.

    The table is partitioned by a stored hash of ``divided_by``. The partition count is fixed to the session's shuffle
    partition count at the first write. ``divided_by`` must be derivable from the keys, and defaults to all of them.
    Choose columns that the rows of a batch share, such as site or day: a merge reads and writes only the affected
    partitions, and Spark prunes the rest. Reads are plain scans.

    A merge writes its partitions to a new folder, then commits a manifest that lists the table's folders. An
    interrupted merge leaves no commit marker, so the table is unchanged and the merge can be retried. Files are never
    deleted; see ``superseded``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        divided_by: Sequence[Column | str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.divided_by = list(divided_by or keys)
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )

    def read(
        self, columns: Sequence[str] | None = None, touched_by: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows. If ``columns`` is given, read only the keys and those columns.

        If ``touched_by`` is given, read only the partitions that its rows hash to.
        """
        manifest = self._contents()
        df = self._scan(manifest)
        if touched_by is not None and manifest.folders:
            affected_partitions = (
                self._with_parts(touched_by, manifest).select(_PART).distinct()
            )
            df = df.filter(
                F.col(_PART).isin([part for (part,) in affected_partitions.collect()])
            )
        return df.select(
            *(
                name
                for name in self.schema.names
                if columns is None or name in (*self.keys, *columns)
            )
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows, replacing existing rows with the same keys. Keys must be unique in ``df``."""
        manifest = self._contents()
        updates = self._with_parts(df.to(self.schema), manifest)
        if not manifest.folders:
            self._commit(updates, manifest)
            return
        updates, affected_partitions = checkpoint_measuring(
            updates, F.collect_set(_PART)
        )
        existing = self._scan(manifest).filter(F.col(_PART).isin(affected_partitions))
        unchanged = lookup(existing, updates.select(*self.keys), self.keys, "left_anti")
        retained_folders = [
            (merge_id, part)
            for merge_id, part in manifest.folders
            if part not in affected_partitions
        ]
        self._commit(
            unchanged.unionByName(updates), manifest._replace(folders=retained_folders)
        )
        release_checkpoints(updates)

    def insert_missing(self, df: DataFrame, among: Column | None = None) -> None:
        """Insert the rows with new keys, without rewriting existing data. Keys must be unique in ``df``.

        ``among`` is a filter that narrows the scan. It must hold for every existing row whose key is in ``df``.
        """
        existing = self.read(touched_by=df)
        candidates = existing if among is None else existing.filter(among)
        new_rows = lookup(df, candidates.select(*self.keys), self.keys, "left_anti")
        manifest = self._contents()
        self._commit(self._with_parts(new_rows.to(self.schema), manifest), manifest)

    def merge(self, df: DataFrame, order_by: Sequence[str], keep_latest: bool) -> None:
        """Merge ``df`` into the table, keeping the latest or earliest row per key according to ``order_by``.

        Late-arriving and duplicate rows are safe to merge. Partitions with no changes aren't rewritten.
        """
        # Break ties in favour of the existing row.
        existing = self.read(order_by, touched_by=df).withColumn(
            "_rank", F.lit(1 if keep_latest else -1)
        )
        candidates = (
            df.to(self.schema)
            .withColumn("_rank", F.lit(0))
            .unionByName(existing, allowMissingColumns=True)
        )
        deduplicated = (keep_last if keep_latest else keep_first)(
            candidates, self.keys, [*order_by, "_rank"]
        )
        self.upsert(deduplicated.filter(F.col("_rank") == 0))

    def superseded(self) -> list[str]:
        """List the folders replaced by later merges. They can be deleted once no reader is using them."""
        markers = list_markers(self.spark, f"{self.path}/commits")
        committed_paths = {
            path for marker in markers for path in self._paths(self._contents(marker))
        }
        return sorted(committed_paths.difference(self._paths(self._contents())))

    def _contents(self, marker: str | None = None) -> _Manifest:
        """Load the manifest from a commit marker, defaulting to the latest."""
        marker = marker or max(
            list_markers(self.spark, f"{self.path}/commits"), default=None
        )
        if marker is None:
            return _Manifest(
                int(self.spark.conf.get("spark.sql.shuffle.partitions")), []
            )
        return _Manifest(
            **json.loads(read_marker(self.spark, f"{self.path}/commits/{marker}"))
        )

    def _paths(self, manifest: _Manifest) -> list[str]:
        return [
            f"{self.path}/data/{_MERGE}={merge_id}/{_PART}={part}"
            for merge_id, part in manifest.folders
        ]

    def _scan(self, manifest: _Manifest) -> DataFrame:
        reader = self.spark.read.schema(
            StructType(list(self.schema)).add(_MERGE, "string").add(_PART, "integer")
        )
        if manifest.folders:
            reader = reader.option("basePath", f"{self.path}/data")
        return reader.parquet(*self._paths(manifest)).drop(_MERGE)

    def _with_parts(self, df: DataFrame, manifest: _Manifest) -> DataFrame:
        # Cast to the table schema first, because the hash depends on the column types.
        typed = df.to(
            StructType([field for field in self.schema if field.name in df.columns])
        )
        return typed.withColumn(
            _PART,
            F.pmod(F.xxhash64(*self.divided_by), F.lit(manifest.parts)).cast("int"),
        )

    def _commit(self, df: DataFrame, kept: _Manifest) -> None:
        latest_version = max(
            list_markers(self.spark, f"{self.path}/commits"), default=0
        )
        marker = f"{int(latest_version) + 1:09d}"
        observation = Observation()
        merge_id = f"{marker}-{uuid.uuid4().hex}"
        observed = df.hint("rebalance", _PART).observe(
            observation, F.collect_set(_PART).alias("parts")
        )
        observed.write.partitionBy(_PART).parquet(
            f"{self.path}/data/{_MERGE}={merge_id}"
        )
        manifest = kept._replace(
            folders=kept.folders
            + [(merge_id, part) for part in sorted(observation.get["parts"])]
        )
        create_marker(
            self.spark, f"{self.path}/commits/{marker}", json.dumps(manifest._asdict())
        )
