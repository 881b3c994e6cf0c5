"""Corpus tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Typical schemas. Not enforced on read, as a table may have extra columns or other types for item ids and labels.
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table using its stored schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fingerprint(table: DataFrame) -> int:
    """Hash the path, size and modification time of a stored table's non-empty files. No data columns are read."""
    hashes = table.select(
        F.xxhash64(
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_modification_time",
        )
    )
    return (
        hashes.toDF("file").distinct().agg(F.zeroifnull(F.bit_xor("file"))).first()[0]
    )
