"""CSV, JSON Lines, text and Parquet exports.

Each writer writes UTF-8 part files to the folder ``name`` under ``output_dir`` and returns the number of rows written.
It overwrites a previous export of that name, but raises if the folder contains anything else. Sort order is preserved
when the part files are read in filename order.
"""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crawlframe.sources.folders import require_replaceable

# CSV options for compatibility with other tools. By default Spark escapes with backslashes and trims values.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(rows: DataFrame, output_dir: str, name: str) -> int:
    """Write CSV with a header, even if there are no rows. Null and ``''`` are both written as an empty field.

    A DataFrame with no columns produces an empty file.
    """
    if not rows.columns:
        return write_lines(rows.select(F.lit("")).limit(0), output_dir, name)
    return _write_output(
        rows, output_dir, name, "csv", {**_CSV_DIALECT, "emptyValue": ""}
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV written by ``write_csv``. Empty fields are read as null."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_DIALECT, multiLine="true", mode="FAILFAST")
        .csv(path)
    )


def write_json(rows: DataFrame, output_dir: str, name: str) -> int:
    """Write one JSON object per line, including null fields and leaving non-ASCII text unescaped."""
    return _write_output(rows, output_dir, name, "json", {"ignoreNullFields": "false"})


def read_json(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read JSON Lines written by ``write_json`` from one or more folders."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def write_lines(lines: DataFrame, output_dir: str, name: str) -> int:
    """Write a single text column, one line per row."""
    return _write_output(lines, output_dir, name, "text", {})


def write_parquet(rows: DataFrame, output_dir: str, name: str) -> int:
    """Write a Parquet table."""
    return _write_output(rows, output_dir, name, "parquet", {})


def save_and_reload(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write a Parquet table and read it back, so that later steps don't recompute the rows."""
    write_parquet(rows, output_dir, name)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{output_dir}/{name}")


def _write_output(
    rows: DataFrame,
    output_dir: str,
    name: str,
    file_format: str,
    options: Mapping[str, str],
) -> int:
    if not re.fullmatch(r"[^\W_][\w-]*", name):
        raise ValueError(
            f"An export needs a plain folder name of its own, not {name!r}."
        )
    folder = f"{output_dir}/{name}"
    observation = Observation()
    require_replaceable(rows.sparkSession, folder)
    observed = rows.observe(observation, F.count("*").alias("rows"))
    observed.write.format(file_format).options(**options).mode("overwrite").save(folder)
    return observation.get["rows"]
