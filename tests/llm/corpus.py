"""Small test corpora. All text is synthetic."""

import random
import re
import string
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crawlframe import llm
from crawlframe.llm.tables import SCHEMAS

SQL_FILES = {
    path.stem: path for path in sorted(Path(llm.__file__).parent.glob("*.sql"))
}

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_TO_LOWER))


def random_text(
    seed: object, word_count: int, syllables: str = "ka lo mi ne ru sta vin tor el an"
) -> str:
    """Generate `word_count` random words from the given syllables."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(word_count)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "One two three four",
    "one\ttwo\nthree\rFOUR",
    "12 345 6,7 ?!",
    "no break or\x85next\x1cline É é İ ß",
    "nul\x00byte and ﻿ mark � \U0001f600\U0001f600 漢字のテキスト é",
    "x" * 70_000,
    "y" * 40 + " " + "y" * 39 + "z " + "y" * 40,
    "la " * 3000,
    "a line\n\na line\n \na line\r\nanother\na line",
    random_text("long", 60_000),
]

# Each edge-case text with its own ID, then a duplicate row, a duplicate ID with different text, and rows with null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (4, random_text("second", 30)),
    (None, random_text("no id", 30)),
    (None, None),
]


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(
            SQL_FILES[query].read_text(encoding="utf-8")
        ).to_arrow_table()


def _to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
