"""Encode documents to SentencePiece token ids and decode them again, without a shuffle."""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from crawlframe.llm.pieces import SentencePieceModel
from crawlframe.llm.tasks import map_texts, share

DEFAULT_MODEL = "piece_bpe_32k.model"

_CHUNK_BYTES = 1 << 21


def load_tokenizer(model_path: str | None = None) -> SentencePieceModel:
    """Load a model file, by default ``$TOKENIZER_DIR/piece_bpe_32k.model``. Only the driver needs access to it."""
    if model_path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the path of a model file, or set TOKENIZER_DIR to the folder of {DEFAULT_MODEL}."
        )
    return SentencePieceModel(
        Path(
            model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
    )


def encode_documents(
    docs: DataFrame, model: SentencePieceModel, round_trip: bool = False
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` (no BOS or EOS) for every row, even if its ``doc_id`` is duplicate or null.

    Null or empty text yields no tokens. With ``round_trip``, the ids are also decoded into a ``decoded`` column.
    """
    model_bc = share(docs.sparkSession, model)

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = model_bc.value.encode(texts)
        return [ids, model_bc.value.decode(ids)] if round_trip else [ids]

    schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return map_texts(docs, encode, schema, chunk_bytes=_CHUNK_BYTES)


def decode_documents(encoded: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``ids`` for every row.

    Null token ids are skipped, and a null array decodes to an empty string. An out-of-vocabulary id fails the job.
    """
    model_bc = share(encoded.sparkSession, model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": model_bc.value.decode(batch["ids"])}
            )

    df = encoded.select("doc_id", F.array_compact("ids").alias("ids"))
    return df.mapInArrow(
        decode,
        StructType()
        .add("doc_id", df.schema["doc_id"].dataType)
        .add("text", StringType()),
    )
