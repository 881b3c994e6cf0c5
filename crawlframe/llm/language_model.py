"""Score texts with a smoothed trigram model stored as sharded Elias-Fano tries.

The model holds every trigram in the training corpus, so it grows with the corpus and is never broadcast. Scoring scans
the texts once, shuffles their trigrams as packed ids to tasks that memory-map the matching shard, and sums the results
per text. Any task can map any shard, so lookups for a hot shard are split across as many tasks as needed.

A model directory contains ``words`` (a table), ``tries`` (one file per shard) and ``settings``, which is written last.
Executors open the tries through PyArrow, so the directory must be on a file system it supports, such as HDFS or S3.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crawlframe.llm.arrays import (
    from_lists,
    sizes_to_offsets,
    offsets_to_row_indices,
    pack_rows,
    run_start_mask,
    to_lists,
    unpack_rows,
)
from crawlframe.llm.columns import text_hash, sanitized_text
from crawlframe.llm.ngram_training import build_tries, group_by_shard
from crawlframe.llm.ngram_trie import (
    COST_UNIT,
    Shard,
    codes_to_costs,
    is_rare,
    mapped_trie,
)
from crawlframe.llm.ngram_vocabulary import (
    COMMON_WORDS,
    WORD_COUNTS_SCHEMA,
    Vocabulary,
    count_words,
    hash_tokens,
)
from crawlframe.llm.tasks import batch_by_size, iter_chunks, share
from crawlframe.session import eager_shuffle_cleanup
from crawlframe.sources.folders import create_folder, qualify_uri, scratch_folder

TOKENS_PER_SHARD = 2_500_000

# Absolute discounts for bigram and trigram counts. The discounted mass is redistributed to lower-order n-grams.
DISCOUNTS = (0.8, 0.9)

# Batch sizes: bytes of packed trigrams per lookup, and partial costs per aggregation.
_LOOKUP_BYTES = _COSTS_PER_SUM = 1 << 20

_TEXT_KEYS = ["doc_id", "text_hash"]
_METRIC_TYPES = {
    "copies": "long",
    "n_tokens": "long",
    "n_known": "long",
    "add_one": "double",
    "cost": "long",
}


@dataclass(frozen=True)
class LanguageModel:
    """A handle to a stored model. ``tokens`` is the training token count and ``words`` is the vocabulary size."""

    folder: str
    vocabulary: Broadcast
    tokens: int
    words: int
    shards: int
    has_split_roots: bool


def train_language_model(
    docs: DataFrame,
    model_dir: str | None = None,
    discounts: tuple[float, float] = DISCOUNTS,
    tokens_per_shard: int = TOKENS_PER_SHARD,
    common_words: int = COMMON_WORDS,
) -> LanguageModel:
    """Train a trigram model on the ``text`` of every row, including duplicates. Sharding does not affect scores.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. A null text yields only
    that token. ``model_dir`` must not already contain a model; if omitted, the model lasts only until the application
    ends. ``common_words`` limits how many words are broadcast. The rest stay in their shards and score the same.
    """
    if not all(0 < discount < 1 for discount in discounts):
        raise ValueError("Discounts must lie strictly between 0 and 1.")
    spark = docs.sparkSession
    output_dir = model_dir or scratch_folder(spark)
    with eager_shuffle_cleanup(spark):
        count_words(docs).write.parquet(f"{output_dir}/words")
        model = _open_model(spark, output_dir, tokens_per_shard, common_words)
        create_folder(spark, f"{output_dir}/tries")
        num_trigrams = build_tries(
            docs,
            model.vocabulary,
            model.shards,
            qualify_uri(spark, f"{output_dir}/tries"),
            discounts,
        )
    metadata = {
        "tokens_per_shard": tokens_per_shard,
        "common_words": common_words,
        "shards": model.shards,
    }
    settings = (
        F.lit(value).alias(name)
        for name, value in {**metadata, "trigrams": num_trigrams}.items()
    )
    spark.range(0, 1, 1, 1).select(*settings).write.json(f"{output_dir}/settings")
    return model


def load_language_model(spark: SparkSession, model_dir: str) -> LanguageModel:
    """Load a previously trained model. Fails if training did not finish, because ``settings`` will be missing."""
    settings = spark.read.json(f"{model_dir}/settings").first()
    if "shards" not in settings:
        raise ValueError(
            f"{model_dir} holds a model in an earlier layout, which has to be trained again."
        )
    return _open_model(
        spark, model_dir, settings.tokens_per_shard, settings.common_words
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's ``n_tokens``, its in-vocabulary token count ``n_known``, and two log10 probabilities.

    ``score`` comes from the trigram model. ``base_score`` comes from a unigram baseline with add-one smoothing, which
    shows how much context contributes. A null or empty text is scored as just the end-of-text token. The result is
    deduplicated on id and text, treating null ids as equal.
    """

    def mean_per_copy(name: str) -> Column:
        return F.sum(name) / F.sum("copies")

    log_normalizer = math.log10(model.tokens + model.words + 1)
    return (
        _compute_partial_metrics(docs, model)
        .groupBy(*_TEXT_KEYS)
        .agg(
            mean_per_copy("n_tokens").cast("long").alias("n_tokens"),
            mean_per_copy("n_known").cast("long").alias("n_known"),
            (
                mean_per_copy("add_one") - mean_per_copy("n_tokens") * log_normalizer
            ).alias("base_score"),
            (-mean_per_copy("cost") * COST_UNIT).alias("score"),
        )
        .drop("text_hash")
    )


def _open_model(
    spark: SparkSession, model_dir: str, tokens_per_shard: int, common_words: int
) -> LanguageModel:
    vocabulary = Vocabulary(
        spark.read.schema(WORD_COUNTS_SCHEMA).parquet(f"{model_dir}/words"),
        tokens_per_shard,
        common_words,
    )
    metadata = (
        vocabulary.tokens,
        vocabulary.words,
        vocabulary.layout.size,
        vocabulary.layout.split_ids > 0,
    )
    return LanguageModel(model_dir, share(spark, vocabulary), *metadata)


def _compute_partial_metrics(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute partial sums of the ``_METRIC_TYPES`` columns, in one or more rows per text.

    Common-word metrics are computed map-side. Shard lookups add the metrics for rare words and contexts.
    A text has only a few trigrams per shard, so both shuffles use packed rows: each row holds arrays of keys and
    metrics for all texts in a chunk that share a destination. All-zero arrays are left null.
    """
    spark = docs.sparkSession
    vocabulary_bc = model.vocabulary
    tries_uri = qualify_uri(spark, f"{model.folder}/tries")
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    column_types = {
        "doc_id": docs.schema["doc_id"].dataType.simpleString(),
        "text_hash": "int",
        **_METRIC_TYPES,
    }
    arrays_ddl = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in column_types.items()
    )
    shuffle_schema = StructType.fromDDL(
        f"shard int, {arrays_ddl}, size array<int>, packed binary"
    )
    arrow_schema = to_arrow_schema(shuffle_schema)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            offsets, tokens = hash_tokens(chunk["text"])
            trigrams = vocabulary_bc.value.trigrams(offsets, tokens)
            # A negative shard id marks metrics that need no lookup. The hash distributes them across tasks.
            passthrough_shards = np.full(
                len(chunk), -1 - chunk["text_hash"][0].as_py() % num_partitions
            )
            yield _pack_by_shard(
                arrow_schema,
                passthrough_shards,
                chunk,
                _compute_common_word_metrics(
                    vocabulary_bc.value, offsets, trigrams[:, 2]
                ),
            )

            lookup_indices = np.flatnonzero(trigrams[:, 0])
            shards = vocabulary_bc.value.layout.shards(
                *trigrams.take(lookup_indices, 0).T
            )
            shards, trigram_indices = np.divmod(
                np.sort(shards.astype(np.int64) << 32 | lookup_indices), 1 << 32
            )
            row_indices = offsets_to_row_indices(offsets)[trigram_indices]
            run_starts = np.flatnonzero(
                run_start_mask(shards) | run_start_mask(row_indices)
            )
            texts = chunk.select(_TEXT_KEYS).take(row_indices[run_starts])
            sizes = np.diff(run_starts, append=len(row_indices))
            packed = pack_rows(
                trigrams.take(trigram_indices, 0).view(np.uint64),
                np.flatnonzero(run_start_mask(shards)),
            )
            yield _pack_by_shard(
                arrow_schema, shards[run_starts], texts, {"size": sizes}, packed=packed
            )

    def look_up_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in group_by_shard(batches):
            if shard < 0:
                yield from shard_batches
                continue
            is_split = vocabulary_bc.value.layout.owner(shard) is not None
            with mapped_trie(f"{tries_uri}/{shard}.arrow", Shard) as trie:
                for chunk in iter_chunks(shard_batches, _LOOKUP_BYTES, "packed"):
                    costs, counts = trie.look_up(
                        unpack_rows(chunk["packed"], 3),
                        vocabulary_bc.value.unigram_codes,
                        is_split,
                    )
                    token_metrics = {
                        "cost": costs,
                        **(_metrics_from_counts(counts) if counts.any() else {}),
                    }
                    texts = _unpack_shard_rows(chunk, ["size"])
                    partition_keys = texts["text_hash"].to_numpy() % num_partitions
                    offsets, order = sizes_to_offsets(
                        texts["size"].to_numpy()
                    ), np.argsort(partition_keys)
                    metrics = {
                        name: np.add.reduceat(values, offsets[:-1])[order]
                        for name, values in token_metrics.items()
                    }
                    yield _pack_by_shard(
                        arrow_schema, partition_keys[order], texts.take(order), metrics
                    )

    def sum_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aggregations = [(name, "sum") for name in _METRIC_TYPES]
        for batch_group in batch_by_size(
            (_unpack_shard_rows(batch, _METRIC_TYPES) for batch in batches),
            len,
            _COSTS_PER_SUM,
        ):
            sums = (
                pa.Table.from_batches(batch_group)
                .group_by(_TEXT_KEYS, use_threads=False)
                .aggregate(aggregations)
            )
            yield from sums.select(
                [*_TEXT_KEYS, *map("_".join, aggregations)]
            ).rename_columns(list(column_types)).to_batches()

    def shuffle_by_shard(df: DataFrame) -> DataFrame:
        return df.hint("rebalance", "shard").sortWithinPartitions("shard")

    lookup_requests = docs.select(
        "doc_id", text_hash(), sanitized_text().alias("text")
    ).mapInArrow(route_to_shards, shuffle_schema)
    lookup_results = shuffle_by_shard(lookup_requests).mapInArrow(
        look_up_trigrams, shuffle_schema
    )
    return shuffle_by_shard(lookup_results).mapInArrow(
        sum_metrics,
        ", ".join(f"{name} {dtype}" for name, dtype in column_types.items()),
    )


def _metrics_from_counts(counts: np.ndarray) -> dict[str, np.ndarray]:
    return {"n_known": counts > 0, "add_one": np.log10(counts + 1)}


def _compute_common_word_metrics(
    vocabulary: Vocabulary, offsets: np.ndarray, ids: np.ndarray
) -> dict[str, np.ndarray]:
    is_common = ~is_rare(ids, len(vocabulary.counts))
    ids = ids * is_common
    token_metrics = {
        "cost": codes_to_costs(vocabulary.unigram_codes[ids] * is_common),
        **_metrics_from_counts(vocabulary.counts[ids]),
    }
    sums = {
        name: np.add.reduceat(values, offsets[:-1])
        for name, values in token_metrics.items()
    }
    return {
        "copies": np.ones(len(offsets) - 1, np.int64),
        "n_tokens": np.diff(offsets),
        **sums,
    }


def _pack_by_shard(
    schema: pa.Schema,
    shards: np.ndarray,
    texts: pa.RecordBatch,
    metrics: dict[str, np.ndarray],
    **extra_columns: pa.Array,
) -> pa.RecordBatch:
    """Pack text keys and metrics into array columns, with one row per run of equal shard ids."""
    run_starts = np.flatnonzero(run_start_mask(shards))
    flat_columns = {name: texts[name] for name in _TEXT_KEYS} | metrics
    columns = {
        name: to_lists(np.append(run_starts, len(shards)), values)
        for name, values in flat_columns.items()
    }
    columns |= {"shard": pa.array(shards[run_starts]), **extra_columns}
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(len(run_starts))).cast(field.type)
            for field in schema
        ],
        schema,
    )


def _unpack_shard_rows(
    batch: pa.RecordBatch, metric_names: Iterable[str]
) -> pa.RecordBatch:
    columns = {name: pc.list_flatten(batch[name]) for name in _TEXT_KEYS}
    sizes = pc.list_value_length(batch["doc_id"])
    for name in metric_names:
        _, values = from_lists(batch[name])
        is_valid = np.repeat(batch[name].is_valid(), sizes)
        columns[name] = np.zeros(len(is_valid), values.dtype)
        columns[name][is_valid] = values
    return pa.record_batch(columns)
