"""Rank tracking for titles across successive searches for the same term."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.operators.joins import lookup
from crawlframe.operators.ordering import top_per_group


def compute_rank_movements(searches: DataFrame) -> DataFrame:
    """Return rank statistics and the latest movement for each ``search_term`` and every ``title`` ever ranked for it.

    ``searches`` has one row per ``response_id``, with ``received_at`` and the array ``titles``, and is read three
    times. A title's rank is its first 1-based position in that array. ``share`` is the fraction of the term's searches
    that include the title. ``movement`` compares the term's two latest searches: ``up``, ``down``, ``same``,
    ``entered``, ``dropped``, or ``absent`` from both.

    Each task emits only its two latest searches per term, so the full history of a popular term is never sorted.
    """
    term_stats = (
        top_per_group(
            searches.drop("titles"),
            ["search_term"],
            [F.desc("received_at"), F.desc("response_id")],
            2,
        )
        .groupBy("search_term")
        .agg(
            *(
                F.max(F.when(F.col("place") == place, F.col("response_id"))).alias(
                    f"id_{place}"
                )
                for place in (1, 2)
            )
        )
        .join(
            searches.groupBy("search_term").agg(F.count("*").alias("searches")),
            "search_term",
        )
    )
    ranks = (
        searches.select(
            "search_term", "response_id", F.posexplode("titles").alias("index", "title")
        )
        .filter(F.col("title").isNotNull())
        .groupBy("search_term", "title", "response_id")
        .agg((F.min("index") + 1).alias("rank"))
    )

    def rank_in_search(id_column: str) -> Column:
        return F.min(F.when(F.col("response_id") == F.col(id_column), F.col("rank")))

    return (
        lookup(ranks, term_stats, ["search_term"])
        .groupBy("search_term", "title")
        .agg(
            F.count("*").alias("appearances"),
            (F.count("*") / F.max("searches")).alias("share"),
            F.min("rank").alias("best_rank"),
            F.avg("rank").alias("mean_rank"),
            rank_in_search("id_1").alias("latest_rank"),
            rank_in_search("id_2").alias("previous_rank"),
        )
        .withColumn(
            "movement", _classify_movement(F.col("latest_rank"), F.col("previous_rank"))
        )
    )


def _classify_movement(latest: Column, previous: Column) -> Column:
    return (
        F.when(
            latest.isNull(), F.when(previous.isNull(), "absent").otherwise("dropped")
        )
        .when(previous.isNull(), "entered")
        .when(latest < previous, "up")
        .when(latest > previous, "down")
        .otherwise("same")
    )
