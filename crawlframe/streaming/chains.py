"""Pagination chains, updated incrementally as pages and start URLs arrive."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.urls import site_root
from crawlframe.operators.joins import lookup
from crawlframe.operators.pagination import build_chain_steps, parse_linked_pages
from crawlframe.sources.checkpoints import (
    checkpoint,
    checkpoint_measuring,
    release_checkpoints,
)
from crawlframe.sources.folders import resolve_output_folder
from crawlframe.sources.keyed_table import KeyedTable
from crawlframe.sources.tables import (
    FETCH_ORDER,
    spread,
    stream_all_fetches,
    stream_table,
)
from crawlframe.streaming.runner import for_each_batch

# Maximum partition-pruned traversals before a chain that keeps reaching new sites falls back to a full scan of links.
LOCAL_WALKS = 3

_PAGE = ["kind", "url"]
_STEP = ["start_id", "page_no"]


class ChainStore:
    """Persisted pagination chains, one per start. Pages are parsed once, and only invalidated chains are recomputed.

    All three tables are partitioned by site. ``pages`` stores each page's latest status and next link. ``steps`` stores
    each chain's pages and terminal step; a shortened chain leaves tombstones with a null ``outcome``. ``visitors`` is a
    reverse index from a URL to every start that ever reached it, used to find chains that began on other sites.

    Out-of-order, late and duplicate fetches and starts are supported. Each chain is updated atomically, so an
    interrupted update leaves it unchanged, and replaying the batch completes the update.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, local_walks: int = LOCAL_WALKS
    ):
        def open_table(
            name: str, columns_ddl: str, keys: list[str], url_column: str = "url"
        ) -> KeyedTable:
            schema = f"kind string, url string, {columns_ddl}"
            return KeyedTable(
                spark, f"{output_dir}/{name}", schema, keys, [site_root(url_column)]
            )

        link_ddl = "status int, next_url string"
        start_ddl = "start_id bigint, start_url string"
        self.pages = open_table(
            "linked_pages", f"{link_ddl}, fetched_at timestamp, fetch_id bigint", _PAGE
        )
        self.visitors = open_table("page_visitors", start_ddl, [*_PAGE, "start_id"])
        step_ddl = (
            f"{link_ddl}, {start_ddl}, page_no int, outcome string, last_url string"
        )
        self.steps = open_table("chain_steps", step_ddl, _STEP, "start_url")
        self.local_walks = local_walks

    def add_fetches(self, fetches: DataFrame) -> int:
        """Merge the links from ``fetches``, which must have a ``kind`` column. Return the number of recomputed chains."""
        new_pages = checkpoint(parse_linked_pages(spread(fetches)))
        self.pages.merge(new_pages, FETCH_ORDER, keep_latest=True)
        link = F.struct("status", "next_url")
        outcome = F.col("outcome")
        links = new_pages.select(*_PAGE, link.alias("link"))
        visitors = lookup(
            self.visitors.read(touched_by=new_pages), links, _PAGE, "left_semi"
        )
        steps = lookup(self.steps.read(touched_by=visitors), links, _PAGE, "inner")
        # Skip cycle steps: the same page appears earlier in the chain and is compared there.
        is_stale = (outcome == "missing") | (
            (outcome != "cycle") & ~link.eqNullSafe(F.col("link"))
        )
        recomputed_count = self.add_starts(_select_starts(steps.filter(is_stale)))
        release_checkpoints(new_pages)
        return recomputed_count

    def add_starts(self, starts: DataFrame) -> int:
        """Build and upsert the chains for ``starts`` and return their count. A start's kind and URL must not change."""
        starts, start_count = checkpoint_measuring(
            starts.select("start_id", *_PAGE).distinct(), F.count("*")
        )
        if start_count:
            start_urls = starts.select("start_id", F.col("url").alias("start_url"))
            existing_steps = lookup(
                self.steps.read(touched_by=start_urls),
                start_urls,
                ["start_id"],
                "left_semi",
            )
            traversals = self._walk(
                starts,
                starts.select("url").union(existing_steps.select("url").dropna()),
            )
            steps = lookup(
                reduce(DataFrame.union, traversals), start_urls, ["start_id"]
            )
            self.visitors.insert_missing(
                steps.select(*self.visitors.schema.names).dropna().distinct()
            )
            tombstones = lookup(
                existing_steps.select(*_STEP, "start_url"),
                steps.select(*_STEP),
                _STEP,
                "left_anti",
            )
            updated_steps = steps.unionByName(
                tombstones, allowMissingColumns=True
            ).select(*existing_steps.columns)
            self.steps.upsert(updated_steps.subtract(existing_steps))
            release_checkpoints(*traversals)
        release_checkpoints(starts)
        return start_count

    def chains(self) -> DataFrame:
        """Return the pages reachable from each start, numbered in crawl order, with their latest ``fetch_id``."""
        visited = self.steps.read().filter(F.col("outcome") == "visited")
        with_fetch_ids = lookup(visited, self.pages.read(["fetch_id"]), _PAGE)
        return with_fetch_ids.select(
            *_STEP, "kind", F.col("url").alias("page_url"), "fetch_id"
        )

    def endings(self) -> DataFrame:
        """Return each chain's length and stop reason. Fetching ``stop_url`` resumes a ``missing`` or ``failed`` chain."""
        last_steps = (
            self.steps.read()
            .filter(F.col("outcome") != "visited")
            .withColumn("pages", F.col("page_no") - 1)
        )
        renames = {"outcome": "ending", "url": "stop_url", "status": "stop_status"}
        return last_steps.select(
            "start_id", "kind", "pages", "last_url", *renames
        ).withColumnsRenamed(renames)

    def _walk(self, starts: DataFrame, scope_urls: DataFrame) -> list[DataFrame]:
        """Traverse the chains from ``starts`` and return their steps as one checkpointed DataFrame per traversal.

        The first traversal reads only the site partitions of ``scope_urls``. A chain that ends at a ``missing`` page
        stored in an unread partition is incomplete, and is traversed again over all the sites it has reached.
        """
        traversals = []
        while True:
            pages = self.pages.read(
                touched_by=scope_urls if len(traversals) < self.local_walks else None
            )
            steps = build_chain_steps(pages, starts)
            release_checkpoints(scope_urls)
            missing_steps = steps.filter(F.col("outcome") == "missing")
            resolvable_steps = lookup(
                missing_steps,
                self.pages.read([], touched_by=missing_steps),
                _PAGE,
                "left_semi",
            )
            incomplete_ids, incomplete_count = checkpoint_measuring(
                resolvable_steps.select("start_id"), F.count("*")
            )
            if not incomplete_count:
                release_checkpoints(incomplete_ids)
                return [*traversals, steps]
            traversals.append(
                checkpoint(lookup(steps, incomplete_ids, ["start_id"], "left_anti"))
            )
            scope_urls = checkpoint(
                lookup(steps, incomplete_ids, ["start_id"], "left_semi")
            )
            starts = scope_urls.filter(F.col("page_no") == 1).select(*starts.columns)
            release_checkpoints(steps, incomplete_ids)


def stream_pagination_chains(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each start's pagination chain, recomputing only chains that new fetches extend, truncate or reroute."""
    output_path = resolve_output_folder(spark, output_dir, "stream_pagination_chains")
    store = ChainStore(spark, output_path)
    # Process fetches first, so that a new start is traversed once rather than once per batch of fetches.
    for_each_batch(
        stream_all_fetches(spark, data_dir),
        store.add_fetches,
        output_path,
        "linked_pages",
    )
    for_each_batch(
        stream_table(spark, data_dir, "crawl_starts"),
        store.add_starts,
        output_path,
        "chain_steps",
    )
    return store.chains()


def _select_starts(steps: DataFrame) -> DataFrame:
    return steps.select("start_id", "kind", F.col("start_url").alias("url"))
