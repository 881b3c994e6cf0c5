"""Follow pagination links when each start resolves them against its own base URL.

A link's target depends on the base, so a chain traverses *states*: (base, page) pairs. Most pairs are never visited,
and a host with many storefronts has far too many to enumerate. Each page therefore has one shared state with a guessed
link target. Only a base that contradicts a guess gets base-specific states, covering the blocks of pages around its
chain in URL order. The guesses and block width affect performance only, never the result.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.urls import resolve_url
from crawlframe.operators.chains import walk_chains
from crawlframe.operators.joins import grid_join, lookup
from crawlframe.operators.ordering import running_total
from crawlframe.operators.pages import page_key
from crawlframe.sources.checkpoints import (
    checkpoint,
    checkpoint_measuring,
    release_checkpoints,
)

# Factor by which the block width grows from one pass to the next.
_GROWTH = 32

# Maximum base-specific states in a pass, per stored page and per page reached by an unfinished chain.
STATES_PER_PAGE = 8

# State ID, page index in URL order, raw link, resolved link and next state ID.
_STATE_COLUMNS = ("page", "place", "next_href", "next_url", "target")


def follow_chains_from_bases(pages: DataFrame, starts: DataFrame) -> DataFrame:
    """Follow chains like ``follow_chains``, resolving every ``next_href`` against the start's own ``base``.

    All chains are traversed together by pointer doubling over the states, and each is truncated where its base
    resolves a link differently. A chain that diverges to another stored page resumes there in the next pass, with
    wider blocks. The number of passes is therefore logarithmic in chain length, however often a chain diverges. Blocks
    stop growing only if very many such chains are interleaved; each pass then still resolves at least one divergence.
    """
    key = page_key(pages)
    identity = starts.drop("url").columns
    in_url_order = running_total(
        pages.select(*key, "next_href"), [], key, F.lit(1), "place"
    )
    page_index, page_count = checkpoint_measuring(in_url_order, F.count("*"))
    states = shared_states = checkpoint(_build_shared_states(page_index))
    frontier = _with_page_index(starts, page_index, "url", "page", "inner").select(
        *identity, F.lit(0).alias("before"), "page"
    )
    prior_visits = frontier.select(
        *identity, F.col("page").alias("place"), F.col("before").alias("page_no")
    ).limit(0)
    finished, stale_checkpoints, width = [], [], 1
    while True:
        visits = _extend_chains(frontier, states, prior_visits, identity)
        release_checkpoints(*stale_checkpoints)
        diverged = visits.dropna(subset="turns_to").select(
            *identity, F.col("page_no").alias("before"), "turns_to"
        )
        diverged, diverged_count = checkpoint_measuring(
            _with_page_index(diverged, page_index, "turns_to", "place", "inner"),
            F.count("*"),
        )
        if not diverged_count:
            release_checkpoints(shared_states)
            chains = lookup(
                reduce(DataFrame.union, finished, visits),
                page_index.select("url", "place"),
                ["place"],
            )
            return lookup(
                chains.select(*identity, "url", "page_no"), pages, key, "inner"
            )

        finished.append(
            lookup(visits, diverged.select(*identity), identity, "left_anti")
        )
        prior_visits = checkpoint(
            lookup(
                visits.drop("turns_to"),
                diverged.select(*identity),
                identity,
                "left_semi",
            )
        )
        reached = prior_visits.select("base", "place").union(
            diverged.select("base", "place")
        )
        blocks, width = _select_page_blocks(
            reached, width * _GROWTH, STATES_PER_PAGE * (page_count + reached.count())
        )
        base_states = checkpoint(_build_base_states(blocks, width, page_index))
        states = shared_states.union(
            _with_state(base_states, base_states, "next_place", "target").select(
                *_STATE_COLUMNS
            )
        )
        frontier = _with_state(diverged, base_states, "place", "page").select(
            *identity, "before", "page"
        )
        stale_checkpoints = [prior_visits, base_states]


def _extend_chains(
    frontier: DataFrame, states: DataFrame, prior_visits: DataFrame, identity: list[str]
) -> DataFrame:
    """Extend each chain from its frontier, stopping before a repeated page or at a page where its base diverges."""
    page_no = F.col("page_no")
    resolved_url = resolve_url("base", "next_href")
    walked = lookup(
        walk_chains(frontier, states.select("page", "target").dropna()),
        states,
        ["page"],
    )
    divergent_url = F.when(resolved_url != F.col("next_url"), resolved_url).alias(
        "turns_to"
    )
    steps = walked.select(
        *identity, "place", (page_no + F.col("before")).alias("page_no"), divergent_url
    )
    steps = checkpoint(steps.unionByName(prior_visits, allowMissingColumns=True))

    # A page appears at most three times: from an earlier pass, as a base-specific state and as a shared state.
    before_repeat = F.get(F.sort_array(F.collect_list(page_no)), 1) - 1
    first_divergence = F.min(F.when(F.col("turns_to").isNotNull(), page_no))
    cutoffs = steps.groupBy(*identity, "place").agg(
        F.least(before_repeat, first_divergence).alias("last")
    )
    cutoffs = (
        cutoffs.dropna(subset="last")
        .groupBy(*identity)
        .agg(F.min("last").alias("last"))
    )
    valid_steps = checkpoint(
        lookup(steps, cutoffs, identity)
        .filter(page_no <= F.coalesce("last", page_no))
        .drop("last")
    )
    release_checkpoints(steps)
    return valid_steps


def _build_shared_states(page_index: DataFrame) -> DataFrame:
    """Build one shared state per page, with a guessed link target.

    The link is resolved against the page URL or, if that matches no stored page, the nearest parent path that does.
    """
    depths = F.sequence(F.lit(0), F.regexp_count("url", F.lit("/")))
    parent_url = F.concat(
        F.call_function(
            "substring_index", "url", F.lit("/"), F.size(depths) - F.col("up")
        ),
        F.lit("/"),
    )
    base = F.when(F.col("up") == 0, F.col("url")).otherwise(parent_url)
    candidates = page_index.dropna(subset="next_href").withColumn(
        "up", F.explode(depths)
    )
    resolved = candidates.withColumn("next_url", resolve_url(base, "next_href"))
    nearest_match = F.min_by(
        F.struct("next_url", "target"), F.struct(F.col("target").isNull(), "up")
    ).alias("guess")
    guesses = (
        _with_page_index(resolved, page_index, "next_url", "target")
        .groupBy("place")
        .agg(nearest_match)
    )
    with_guesses = lookup(page_index, guesses.select("place", "guess.*"), ["place"])
    return with_guesses.withColumn("page", F.col("place")).select(*_STATE_COLUMNS)


def _select_page_blocks(
    reached: DataFrame, width: int, max_states: int
) -> tuple[DataFrame, int]:
    """Return the page blocks each base has reached and their width, reduced until they fit within ``max_states``."""
    while True:
        blocks = reached.select(
            "base", F.floor(F.col("place") / width).alias("block")
        ).distinct()
        block_count = blocks.count()
        if block_count * width <= max_states:
            return blocks, width
        width = max(1, min(width // 2, max_states // block_count))


def _build_base_states(
    blocks: DataFrame, width: int, page_index: DataFrame
) -> DataFrame:
    """Build a state for every page in each base's blocks, resolving links against that base. State IDs are negative."""
    block_pages = grid_join(
        blocks, page_index.withColumn("block", F.floor(F.col("place") / width)), "block"
    )
    resolved = block_pages.withColumn("next_url", resolve_url("base", "next_href"))
    linked = _with_page_index(resolved, page_index, "next_url", "next_place")
    state_id = (-1 - F.monotonically_increasing_id()).alias("page")
    return linked.select(
        state_id, "base", "place", "next_href", "next_url", "next_place"
    )


def _with_page_index(
    df: DataFrame, page_index: DataFrame, url: str, name: str, how: str = "left"
) -> DataFrame:
    """Add column ``name`` with the index of the stored page whose URL is in column ``url``."""
    site_cols = page_key(page_index)[:-1]
    return lookup(
        df,
        page_index.select(*site_cols, "url", "place").toDF(*site_cols, url, name),
        [*site_cols, url],
        how,
    )


def _with_state(
    df: DataFrame, base_states: DataFrame, place: str, name: str
) -> DataFrame:
    """Add column ``name`` with the base-specific state ID of the page in column ``place``, or else its shared one."""
    joined = lookup(
        df,
        base_states.select("base", "place", "page").toDF("base", place, name),
        ["base", place],
    )
    return joined.withColumn(name, F.coalesce(name, place))
