"""Suffix array construction and batched sequence search for a single corpus shard."""

from collections.abc import Iterator

import numpy as np

from crawlframe.llm.arrays import lower_bounds, run_start_mask

# End-of-sequence token. It never matches, and every token array ends with it.
SENTINEL = 0


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the positions of all non-sentinel tokens, sorted by their suffixes up to the next sentinel.

    Uses prefix doubling: each pass compares twice as many tokens and sorts only the suffixes that are still tied.
    """
    num_tokens = len(tokens)
    is_sentinel = tokens == SENTINEL
    num_sentinels = np.count_nonzero(is_sentinel)
    # Give each sentinel a unique rank below all other tokens, so ties always break there, even for duplicate texts.
    ranks = tokens.astype(np.int64) + num_sentinels
    ranks[is_sentinel] = np.arange(num_sentinels)
    base = max(num_tokens, int(ranks.max(initial=0))) + 1
    suffixes = np.flatnonzero(~is_sentinel)
    tied, depth = np.arange(len(suffixes)), 1
    while len(tied):
        positions = suffixes[tied]
        keys = ranks[positions] * base + ranks[positions + depth]
        order = np.argsort(keys)
        suffixes[tied] = positions = positions[order]
        is_run_start = run_start_mask(keys[order])
        ranks[positions] = num_sentinels + np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        depth = 2 * depth
    return suffixes


def iter_match_ranges(
    tokens: np.ndarray,
    suffixes: np.ndarray,
    query: np.ndarray,
    positions: np.ndarray,
    prune_depth: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Binary-search for the suffixes of ``query``, one token at a time, until no match can be extended.

    ``positions`` must be ordered so that suffixes with equal prefixes are adjacent. Each such group is searched once.
    Yields each match length with the positions that still match, their groups, and each group's suffix array range.

    Beyond ``prune_depth`` tokens, a suffix is pruned if all its matches are suffixes of longer matches. This makes the
    cost of a long duplicated passage linear rather than quadratic in its length.
    """
    groups = np.zeros_like(positions)
    starts = np.array([0])
    ends = np.array([len(suffixes)])
    prev_tokens = tokens[suffixes - 1]
    run_ids, depth = np.cumsum(run_start_mask(prev_tokens)), 0

    def token_at(indices: np.ndarray) -> np.ndarray:
        return tokens[suffixes[indices] + depth]

    while len(positions) and len(suffixes):
        targets = query[positions + depth]
        is_active = targets != SENTINEL
        if depth >= prune_depth:
            common_prev_token = (
                prev_tokens[starts] * (run_ids[starts] == run_ids[ends - 1])
            )[groups]
            is_active &= (common_prev_token == SENTINEL) | (
                common_prev_token != query[positions - 1]
            )
        positions = positions[is_active]
        groups = groups[is_active]
        targets = targets[is_active]

        is_run_start = run_start_mask(groups) | run_start_mask(targets)
        starts = starts[groups[is_run_start]]
        ends = ends[groups[is_run_start]]
        targets = targets[is_run_start]
        starts = lower_bounds(token_at, starts, ends, targets)
        is_found = token_at(np.minimum(starts, ends - 1)) == targets
        starts = starts[is_found]
        ends = lower_bounds(token_at, starts, ends[is_found], targets[is_found] + 1)
        has_match = is_found[np.cumsum(is_run_start) - 1]
        positions = positions[has_match]
        groups = np.cumsum(is_run_start[has_match]) - 1
        depth += 1
        yield depth, positions, groups, starts, ends
