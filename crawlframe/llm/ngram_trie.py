"""One shard of a trigram model, stored as a compressed trie in a memory-mapped file.

The layout follows Pibiri and Venturini (2017). A trigram is rooted at its middle word, so one lookup finds everything
needed for its probability. Each root has two sets of children: next words (followers) and previous words (contexts).
A context's children are the third words, encoded by their rank among the root's followers, which is far smaller than
their id.

A split root's context is stored only in the shards that hold one of its trigrams. Its back-off cost is therefore added
one token earlier, by the bigram of the same two words, and subtracted again if the trigram is found.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np

from crawlframe.llm.array_files import mapped_arrays, save_arrays
from crawlframe.llm.arrays import (
    unique_with_inverse,
    sizes_to_offsets,
    run_start_mask,
    run_length_encode,
)
from crawlframe.llm.elias_fano import EliasFano

# A probability is stored as a one-byte code whose square is its cost. This is one unit of cost in log10 probability.
COST_UNIT = 16 / 255**2


def is_rare(ids: np.ndarray, n_common: int) -> np.ndarray:
    """Return a mask of the ids that are rare-word hashes, i.e. outside ``[0, n_common)``. Id 0 is the unknown word."""
    return ids.view(np.uint64) >= n_common


def to_local_ids(ids: np.ndarray, n_common: int, rare_words: np.ndarray) -> np.ndarray:
    """Map to shard-local ids, numbering the sorted ``rare_words`` after the common ones. Other rare words map to 0."""
    local_ids = ids.copy()
    rare_idx = np.flatnonzero(is_rare(ids, n_common))
    positions = np.searchsorted(rare_words, ids[rare_idx])
    is_found = (
        rare_words.take(positions, mode="clip") == ids[rare_idx]
        if len(rare_words)
        else False
    )
    local_ids[rare_idx] = (n_common + positions) * is_found
    return local_ids


def quantise(probs: np.ndarray) -> np.ndarray:
    """Quantise each probability to a byte. The scale is the same in every shard, finest near 1, and ends at 1e-16."""
    return (
        np.sqrt(np.abs(np.log10(probs)) / COST_UNIT)
        .round()
        .clip(0, 255)
        .astype(np.uint8)
    )


def codes_to_costs(codes: np.ndarray) -> np.ndarray:
    """Convert quantised probabilities to costs. Costs are integers, so their sums don't depend on summation order."""
    return np.square(codes, dtype=np.int64)


class GlobalCounts(NamedTuple):
    """Counts summed across all shards for selected bigrams and, where ``firsts`` is 0, unigrams.

    ``counts`` is each n-gram's frequency. As a context, it is followed by ``totals`` tokens of ``kinds`` distinct words.
    """

    firsts: np.ndarray
    lasts: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray


_EMPTY_GLOBAL_COUNTS = GlobalCounts(*np.empty((5, 0), np.int64))


class Level(NamedTuple):
    """One trie level: the children of all nodes in the level above, encoded as two monotone sequences.

    ``pointers`` holds the start offset of each node's children. ``labels`` holds each child's label plus the last value
    before its sibling group, so a child is found by a successor search relative to its context.
    """

    pointers: EliasFano
    labels: EliasFano

    @classmethod
    def of(cls, parents: np.ndarray, labels: np.ndarray, n_parents: int) -> "Level":
        """Build a level from children sorted by parent and label."""
        gaps = np.where(run_start_mask(parents), labels + 1, np.diff(labels, prepend=0))
        child_counts = np.bincount(parents, minlength=n_parents)
        return cls(
            EliasFano.of(sizes_to_offsets(child_counts)),
            EliasFano.of(sizes_to_offsets(gaps)),
        )

    def find(
        self, parents: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of each parent's child with that label (-1 if absent), and its rank among siblings."""
        bits = int(labels.max(initial=0)).bit_length()
        query_keys, inverse = unique_with_inverse(parents << bits | labels)
        nodes, run_lengths = run_length_encode(query_keys >> bits)
        offsets = self.pointers.at(nodes)
        starts, ends, bases = (
            np.repeat(column, run_lengths)
            for column in (
                offsets,
                self.pointers.at(nodes + 1),
                self.labels.at(offsets),
            )
        )
        positions = self.labels.find(bases + (query_keys & (2**bits - 1)) + 1) - 1
        positions[(positions < 0) | (positions >= ends)] = -1
        return positions[inverse], (positions - starts)[inverse]


class Trie(NamedTuple):
    """The n-grams for consecutive root ids starting at ``first_root``, with quantised probabilities and back-offs."""

    first_root: np.ndarray
    root_backoffs: np.ndarray
    followers: Level
    follower_chances: np.ndarray
    onward_backoffs: np.ndarray
    contexts: Level
    context_backoffs: np.ndarray
    thirds: Level
    third_chances: np.ndarray

    @classmethod
    def of(
        cls,
        ids: np.ndarray,
        counts: np.ndarray,
        unigram_probs: np.ndarray,
        discounts: tuple[float, float],
        global_counts: GlobalCounts = _EMPTY_GLOBAL_COUNTS,
    ) -> "Trie":
        """Build a trie from the counts of distinct trigrams, smoothed by interpolated absolute discounting.

        Each row of ``ids`` holds the root, the previous word and the next word, as indices into ``unigram_probs``. A
        zero-count row only adds its context and, unless its last id is 0, its bigram.
        """
        roots, prev_words, words = ids.T
        first_root = np.array([roots.min() if len(roots) else 0], np.int64)
        roots = roots - first_root
        bits = len(unigram_probs).bit_length()
        n_roots = int(roots.max(initial=0)) + 1
        id_mask = 2**bits - 1
        global_bigram_keys = (
            global_counts.firsts - first_root
        ) << bits | global_counts.lasts
        global_context_keys = (
            global_counts.lasts - first_root
        ) << bits | global_counts.firsts

        def compute_context_stats(
            keys: np.ndarray, group_idx: np.ndarray, counts: np.ndarray
        ) -> Iterator[np.ndarray]:
            for weights, sums in (
                (counts, global_counts.totals),
                (counts > 0, global_counts.kinds),
            ):
                yield _apply_global_counts(
                    keys,
                    np.bincount(group_idx, weights, len(keys)),
                    global_context_keys,
                    sums,
                )

        keys, context_idx = unique_with_inverse(roots << bits | prev_words)
        contexts = Level.of(keys >> bits, keys & id_mask, n_roots)
        totals, distinct_counts = compute_context_stats(keys, context_idx, counts)
        backoffs = _backoff_weights(totals, distinct_counts, discounts[1])

        keys, bigram_idx = unique_with_inverse((roots << bits | words)[words > 0])
        counts, context_idx = counts[words > 0], context_idx[words > 0]
        bigram_counts = _apply_global_counts(
            keys,
            np.bincount(bigram_idx, counts),
            global_bigram_keys,
            global_counts.counts,
        )
        roots, words = keys >> bits, keys & id_mask
        root_totals, distinct_counts = compute_context_stats(
            np.arange(n_roots) << bits, roots, bigram_counts
        )
        root_backoffs = _backoff_weights(root_totals, distinct_counts, discounts[0])
        bigram_probs = (bigram_counts - discounts[0]) / root_totals[
            roots
        ] + root_backoffs[roots] * unigram_probs[words]
        global_backoffs = quantise(
            _backoff_weights(global_counts.totals, global_counts.kinds, discounts[1])
        ) * (global_counts.firsts != global_counts.lasts)
        onward_backoffs = _apply_global_counts(
            keys, np.zeros(len(keys), np.uint8), global_bigram_keys, global_backoffs
        )
        bigram_fields = (
            quantise(root_backoffs),
            Level.of(roots, words, n_roots),
            quantise(bigram_probs),
            onward_backoffs,
        )

        counts, context_idx, bigram_idx = (
            column[counts > 0] for column in (counts, context_idx, bigram_idx)
        )
        trigram_codes = quantise(
            (counts - discounts[1]) / totals[context_idx]
            + backoffs[context_idx] * bigram_probs[bigram_idx]
        )
        ranks = (np.arange(len(roots)) - sizes_to_offsets(np.bincount(roots))[roots])[
            bigram_idx
        ]
        del keys, roots, words, counts, bigram_idx, bigram_counts, bigram_probs, totals
        order = np.argsort(context_idx << bits | ranks, kind="stable")
        trigram_level = Level.of(context_idx[order], ranks[order], len(backoffs))
        return cls(
            first_root,
            *bigram_fields,
            contexts,
            quantise(backoffs),
            trigram_level,
            trigram_codes[order],
        )

    def costs(
        self,
        roots: np.ndarray,
        prev_words: np.ndarray,
        words: np.ndarray,
        unigram_codes: np.ndarray,
        is_split: bool = False,
    ) -> np.ndarray:
        """Return the cost of each word given the two preceding words. All ``roots`` must belong to this shard."""
        # No bigram precedes a text's initial context, so the (root, root) context is replicated to all the root's shards.
        backoff_applied = (prev_words != roots) & is_split
        roots = roots - self.first_root
        bigram_idx, ranks = self.followers.find(roots, words)
        costs = codes_to_costs(self.root_backoffs[roots]) + codes_to_costs(
            unigram_codes[words]
        )
        bigram_hits = np.flatnonzero(bigram_idx >= 0)
        costs[bigram_hits] = codes_to_costs(
            self.follower_chances[bigram_idx[bigram_hits]]
        )

        context_idx, _ = self.contexts.find(roots, prev_words)
        context_hits = np.flatnonzero(context_idx >= 0)
        backoffs = codes_to_costs(self.context_backoffs[context_idx[context_hits]])
        costs[context_hits] += backoffs
        candidates = np.flatnonzero((bigram_idx >= 0) & (context_idx >= 0))
        trigram_idx, _ = self.thirds.find(context_idx[candidates], ranks[candidates])
        trigram_hits = np.flatnonzero(trigram_idx >= 0)
        costs[candidates[trigram_hits]] = codes_to_costs(
            self.third_chances[trigram_idx[trigram_hits]]
        )

        costs[context_hits] -= backoffs * backoff_applied[context_hits]
        costs[bigram_hits] += codes_to_costs(
            self.onward_backoffs[bigram_idx[bigram_hits]]
        )
        return costs


class Shard(NamedTuple):
    """A trie over local ids (see ``to_local_ids``), with its sorted rare words, their counts and their unigram codes."""

    rare_words: np.ndarray
    rare_counts: np.ndarray
    rare_codes: np.ndarray
    trie: Trie

    def look_up(
        self, trigrams: np.ndarray, common_codes: np.ndarray, is_split: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each trigram's cost on top of the text's common-word unigram costs, and its root's count if rare.

        Every token is a root exactly once, which is when a rare token's unigram cost is added. The context only adds a
        delta to the last word's unigram cost, so the shard doesn't need to store words that never followed the root.
        """
        roots, prev_words, words = (
            to_local_ids(ids, len(common_codes), self.rare_words) for ids in trigrams.T
        )
        codes = np.concatenate((common_codes, self.rare_codes))
        counts = np.zeros(len(roots), np.int64)
        costs = codes_to_costs(codes[roots]) * is_rare(
            trigrams[:, 0], len(common_codes)
        )
        known_idx = np.flatnonzero(roots)
        rare_idx = np.flatnonzero(roots >= len(common_codes))
        conditional_costs = self.trie.costs(
            roots[known_idx], prev_words[known_idx], words[known_idx], codes, is_split
        )
        costs[known_idx] += conditional_costs - codes_to_costs(codes[words[known_idx]])
        counts[rare_idx] = self.rare_counts[roots[rare_idx] - len(common_codes)]
        return costs, counts


def save_trie(trie: Trie | Shard, uri: str) -> None:
    """Write a trie's arrays to one file."""
    save_arrays(dict(_flatten_arrays(trie, "trie")), uri)


@contextmanager
def mapped_trie(uri: str, kind: type = Trie) -> Iterator[Trie | Shard]:
    """Yield a trie whose arrays are views of its memory-mapped file.

    On a mounted file system, only the pages that a search touches are read. Otherwise, the whole file is downloaded.
    """
    with mapped_arrays(uri) as arrays:
        yield _unflatten_arrays(kind, "trie", arrays)


def _backoff_weights(
    totals: np.ndarray, distinct_counts: np.ndarray, discount: float
) -> np.ndarray:
    """Return the probability mass that each context reserves for lower-order n-grams, or 1 for an unseen context."""
    return np.divide(
        discount * distinct_counts, totals, out=np.ones(len(totals)), where=totals > 0
    )


def _apply_global_counts(
    keys: np.ndarray, values: np.ndarray, global_keys: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    """Raise a shard's local ``values`` in place to the global ``sums`` where the keys match. ``keys`` must be sorted."""
    positions = np.searchsorted(keys, global_keys)
    is_found = np.searchsorted(keys, global_keys, "right") > positions
    values[positions[is_found]] = np.maximum(
        values[positions[is_found]], sums[is_found]
    )
    return values


def _flatten_arrays(
    node: tuple | np.ndarray, name: str
) -> Iterator[tuple[str, np.ndarray]]:
    if isinstance(node, np.ndarray):
        yield name, node
    else:
        for field, value in zip(node._fields, node):
            yield from _flatten_arrays(value, f"{name}.{field}")


def _unflatten_arrays(
    kind: type, name: str, arrays: dict[str, np.ndarray]
) -> tuple | np.ndarray:
    if kind is np.ndarray:
        return arrays[name]
    return kind(
        *(
            _unflatten_arrays(field_type, f"{name}.{field}", arrays)
            for field, field_type in kind.__annotations__.items()
        )
    )
