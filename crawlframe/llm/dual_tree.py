"""Exact dual-tree maximum inner product search over sparse vectors (Ram and Gray, 2012).

Each node stores the element-wise maximum of the vectors in its subtree. Entries are non-negative, so the inner product
of an item node and a document node is an upper bound on the score of every pair below them. A node pair is pruned when
that bound is below the lowest k-th best score of its items, since its documents cannot enter any of their top-k lists.
"""

from itertools import pairwise

import numpy as np

from crawlframe.llm.arrays import (
    chunk_boundaries,
    unique_with_inverse,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from crawlframe.llm.linear import SparseRows

FAN_OUT = 4

# Maximum leaves and dense cells (leaves times terms) per document tree. Trees over the cell limit are split in half.
_TREE_LEAVES = FAN_OUT**4
_TREE_CELLS = 1 << 23

_PRODUCTS_PER_STEP = 1 << 18

# Limited by the number of mantissa bits in a float64.
_NUM_SPLIT_TERMS = 52


class ItemTree:
    """A tree index over items that tracks the top-k documents seen so far for each item.

    ``best`` has one (item, score, tie-breakers) row per result, sorted by item and rank. ``scored`` counts the
    item-document pairs that were not pruned.

    ``needed`` is the minimum score to enter each item's top-k list. It can be initialized from an earlier tree over
    the same items. Otherwise any positive score qualifies until the list is full.
    """

    def __init__(
        self,
        items: SparseRows,
        top_k: int,
        tie_breakers: int,
        needed: np.ndarray | None = None,
    ):
        self.depth, self.scored = top_k, 0
        self.best = np.empty((0, 2 + tie_breakers), np.int64)
        self._items = _order_by_split_terms(items)
        self._levels = [_take_rows(items, self._items)]
        while len(self._levels[-1].offsets) > 2:
            self._levels.append(_build_parent_nodes(self._levels[-1]))
        self.needed = (
            np.ones(len(self._items), np.int64) if needed is None else needed.copy()
        )

    def meet(self, documents: SparseRows, tie_breakers: np.ndarray) -> None:
        """Update the top-k lists with a batch of documents. Ties go to the smallest ``tie_breakers`` row."""
        order = _order_by_split_terms(documents)
        pending = [
            order[start : start + _TREE_LEAVES]
            for start in range(0, len(order), _TREE_LEAVES)
        ]
        while pending:
            doc_indices = pending.pop()
            leaves = _take_rows(documents, doc_indices)
            terms, columns = unique_with_inverse(leaves.features)
            if len(doc_indices) > 1 and len(doc_indices) * len(terms) > _TREE_CELLS:
                pending += np.array_split(doc_indices, 2)
            elif len(terms):
                items, matched_docs, scores = self._descend(
                    _build_document_levels(leaves, columns, len(terms)), terms
                )
                self._enter(
                    np.column_stack(
                        (
                            self._items[items],
                            scores,
                            tie_breakers[doc_indices[matched_docs]],
                        )
                    )
                )

    def _descend(
        self, doc_maxima: list[np.ndarray], terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Traverse both trees top-down and return the leaf pairs that meet their item's threshold, with scores."""
        min_thresholds = [self.needed[self._items]]
        for _ in self._levels[1:]:
            min_thresholds.append(
                np.minimum.reduceat(
                    min_thresholds[-1], np.arange(0, len(min_thresholds[-1]), FAN_OUT)
                )
            )
        item_maxima = [_project_onto_terms(level, terms) for level in self._levels]
        item_level = len(item_maxima) - 1
        doc_level = len(doc_maxima) - 1
        items = documents = np.zeros(1, np.int64)
        while True:
            upper_bounds = _inner_products(
                item_maxima[item_level], items, doc_maxima[doc_level], documents
            )
            is_candidate = upper_bounds >= min_thresholds[item_level][items]
            items = items[is_candidate]
            documents = documents[is_candidate]
            if not (len(items) and item_level + doc_level):
                return items, documents, upper_bounds[is_candidate]
            # Items share few terms, so splitting item nodes tightens the bound the most.
            if item_level >= max(doc_level - 1, 1):
                item_level -= 1
                items, documents = _expand_children(
                    items, documents, len(min_thresholds[item_level])
                )
            else:
                doc_level -= 1
                documents, items = _expand_children(
                    documents, items, len(doc_maxima[doc_level])
                )
            self.scored += 0 if item_level + doc_level else len(items)

    def _enter(self, new_rows: np.ndarray) -> None:
        is_affected = np.isin(self.best[:, 0], new_rows[:, 0])
        candidates = np.concatenate((self.best[is_affected], new_rows))
        candidates = candidates[
            np.lexsort((*candidates.T[:1:-1], -candidates[:, 1], candidates[:, 0]))
        ]
        ranks = np.arange(len(candidates)) - np.searchsorted(
            candidates[:, 0], candidates[:, 0]
        )
        kth_best = candidates[ranks == self.depth - 1]
        self.needed[kth_best[:, 0]] = kth_best[:, 1]
        best = np.concatenate((self.best[~is_affected], candidates[ranks < self.depth]))
        self.best = best[np.argsort(best[:, 0], kind="stable")]


def _order_by_split_terms(vectors: SparseRows) -> np.ndarray:
    """Return indices that sort vectors by a presence bitmask of the terms that split them most evenly."""
    count = len(vectors.offsets) - 1
    doc_freqs = np.bincount(vectors.features)
    split_terms = np.argsort(np.minimum(doc_freqs, count - doc_freqs), kind="stable")[
        -_NUM_SPLIT_TERMS:
    ]
    bits = np.zeros(len(doc_freqs))
    bits[split_terms] = 2.0 ** np.arange(len(split_terms))
    return np.argsort(
        np.bincount(
            offsets_to_row_indices(vectors.offsets), bits[vectors.features], count
        ),
        kind="stable",
    )


def _take_rows(vectors: SparseRows, row_indices: np.ndarray) -> SparseRows:
    sizes = np.diff(vectors.offsets)[row_indices]
    entry_indices = concat_ranges(vectors.offsets[row_indices], sizes)
    return SparseRows(
        sizes_to_offsets(sizes),
        vectors.features[entry_indices],
        vectors.values[entry_indices],
    )


def _build_parent_nodes(nodes: SparseRows) -> SparseRows:
    """Return the element-wise maximum of each group of sibling nodes."""
    keys, inverse = unique_with_inverse(
        offsets_to_row_indices(nodes.offsets) // FAN_OUT << 32 | nodes.features
    )
    maxima = np.zeros(len(keys), np.int64)
    np.maximum.at(maxima, inverse, nodes.values)
    num_parents = -(-(len(nodes.offsets) - 1) // FAN_OUT)
    return SparseRows(
        np.searchsorted(keys, np.arange(num_parents + 1) << 32),
        keys & 2**32 - 1,
        maxima,
    )


def _build_document_levels(
    leaves: SparseRows, columns: np.ndarray, width: int
) -> list[np.ndarray]:
    """Build the document tree bottom-up, with one dense row of element-wise maxima per node."""
    levels = [np.zeros((len(leaves.offsets) - 1, width), np.int32)]
    levels[0][offsets_to_row_indices(leaves.offsets), columns] = leaves.values
    while len(nodes := levels[-1]) > 1:
        levels.append(
            np.stack(
                [
                    nodes[start : start + FAN_OUT].max(0)
                    for start in range(0, len(nodes), FAN_OUT)
                ]
            )
        )
    return levels


def _project_onto_terms(nodes: SparseRows, terms: np.ndarray) -> SparseRows:
    """Keep only the features in the sorted ``terms`` array, reindexed by their position in it."""
    term_to_column = np.full(max(nodes.features.max(initial=0), terms[-1]) + 1, -1)
    term_to_column[terms] = np.arange(len(terms))
    columns = term_to_column[nodes.features]
    in_terms = columns >= 0
    return SparseRows(
        sizes_to_offsets(in_terms)[nodes.offsets],
        columns[in_terms],
        nodes.values[in_terms],
    )


def _expand_children(
    parents: np.ndarray, paired_nodes: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    children = (parents[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
    return (
        children[children < count],
        np.repeat(paired_nodes, FAN_OUT)[children < count],
    )


def _inner_products(
    sparse: SparseRows, items: np.ndarray, dense: np.ndarray, documents: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each (item node, document node) pair."""
    products = np.empty(len(items), np.int64)
    for start, stop in pairwise(
        chunk_boundaries(np.diff(sparse.offsets)[items], _PRODUCTS_PER_STEP)
    ):
        offsets, columns, weights = _take_rows(sparse, items[start:stop])
        flat_indices = (
            np.repeat(documents[start:stop] * dense.shape[1], np.diff(offsets))
            + columns
        )
        products[start:stop] = np.diff(
            sizes_to_offsets(weights * dense.ravel()[flat_indices])[offsets]
        )
    return products
