"""Find overlaps between a shard of texts and benchmark items, using a single suffix array per shard."""

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crawlframe.llm import arrays
from crawlframe.llm.arrays import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    chunk_boundaries,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    run_length_encode,
    to_lists,
)
from crawlframe.llm.item_blocks import ItemBlock
from crawlframe.llm.suffix_array import SENTINEL, iter_match_ranges, build_suffix_array

# Number of (text, item) pairs to materialize per chunk.
_PAIRS_PER_STEP = 1 << 20

_LOW_32_MASK = 2**32 - 1


def match_shard(
    texts: pa.Array, blocks: Sequence[Callable[[], ItemBlock]], window: int
) -> list:
    """Return each text's word count, matched spans, ordered ids of matched items, and longest matches.

    ``blocks`` holds one loader per block of items, so only one block needs to be in memory at a time.
    """
    shard = _Shard(texts, blocks)
    empty_ints = np.empty(0, np.int64)
    empty_ids = pa.array([], pa.string())
    matches = [
        pa.table(
            {
                "place": empty_ints,
                "length": empty_ints,
                "item_id": empty_ids,
                "item_start": empty_ints,
            }
        )
    ]
    text_items = [pa.table({"text": empty_ints, "item_id": empty_ids})]
    for load_block in blocks:
        for tables, block_table in zip(
            (matches, text_items), shard.search(load_block(), window)
        ):
            tables.append(block_table)
    # Blocks are in item order and these sorts are stable, so ties resolve to the first item.
    matches = pa.concat_tables(matches).sort_by(
        [("place", "ascending"), ("length", "descending")]
    )
    text_items = pa.concat_tables(text_items).sort_by("text")

    # Drop matches that end no later than an earlier match, since they are just suffixes of it.
    ends = matches["place"].to_numpy() + matches["length"].to_numpy()
    matches = matches.filter(run_start_mask(np.maximum.accumulate(ends)))
    positions = matches["place"].to_numpy()
    lengths = matches["length"].to_numpy()
    starts = positions - shard.offsets[shard.text_of(positions)]

    def group_by_text(pos: np.ndarray, **fields) -> pa.Array:
        return to_lists(
            np.searchsorted(pos, shard.offsets),
            pa.StructArray.from_arrays(fields.values(), list(fields)),
        )

    is_span_start = positions > np.append(-1, (positions + lengths)[:-1])
    item_fields = {
        name: matches[name].combine_chunks() for name in ("item_id", "item_start")
    }
    return [
        np.diff(shard.offsets) - 1,
        group_by_text(
            positions[is_span_start],
            start=starts[is_span_start],
            end=(starts + lengths)[np.roll(is_span_start, -1)],
        ),
        to_lists(
            np.searchsorted(text_items["text"], np.arange(len(shard.offsets))),
            text_items["item_id"].combine_chunks(),
        ),
        group_by_text(positions, start=starts, length=lengths, **item_fields),
    ]


class _Shard:
    """Tokenized texts and their suffix array. Words absent from all items can't match, so they map to the sentinel."""

    def __init__(self, texts: pa.Array, blocks: Sequence[Callable[[], ItemBlock]]):
        words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
        encoded = words.spellings().dictionary_encode()
        in_benchmark = np.zeros(len(encoded.dictionary), bool)
        for load_block in blocks:
            in_benchmark |= pc.is_in(
                encoded.dictionary, load_block().vocabulary
            ).to_numpy(zero_copy_only=False)
        self.vocabulary = encoded.dictionary.filter(in_benchmark)
        token_ids = np.cumsum(in_benchmark, dtype=np.int32) * in_benchmark
        self.offsets, self.tokens = words.spaced(
            token_ids[encoded.indices.to_numpy()], 1, SENTINEL
        )
        self.suffixes = build_suffix_array(self.tokens)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each token position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def search(self, items: ItemBlock, window: int) -> tuple[pa.Table, pa.Table]:
        """Return the longest match at each position where an item window occurs, and the matching items per text."""
        token_ids = (
            pc.index_in(items.vocabulary, self.vocabulary).fill_null(-1).to_numpy() + 1
        )
        query_tokens = np.insert(token_ids, 0, SENTINEL)[items.tokens]
        size = len(self.suffixes)

        def get_item_indices(item_positions: np.ndarray) -> np.ndarray:
            return np.searchsorted(items.offsets, item_positions, "right") - 1

        # Indexed by suffix rank: the longest match length, capped at ``window``, and its start position in the items.
        lengths, item_starts = np.zeros((2, size), np.int64)
        # A match extends by one word per nested range containing its rank; ``deltas`` is that count's difference array.
        deltas = np.zeros(size + 1, np.int64)
        range_keys = [lengths[:0]]
        range_item_starts = [lengths[:0]]
        windows = [[lengths[:0]] * 4]
        for length, item_positions, groups, starts, ends in iter_match_ranges(
            self.tokens, self.suffixes, query_tokens, items.suffixes, window
        ):
            if length < window:
                is_whole_item = (items.tokens[item_positions - 1] == SENTINEL) & (
                    items.tokens[item_positions + length] == SENTINEL
                )
                item_positions, groups = (
                    item_positions[is_whole_item],
                    groups[is_whole_item],
                )
            run_starts = np.flatnonzero(run_start_mask(groups))
            starts = starts[groups[run_starts]]
            ends = ends[groups[run_starts]]
            min_positions = np.minimum.reduceat(item_positions, run_starts)
            if length <= window:
                ranks = concat_ranges(starts, ends - starts)
                lengths[ranks], item_starts[ranks] = length, np.repeat(
                    min_positions, ends - starts
                )
                group_items = _distinct(groups << 32 | get_item_indices(item_positions))
                windows.append(
                    [
                        ranks,
                        ends - starts,
                        run_length_encode(group_items >> 32)[1],
                        group_items & _LOW_32_MASK,
                    ]
                )
            else:
                deltas[starts] += 1
                deltas[ends] -= 1
                range_keys.append(length * size + starts)
                range_item_starts.append(min_positions)

        lengths += np.cumsum(deltas)[:-1]
        extended_ranks = np.flatnonzero(lengths > window)
        range_keys = np.concatenate(range_keys)
        order = np.argsort(range_keys)
        innermost = order[
            np.searchsorted(
                range_keys[order],
                lengths[extended_ranks] * size + extended_ranks,
                "right",
            )
            - 1
        ]
        item_starts[extended_ranks] = np.concatenate(range_item_starts)[innermost]

        ranks = np.flatnonzero(lengths)
        match_items = get_item_indices(item_starts[ranks])
        matches = {
            "place": self.suffixes[ranks],
            "length": lengths[ranks],
            "item_id": items.item_ids.take(match_items),
        }
        text_indices, item_indices = np.divmod(
            self._items_by_text(*map(np.concatenate, zip(*windows))), 1 << 32
        )
        return (
            pa.table(
                {
                    **matches,
                    "item_start": item_starts[ranks] - items.offsets[match_items],
                }
            ),
            pa.table(
                {"text": text_indices, "item_id": items.item_ids.take(item_indices)}
            ),
        )

    def _items_by_text(
        self,
        ranks: np.ndarray,
        rank_counts: np.ndarray,
        item_counts: np.ndarray,
        items: np.ndarray,
    ) -> np.ndarray:
        """Return distinct (text, item) pairs packed as int64, given the suffix ranks and items of each distinct window.

        Windows with identical items share one dictionary-encoded list, and each list is expanded only once per text.
        """
        lists = arrays.to_binaries(
            8 * sizes_to_offsets(item_counts), items.view(np.uint8)
        ).dictionary_encode()
        offsets, values = arrays.from_binaries(lists.dictionary)
        offsets = offsets // 8
        values = values.view(np.int64)
        text_lists = _distinct(
            self.text_of(self.suffixes[ranks]) << 32
            | np.repeat(lists.indices.to_numpy(), rank_counts)
        )
        text_keys = text_lists & ~_LOW_32_MASK
        list_ids = text_lists & _LOW_32_MASK
        sizes = np.diff(offsets)[list_ids]
        pairs = [text_lists[:0]]
        for chunk in (
            slice(*bounds)
            for bounds in pairwise(chunk_boundaries(sizes, _PAIRS_PER_STEP))
        ):
            item_indices = values[concat_ranges(offsets[list_ids[chunk]], sizes[chunk])]
            pairs.append(
                _distinct(np.repeat(text_keys[chunk], sizes[chunk]) | item_indices)
            )
        return _distinct(np.concatenate(pairs))


def _distinct(values: np.ndarray) -> np.ndarray:
    return run_length_encode(np.sort(values))[0]
