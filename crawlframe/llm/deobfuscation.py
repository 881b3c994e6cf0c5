"""Normalize leetspeak, inserted separators and repeated characters with a noisy-channel model.

Each character can be kept, replaced by a letter it resembles, or deleted. These candidates form a lattice. The channel
model assigns each candidate a cost, a character 4-gram model of the corpus assigns each path a probability, and Viterbi
decoding finds the best path. After three unambiguous characters, all paths converge to the same state, so the lattice
splits into short independent segments. Decoding is vectorized across the segments of a batch of texts.
"""

import unicodedata
from itertools import pairwise
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crawlframe.llm.arrays import (
    to_code_points,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
)
from crawlframe.llm.tasks import count_text_cells, map_texts, share

# Maps each homoglyph to the letters it can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "tl",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "li",
    "€": "e",
}

# Characters inserted between the letters of a word to obfuscate it.
SEPARATORS = " .-_*"

# Channel costs, in nats. An insertion that is part of a pattern, as in "w o r d" or "sooo", is more likely
# than an isolated one, and an isolated space is almost always intentional.
_LOOKALIKE_COST = 3.0
_PATTERN_COST = 0.5
_LONE_COST = 6.0
_LONE_SPACE_COST = 10.0

# Model alphabet: space, the letters a to z, and character classes. Emitting a specific class member adds a cost.
_SPACE = 0
_OTHER_LETTER = 27
_DIGIT = 28
_STOP = 29
_MARK = 30
_MEMBER_COSTS = {_OTHER_LETTER: 0.0, _DIGIT: 2.3, _STOP: 1.0, _MARK: 3.0}
_BITS, _CONTEXT = 5, 3
_NUM_STATES = 1 << _BITS * _CONTEXT

# Code points at or above this limit, mostly ideographs, map to _OTHER_LETTER.
_TABLE_SIZE = 0x3100

# Longer segments are decoded in chunks of this many characters. All surviving paths carry over to the next chunk.
_SLOTS_PER_PIECE = 256

# Approximate number of characters per batch of segments, which bounds the memory used by their paths.
_SLOTS_PER_SEARCH = 1 << 16

_AS_WRITTEN, _DROPPED = 0, 3


class Deobfuscator:
    """Noisy-channel decoder with a character language model built from 4-gram counts. Fixed size of about 4 MB."""

    def __init__(self, counts: np.ndarray):
        self.symbols = _build_symbol_table()
        self.log_chances = _witten_bell_log_probs(counts)
        self.lookalikes = np.zeros((_TABLE_SIZE, 2), np.uint32)
        for homoglyph, letters in HOMOGLYPHS.items():
            self.lookalikes[ord(homoglyph), : len(letters)] = list(map(ord, letters))
        self.is_lookalike = self.lookalikes[:, 0] > 0
        self.is_spacer = np.isin(np.arange(_TABLE_SIZE), list(map(ord, SEPARATORS)))
        self.member_costs = np.array(
            [_MEMBER_COSTS.get(symbol, 0.0) for symbol in range(1 << _BITS)], np.float32
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the most likely deobfuscated form of each text, lowercased."""
        offsets, code_points = to_code_points(texts, _CONTEXT)
        table_indices = np.minimum(code_points, _TABLE_SIZE - 1).astype(np.intp)
        symbols = self.symbols[table_indices]
        is_letter = (symbols > _SPACE) & (symbols <= _OTHER_LETTER)
        is_repeat = code_points == _lag(code_points)

        # Truncate runs of the same Latin letter to three, since any further occurrences can only be noise.
        is_excess = (
            is_repeat
            & _lag(is_repeat)
            & _lag(is_repeat, 2)
            & is_letter
            & (symbols != _OTHER_LETTER)
        )
        if is_excess.any():
            offsets = offsets - np.searchsorted(np.flatnonzero(is_excess), offsets)
            code_points, table_indices, symbols, is_letter, is_repeat = (
                column[~is_excess]
                for column in (
                    code_points,
                    table_indices,
                    symbols,
                    is_letter,
                    is_repeat,
                )
            )

        can_replace, can_drop, in_pattern = self._doubts(
            table_indices, symbols, is_letter, is_repeat
        )
        starts, lengths = _find_lattice_segments(can_replace | can_drop)
        restored = code_points.copy()
        is_dropped = np.zeros_like(can_drop)
        batch_starts = np.flatnonzero(
            run_start_mask(np.cumsum(lengths) // _SLOTS_PER_SEARCH)
        )
        for first, stop in pairwise([*batch_starts, len(starts)]):
            indices = concat_ranges(starts[first:stop], lengths[first:stop])
            columns = (
                column[indices]
                for column in (code_points, can_replace, can_drop, in_pattern)
            )
            candidates, costs = self._lattice(*columns)
            context = (
                symbols[starts[first:stop] - 1 - lag].astype(np.int64)
                for lag in range(_CONTEXT)
            )
            states = sum(symbol << _BITS * lag for lag, symbol in enumerate(context))
            candidate_symbols = self.symbols.take(candidates, mode="clip")
            choices = _viterbi(
                self.log_chances, states, lengths[first:stop], candidate_symbols, costs
            )
            restored[indices], is_dropped[indices] = (
                candidates[np.arange(len(indices)), choices],
                choices == _DROPPED,
            )

        dropped_indices = np.flatnonzero(is_dropped)
        joined = np.delete(restored, dropped_indices).tobytes().decode("utf-32-le")
        bounds = pairwise(offsets - np.searchsorted(dropped_indices, offsets))
        return pa.array(
            [joined[start + _CONTEXT : end - _CONTEXT] for start, end in bounds],
            pa.string(),
        )

    def _lattice(
        self,
        code_points: np.ndarray,
        can_replace: np.ndarray,
        can_drop: np.ndarray,
        in_pattern: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return four candidates per character (unchanged, two substitutions, deletion) and their channel costs."""
        symbols = self.symbols.take(code_points, mode="clip")
        candidates = np.zeros((len(code_points), 4), np.uint32)
        candidates[:, _AS_WRITTEN] = code_points
        candidates[:, 1:3] = (
            self.lookalikes.take(code_points, 0, mode="clip") * can_replace[:, None]
        )
        costs = np.where(
            candidates > 0, np.float32(_LOOKALIKE_COST), np.float32(np.inf)
        )
        costs[:, _AS_WRITTEN] = self.member_costs[symbols]
        conditions = [~can_drop, in_pattern, symbols == _SPACE]
        costs[:, _DROPPED] = np.select(
            conditions, [np.inf, _PATTERN_COST, _LONE_SPACE_COST], _LONE_COST
        )
        return candidates, costs

    def _doubts(
        self,
        table_indices: np.ndarray,
        symbols: np.ndarray,
        is_letter: np.ndarray,
        is_repeat: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return masks of possible substitutions, possible deletions, and deletions that are part of a pattern."""
        is_homoglyph = self.is_lookalike[table_indices]
        in_word = is_letter | is_homoglyph
        is_isolated = in_word & ~_lag(in_word) & ~_lead(in_word)
        is_inner_sep = self.is_spacer[table_indices] & _lag(in_word) & _lead(in_word)
        spaced_out = is_inner_sep & _lag(is_isolated) & _lead(is_isolated)
        # Spaces can be dropped only next to an isolated character; other separators also next to any letter.
        eligible = (_lag(is_isolated) | _lead(is_isolated)) | (symbols != _SPACE) & (
            _lag(is_letter) | _lead(is_letter)
        )

        # A run of homoglyphs with no adjacent letter is a number or punctuation, so leave it unchanged.
        starts, lengths = _find_true_runs(is_homoglyph)
        is_anchor = is_letter | spaced_out
        is_anchored = is_anchor[starts - 1] | is_anchor[starts + lengths]
        can_replace = np.zeros_like(is_letter)
        can_replace[concat_ranges(starts[is_anchored], lengths[is_anchored])] = True

        is_dup = is_repeat & (is_letter & (symbols != _OTHER_LETTER) | can_replace)
        return (
            can_replace,
            is_inner_sep & eligible | is_dup,
            spaced_out | is_dup & (_lag(is_dup) | _lead(is_dup)),
        )


def train_deobfuscator(docs: DataFrame) -> Deobfuscator:
    """Train a deobfuscator on the corpus's character 4-gram counts. An empty corpus gives a uniform model."""
    symbol_table = _build_symbol_table()

    def extract_ngrams(texts: pa.Array) -> np.ndarray:
        symbols = symbol_table.take(to_code_points(texts, _CONTEXT)[1], mode="clip")
        ngrams = symbols.astype(np.int32)
        for shift in range(1, _CONTEXT + 1):
            ngrams = ngrams[:-1] << _BITS | symbols[shift:]
        return ngrams

    return Deobfuscator(count_text_cells(docs, extract_ngrams, _NUM_STATES << _BITS))


def restore_texts(docs: DataFrame, deobfuscator: Deobfuscator) -> DataFrame:
    """Return ``doc_id`` and lowercased ``restored`` text (empty for null) per row, including duplicate and null ids."""
    shared_model = share(docs.sparkSession, deobfuscator)
    return map_texts(docs, lambda texts: [shared_model.value(texts)], "restored string")


def _build_symbol_table() -> np.ndarray:
    def to_symbol(char: str) -> int:
        if char.isalpha():
            return (
                ascii_lowercase.find(unicodedata.normalize("NFD", char)[0]) + 1
                or _OTHER_LETTER
            )
        if char.isspace():
            return _SPACE
        return _DIGIT if char.isdigit() else _STOP if char in ".,;:!?" else _MARK

    return np.array(
        [
            *(to_symbol(chr(code_point)) for code_point in range(_TABLE_SIZE - 1)),
            _OTHER_LETTER,
        ],
        np.uint8,
    )


def _witten_bell_log_probs(counts: np.ndarray) -> np.ndarray:
    """Return the smoothed conditional log probability of each 4-gram's last symbol. Repeated spaces have zero cost."""
    vocab_size = 1 << _BITS
    counts = counts.reshape((vocab_size,) * (_CONTEXT + 1)).copy()
    counts[..., _SPACE, _SPACE] = 0
    probs = np.full(vocab_size, 1 / vocab_size)
    for num_summed_axes in reversed(range(_CONTEXT + 1)):
        ngram_counts = counts.sum(tuple(range(num_summed_axes)))
        num_successors = np.maximum(
            np.count_nonzero(ngram_counts, -1, keepdims=True), 1
        )
        probs = (ngram_counts + num_successors * probs) / (
            ngram_counts.sum(-1, keepdims=True) + num_successors
        )
    probs[..., _SPACE, _SPACE] = 1
    return np.log(probs).astype(np.float32).ravel()


def _lag(values: np.ndarray, offset: int = 1) -> np.ndarray:
    return np.roll(values, offset)


def _lead(values: np.ndarray) -> np.ndarray:
    return np.roll(values, -1)


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2] - boundaries[::2]


def _find_lattice_segments(is_ambiguous: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the independent lattice segments."""
    positions = np.flatnonzero(is_ambiguous)
    is_start = np.diff(positions, prepend=-1 - _CONTEXT) > _CONTEXT
    return (
        positions[is_start],
        positions[np.roll(is_start, -1)] - positions[is_start] + 1 + _CONTEXT,
    )


def _viterbi(
    log_probs: np.ndarray,
    states: np.ndarray,
    lengths: np.ndarray,
    symbols: np.ndarray,
    costs: np.ndarray,
) -> np.ndarray:
    """Return the best-path candidate index for each slot of consecutive segments, given their initial states.

    ``symbols`` and ``costs`` have one row per slot and one column per candidate. Each segment ends in a single state.
    """
    offsets = sizes_to_offsets(lengths)
    is_last = np.zeros(len(costs), bool)
    is_last[offsets[1:] - 1] = True
    slots = offsets[:-1]
    scores = np.zeros(len(states))
    choices = np.empty(len(costs), np.intp)
    chunks = []
    while len(slots):
        trellis, survivors = [], np.arange(len(slots))
        while len(slots) and len(trellis) < _SLOTS_PER_PIECE:
            paths, candidates = np.nonzero(costs[slots] < np.inf)
            slots = slots[paths]
            emits = candidates != _DROPPED
            ngrams = states[paths] << _BITS | symbols[slots, candidates]
            scores = (
                scores[paths] - costs[slots, candidates] + emits * log_probs[ngrams]
            )
            states = np.where(emits, ngrams & (_NUM_STATES - 1), states[paths])
            nodes = slots * _NUM_STATES + states
            order = np.lexsort((-scores, nodes))
            best = order[run_start_mask(nodes[order])]
            trellis.append((slots[best], candidates[best], survivors[paths[best]]))
            survivors = np.flatnonzero(~is_last[slots[best]])
            active = best[survivors]
            slots = slots[active] + 1
            states = states[active]
            scores = scores[active]

        # Backtrack finished segments to the start of this chunk. Each active path stores one byte per slot.
        finished = np.empty(0, np.intp)
        active_choices = np.empty((len(slots), len(trellis)), np.uint8)
        for step, (step_slots, candidates, backpointers) in enumerate(
            reversed(trellis), 1
        ):
            finished = np.concatenate((finished, np.flatnonzero(is_last[step_slots])))
            choices[step_slots[finished]], active_choices[:, -step] = (
                candidates[finished],
                candidates[survivors],
            )
            finished = backpointers[finished]
            survivors = backpointers[survivors]
        chunks.append((slots, active_choices, survivors, finished))

    best_paths = np.empty(0, np.intp)
    for next_slots, active_choices, chunk_backpointers, finished in reversed(chunks):
        choices[
            next_slots[best_paths, None] + np.arange(-active_choices.shape[1], 0)
        ] = active_choices[best_paths]
        best_paths = np.concatenate((chunk_backpointers[best_paths], finished))
    return choices
