"""SentencePiece byte-pair encoding (BPE) model and its prefix-table encoder."""

import math
import re
import struct
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crawlframe.llm.arrays import from_binaries, from_lists, to_binaries, to_lists

# Protobuf field numbers and enum values of the SentencePiece model file.
_PIECES, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_SPELLING, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK, _UNKNOWN_SURFACE = 3, 24, 35, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2

# Represents a space in the vocabulary. In input text, it is treated the same as a space.
SPACE_SYMBOL = "\u2581"

# Per-task LRU cache sizes for piece pairs and segments, and the maximum size in bytes of a cached segment.
_CACHED_PAIRS, _CACHED_SEGMENTS, _CACHED_BYTES = 1 << 18, 1 << 18, 64


class SentencePieceModel:
    """A parsed SentencePiece model file. Rejects models whose output this class cannot reproduce exactly."""

    def __init__(self, model_file: bytes):
        fields = list(_fields(model_file))
        trainer, normalizer, denormalizer = (
            dict(_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        pieces = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        self.kinds = [piece.get(_KIND, _NORMAL) for piece in pieces]
        unsupported = {
            "a type other than BPE": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
            "no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "a normalisation table": normalizer.get(_CHARACTER_MAP)
            or denormalizer.get(_CHARACTER_MAP),
            "squeezed or unescaped spaces": normalizer.get(_SQUEEZE_SPACES, 1)
            or not normalizer.get(_ESCAPE_SPACES, 1),
            "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
            "user-defined or unused pieces": set(self.kinds)
            - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
        }
        if found := [feature for feature, present in unsupported.items() if present]:
            raise ValueError(
                f"This SentencePiece model has {', '.join(found)}, which isn't supported."
            )

        self.prefix = " " if normalizer.get(_DUMMY_PREFIX, 1) else ""
        self.ids, self.scores, self.byte_ids = {}, {}, {}
        surfaces = []
        for piece_id, (piece, piece_type) in enumerate(zip(pieces, self.kinds)):
            piece_text = piece[_SPELLING].decode().replace(SPACE_SYMBOL, " ")
            if piece_type == _NORMAL:
                self.ids[piece_text] = piece_id
                (self.scores[piece_text],) = struct.unpack(
                    "<f", piece.get(_SCORE, bytes(4))
                )
                surfaces.append(piece_text.encode())
            elif piece_type == _BYTE:
                surfaces.append(bytes.fromhex(piece_text[3:5]))
                self.byte_ids[surfaces[-1][0]] = piece_id
            else:
                surfaces.append(
                    trainer.get(_UNKNOWN_SURFACE, " \u2047 ".encode())
                    if piece_type == _UNKNOWN
                    else b""
                )
        self.surfaces = pa.array(surfaces, pa.large_binary())

        # It is safe to split at a character boundary whose two bytes are never adjacent within any piece.
        self.may_cut = np.ones((256, 256), bool)
        self.may_cut[:, 0x80:0xC0] = False
        for piece_text in self.ids:
            data = list(piece_text.encode())
            self.may_cut[data[:-1], data[1:]] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids by splitting into roughly word-sized segments and encoding each distinct one once."""
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_SYMBOL, " ")
        prefixes = pc.if_else(pc.equal(texts, ""), "", self.prefix)
        text_offsets, data = from_binaries(
            pc.binary_join_element_wise(prefixes, texts, "")
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.may_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binaries(boundaries, data).dictionary_encode()
        encoded = pa.array(
            self._prefix_table.encode(segments.dictionary.to_numpy(False)),
            pa.large_binary(),
        )
        byte_offsets, ids = from_binaries(encoded.take(segments.indices))
        return to_lists(
            byte_offsets[np.searchsorted(boundaries, text_offsets)] // 4,
            ids.view("<i4"),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Control ids are skipped, and each invalid UTF-8 byte becomes U+FFFD."""
        offsets, ids = from_lists(id_lists)
        byte_offsets, data = from_binaries(self.surfaces.take(ids))
        texts = []
        for start, end in zip(offsets[:-1], offsets[1:]):
            text = _decode_utf8(data[byte_offsets[start] : byte_offsets[end]].tobytes())
            first_type = next(
                (
                    self.kinds[id_]
                    for id_ in ids[start:end]
                    if self.kinds[id_] != _CONTROL
                ),
                None,
            )
            texts.append(
                text.removeprefix(self.prefix) if first_type == _NORMAL else text
            )
        return pa.array(texts, pa.string())

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_prefix_table"
        }

    @cached_property
    def _prefix_table(self) -> "PrefixTable":
        return PrefixTable(self)


class PrefixTable:
    """Encodes a segment in a single pass, without replaying its BPE merges.

    A sequence of pieces is the encoding of its text if and only if every adjacent pair is the encoding of that pair's
    text. So among the pieces ending at a given position, exactly one is compatible with the last piece of the preceding
    prefix. An Aho-Corasick automaton finds the candidates, the table stores the compatible piece for each prefix, and
    the ids are recovered by backtracking.
    """

    def __init__(self, model: SentencePieceModel):
        self._model = model
        self._automaton = ahocorasick.Automaton()
        for piece_text in model.ids:
            self._automaton.add_word(piece_text, piece_text)
        self._automaton.make_automaton()
        self.compatible = lru_cache(_CACHED_PAIRS)(self._compatible)
        self._remembered = lru_cache(_CACHED_SEGMENTS)(self._encode)

    def encode(self, segments: Iterable[bytes]) -> list[bytes]:
        """Return the token ids of each segment, packed as 32-bit integers."""
        return [
            self._remembered(seg) if len(seg) <= _CACHED_BYTES else self._encode(seg)
            for seg in segments
        ]

    def _encode(self, segment: bytes) -> bytes:
        text = segment.decode()
        is_compatible = self.compatible
        # If no longer piece fits, a prefix's last piece is its final character, even if that is out of vocabulary.
        last_pieces = ["", *text]
        resolved_end = -1
        for end, piece in self._automaton.iter(text):
            if (
                end != resolved_end
                and len(piece) > 1
                and is_compatible(last_pieces[end + 1 - len(piece)], piece)
            ):
                last_pieces[end + 1], resolved_end = piece, end

        piece_to_id = self._model.ids
        reversed_ids = []
        end = len(text)
        while end:
            piece = last_pieces[end]
            if piece in piece_to_id:
                reversed_ids.append(piece_to_id[piece])
            else:
                reversed_ids += [
                    self._model.byte_ids[byte] for byte in reversed(piece.encode())
                ]
            end -= len(piece)
        return struct.pack(f"<{len(reversed_ids)}i", *reversed(reversed_ids))

    def _compatible(self, left: str, right: str) -> bool:
        """Check whether merging two pieces' characters (highest score first, leftmost on ties) yields the same pair."""
        symbols = [*left, *right]
        get_score = self._model.scores.get
        while True:
            scores = [
                get_score(first + second, -math.inf)
                for first, second in zip(symbols, symbols[1:])
            ]
            if (best_score := max(scores, default=-math.inf)) == -math.inf:
                return symbols == ([left, right] if left else [right])
            i = scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub(
            r"[\udc80-\udcff]", "\ufffd", data.decode(errors="surrogateescape")
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[offset : offset + size]
            offset += size
