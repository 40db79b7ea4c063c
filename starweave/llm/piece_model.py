"""Batch text encoding and token decoding with a SentencePiece model."""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece

from starweave.llm.piece_automaton import NONE, PieceAutomaton

SPACE = "▁"

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_TEXT, _SCORE, _PIECE_TYPE = 1, 2, 3
_MODEL_TYPE, _ADD_DUMMY_PREFIX = 3, 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2

_UNKNOWN_PENALTY = 10
_UNKNOWN_SURFACE = " ⁇ "
_CACHED_PAIRS = 2_097_143


class PieceModel:
    """A unigram or BPE tokenizer that uses the sentencepiece library only for text normalisation.

    Unigram encoding selects the path with the highest total score. BPE scores are merge priorities
    and cannot be summed. The BPE encoding is instead the unique path on which every adjacent pair
    of pieces is reproduced by running BPE on their concatenated text. The same Viterbi pass
    therefore finds it when all scores are set to 0 and all other pairs are rejected.
    """

    def __init__(self, model_proto: bytes):
        self._serialized = model_proto
        fields = list(_parse_protobuf_fields(model_proto))
        entries = [
            dict(_parse_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer_spec, normalizer_spec = (
            dict(
                _parse_protobuf_fields(
                    b"".join(
                        value for field_number, value in fields if field_number == spec
                    )
                )
            )
            for spec in (_TRAINER_SPEC, _NORMALIZER_SPEC)
        )
        self._kind = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        self._has_dummy_prefix = bool(normalizer_spec.get(_ADD_DUMMY_PREFIX, True))
        self._texts = [entry[_TEXT].decode() for entry in entries]
        self._types = [entry.get(_PIECE_TYPE, _NORMAL) for entry in entries]
        if self._kind not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models are supported")
        if not set(self._types) <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}:
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
        self._unknown_id = self._types.index(_UNKNOWN)
        self._scores = {
            text: struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0]
            for text, piece_type, entry in zip(
                self._texts, self._types, entries, strict=True
            )
            if piece_type == _NORMAL
        }
        self._normal = list(self._scores)
        self._fallback = [
            b for b in range(256) if b > 127 or chr(b) not in self._scores
        ]

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Encode each text as token ids. Chunks (usually words) are deduplicated within a call."""
        normalized = [self._normalizer.normalize(text).encode() for text in texts]
        batch_bytes = np.frombuffer(b"".join(normalized), np.uint8)
        text_offsets = np.cumsum([0, *map(len, normalized)])
        is_boundary = np.append(self._automaton.breaks(batch_bytes), True)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)

        buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(batch_bytes)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(chunk_offsets) - 1, buffers
        )
        chunks = chunks.dictionary_encode()
        ids = self._segment(chunks.dictionary).take(chunks.indices)
        flat_ids, id_offsets = ids.values.to_numpy(), ids.offsets.to_numpy()
        id_offsets = id_offsets[np.searchsorted(chunk_offsets, text_offsets)]
        return [
            self._join_unknown(flat_ids[start:end])
            for start, end in pairwise(id_offsets)
        ]

    def decode(self, ids: Sequence[int]) -> str:
        """Decode token ids to text, treating out-of-vocabulary ids as the unknown piece."""
        ids = np.asarray(ids, np.int64)
        ids = np.where((ids >= 0) & (ids < len(self._texts)), ids, self._unknown_id)
        _, _, text_buffer = self._surfaces.take(ids).buffers()
        first_piece = next(
            (self._texts[i] for i in ids if self._types[i] != _CONTROL), ""
        )
        prefix_len = self._has_dummy_prefix and first_piece.startswith(SPACE)
        return text_buffer.to_pybytes()[prefix_len:].decode(errors="replace")

    def _segment(self, chunks: pa.LargeBinaryArray) -> pa.LargeListArray:
        _, offsets, text = chunks.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(chunks) + 1)
        is_allowed = self._stay_apart if self._kind == _BPE else None
        text = np.frombuffer(text, np.uint8, offsets[-1])
        pieces, piece_offsets = self._automaton.segment(text, offsets, is_allowed)
        return pa.LargeListArray.from_arrays(piece_offsets, self._ids[pieces])

    def _join_unknown(self, ids: np.ndarray) -> np.ndarray:
        is_unknown = ids == self._unknown_id
        return (
            ids[~(is_unknown & np.append(False, is_unknown[:-1]))]
            if is_unknown.any()
            else ids
        )

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the piece pairs that BPE leaves unchanged, using a fixed-size cache."""
        pair_keys = (left - NONE) * len(self._ids) + right
        cached = self._answers[pair_keys % _CACHED_PAIRS]
        if len(misses := np.flatnonzero(cached >> 1 != pair_keys)):
            new_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            entries = new_keys << 1 | [
                self._pair_stays_apart(key) for key in new_keys.tolist()
            ]
            self._answers[new_keys % _CACHED_PAIRS], cached[misses] = (
                entries,
                entries[inverse],
            )
        return cached & 1 == 1

    def _pair_stays_apart(self, pair_key: int) -> bool:
        left, right = divmod(pair_key, len(self._ids))
        expected = [
            self._normal[i] for i in (left + NONE, right) if 0 <= i < len(self._normal)
        ]
        symbols = list("".join(expected))
        while priorities := [
            self._scores.get(a + b, -np.inf) for a, b in pairwise(symbols)
        ]:
            if (max_priority := max(priorities)) == -np.inf:
                break
            i = priorities.index(max_priority)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols == expected

    @cached_property
    def _answers(self) -> np.ndarray:
        return np.full(_CACHED_PAIRS, -1)

    @cached_property
    def _normalizer(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._serialized)

    @cached_property
    def _automaton(self) -> PieceAutomaton:
        """The automaton built from the normal pieces, followed by the fallback bytes."""
        pieces = [text.encode() for text in self._normal] + [
            bytes([b]) for b in self._fallback
        ]
        # Penalise an out-of-vocabulary character only once, on its leading UTF-8 byte.
        penalty = min(self._scores.values()) - _UNKNOWN_PENALTY
        fallback_scores = [
            0 if 0x80 <= byte < 0xC0 else penalty for byte in self._fallback
        ]
        scores = np.array([*self._scores.values(), *fallback_scores])
        return PieceAutomaton(
            pieces, np.zeros_like(scores) if self._kind == _BPE else scores
        )

    @cached_property
    def _ids(self) -> np.ndarray:
        """The lookup table from automaton piece index to token id."""
        piece_to_id = {text: token_id for token_id, text in enumerate(self._texts)}
        pieces = [*self._normal, *(f"<0x{byte:02X}>" for byte in self._fallback)]
        return np.array(
            [piece_to_id.get(piece, self._unknown_id) for piece in pieces], np.int32
        )

    @cached_property
    def _surfaces(self) -> pa.LargeBinaryArray:
        def decode_piece(text: str, piece_type: int) -> bytes:
            if piece_type == _BYTE:
                return bytes.fromhex(text[3:5])
            surfaces = {
                _NORMAL: text.replace(SPACE, " "),
                _UNKNOWN: _UNKNOWN_SURFACE,
                _CONTROL: "",
            }
            return surfaces[piece_type].encode()

        return pa.array(map(decode_piece, self._texts, self._types), pa.large_binary())


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while message[position] & 0x80:
            value, shift = value | (message[position] & 0x7F) << shift, shift + 7
            position += 1
        position += 1
        return value | message[position - 1] << shift

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]
