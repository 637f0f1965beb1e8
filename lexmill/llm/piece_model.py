"""Parsing of the vocabulary and settings in a SentencePiece ``.model`` file."""

import os
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from lexmill.plans.arrays import to_lists

SPACE_SYMBOL = "▁"

# Enum values for model types and piece types in the SentencePiece protobuf schema.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

# A serialized normalizer spec that disables the character map, dummy prefix and extra whitespace removal. Appending
# it to a serialized model overrides the model's own spec.
_NO_NORMALIZATION = bytes([0x1A, 6, 0x12, 0, 0x18, 0, 0x20, 0])


def read_tokenizer_file(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from local disk or any storage Spark supports. Executors do not need a local copy."""
    if os.path.isfile(path):
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).first().content)


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model. ``pieces``, ``scores`` and ``kinds`` are indexed by token id."""

    serialized: bytes
    algorithm: int
    pieces: list[str]
    scores: list[float]
    kinds: list[int]

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a serialized model. Word and character models and user-defined or unused pieces are rejected."""
        messages = [
            (field_number, dict(_fields(message)))
            for field_number, message in _fields(serialized)
            if field_number in (1, 2)
        ]
        entries = [entry for field_number, entry in messages if field_number == 1]
        model = cls(
            serialized,
            algorithm=dict(messages).get(2, {}).get(3, UNIGRAM),
            pieces=[entry[1].decode() for entry in entries],
            scores=[entry.get(2, 0.0) for entry in entries],
            kinds=[entry.get(3, NORMAL) for entry in entries],
        )
        if model.algorithm not in (UNIGRAM, BPE) or not {
            NORMAL,
            UNKNOWN,
            CONTROL,
            BYTE,
        }.issuperset(model.kinds):
            raise ValueError(
                "Only unigram and BPE models without user-defined or unused pieces are supported."
            )
        return model

    def ids_of(self, kind: int) -> dict[str, int]:
        """Return a mapping from piece to token id for all pieces of the given kind."""
        return {
            piece: token_id
            for token_id, piece in enumerate(self.pieces)
            if self.kinds[token_id] == kind
        }

    def processor(self, *, normalizing: bool = True) -> SentencePieceProcessor:
        """Return a ``SentencePieceProcessor`` for the model. Pass ``normalizing=False`` for already normalized text."""
        return SentencePieceProcessor(
            model_proto=self.serialized + (b"" if normalizing else _NO_NORMALIZATION)
        )

    def pre_tokenizer(self) -> Callable[[pa.Array], pa.ListArray]:
        """Return a function that normalizes texts and splits them before each run of spaces. Null is treated as empty.

        Texts are split only if no piece in the vocabulary can span a word boundary.
        """
        normalize = self.processor().normalize
        has_multiword_pieces = any(
            SPACE_SYMBOL in piece.lstrip(SPACE_SYMBOL) for piece in self.ids_of(NORMAL)
        )

        def pre_tokenize(texts: pa.Array) -> pa.ListArray:
            normalized = pa.array(
                [normalize(text.as_py() or "").encode() for text in texts], pa.binary()
            )
            _, offsets, data = normalized.buffers()
            text_offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
            word_starts = (
                text_offsets
                if has_multiword_pieces
                else _find_space_run_starts(
                    np.frombuffer(data, np.uint8, text_offsets[-1])
                )
            )
            word_offsets = np.sort(
                np.concatenate([text_offsets, word_starts], dtype=np.int32),
                kind="stable",
            )
            word_offsets = word_offsets[np.diff(word_offsets, prepend=-1) > 0]
            words = pa.StringArray.from_buffers(
                len(word_offsets) - 1, pa.py_buffer(word_offsets), data
            )
            return to_lists(words, np.diff(np.searchsorted(word_offsets, text_offsets)))

        return pre_tokenize


def _find_space_run_starts(utf8: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which runs of the space symbol begin."""
    first_byte, second_byte, third_byte = SPACE_SYMBOL.encode()
    space_offsets = np.flatnonzero(utf8 == first_byte)
    space_offsets = space_offsets[
        (utf8[space_offsets + 1] == second_byte)
        & (utf8[space_offsets + 2] == third_byte)
    ]
    return space_offsets[np.diff(space_offsets, prepend=space_offsets[:1]) != 3]


def _fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield ``(field_number, value)`` pairs from a protobuf message with only varint, float and byte string fields."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        if tag & 7 == 5:
            value = struct.unpack_from("<f", message, position)[0]
            position = position + 4
        else:
            value, position = _read_varint(message, position)
        if tag & 7 == 2:
            value, position = message[position : position + value], position + value
        yield tag >> 3, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value = value | (message[position] & 0x7F) << shift
        shift = shift + 7
        position = position + 1
    return value | message[position] << shift, position + 1
