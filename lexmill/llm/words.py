"""Vectorized, executor-side tokenization of large text batches that avoids creating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def bytes_to_strings(data: bytes | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split a UTF-8 buffer into consecutive strings with the given byte lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, dtype=np.int32, out=offsets[1:])
    return pa.StringArray.from_buffers(
        len(lengths), pa.py_buffer(offsets), pa.py_buffer(data)
    )


class TokenizedTexts:
    """A batch of texts as a flat array of ASCII-lowercased ``words``, with the word ``counts`` per text.

    Words are delimited by ``separators``, which must be ASCII characters and include LF. A null text has no words.
    """

    def __init__(self, texts: pa.Array, separators: str):
        terminated = pc.binary_join_element_wise(
            texts.fill_null("").cast(pa.string()), "", "\n"
        )
        text_ends = pc.binary_length(terminated).to_numpy().cumsum()
        self._data = (
            terminated.buffers()[2][: text_ends.max(initial=0)].to_pybytes().lower()
        )
        boundaries = np.flatnonzero(np.diff(self._is_one_of(separators), prepend=True))
        self._starts = boundaries[::2].astype(np.int32)
        self.words = bytes_to_strings(
            self._data.translate(None, separators.encode()),
            boundaries[1::2] - self._starts,
        )
        self.counts = np.diff(np.searchsorted(self._starts, text_ends), prepend=0)

    def run_lengths(self, delimiters: str) -> np.ndarray:
        """Count the words between consecutive ``delimiters``, which must be separators and include LF."""
        return np.diff(
            np.searchsorted(self._starts, np.flatnonzero(self._is_one_of(delimiters))),
            prepend=0,
        )

    def _is_one_of(self, characters: str) -> np.ndarray:
        return np.frombuffer(
            self._data.translate(bytes(chr(byte) in characters for byte in range(256))),
            bool,
        )
