"""NumPy helpers that vectorize per-character text operations, which would be slow in pure Python."""

import sys

import numpy as np
import regex


def to_lowercase_code_points(text: str | None) -> np.ndarray:
    """Return the code points of the lowercased text, padded with a space on each side. Null is treated as empty."""
    return np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le"), np.uint32)


def build_character_class_mask(pattern: str) -> np.ndarray:
    """Return a boolean mask, indexed by code point, of the characters that match a regex character class."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype=np.uint32)
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    mask = np.zeros(len(all_chars), bool)
    for match in regex.finditer(f"{pattern}+", all_chars):
        mask[match.start() : match.end()] = True
    return mask
