"""A per-word result cache backed by Arrow arrays, which use a fraction of the memory of Python objects."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class WordCache:
    """Memoizes ``compute``, calling it only for uncached words. The cache is cleared once it exceeds ``most_bytes``."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], most_bytes: int = 24 * 2**20
    ):
        self._compute = compute
        self._most_bytes = most_bytes
        self._words = pa.array([], pa.string())
        self._results = compute(self._words)

    def results(self, words: pa.Array) -> pa.Array:
        """Return the result for each word. Cache misses are deduplicated and computed in sorted order."""
        if self._words.nbytes + self._results.nbytes > self._most_bytes:
            self._words, self._results = self._words[:0], self._results[:0]
        encoded = words.dictionary_encode()
        # Build the hash table on the requested words, which is cheaper than building it on the much larger cache.
        cache_idx = np.full(len(encoded.dictionary) + 1, -1, np.int32)
        cache_idx[pc.index_in(self._words, encoded.dictionary).fill_null(-1)] = (
            np.arange(len(self._words), dtype=np.int32)
        )
        misses = np.flatnonzero(cache_idx[:-1] < 0)
        misses = misses[pc.sort_indices(encoded.dictionary.take(misses)).to_numpy()]
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, encoded.dictionary.take(misses)])
        self._results = pa.concat_arrays(
            [self._results, self._compute(encoded.dictionary.take(misses))]
        )
        return self._results.take(cache_idx[encoded.indices.to_numpy()])
