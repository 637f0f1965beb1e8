"""Top-k retrieval over one index segment within a task, using best-first branch and bound on document intervals.

A sparse table (Bender and Farach-Colton 2000) returns a posting list's maximum impact in any interval in constant
time. Summed over the query terms, these maxima give an upper bound on the score of every document in the interval.
The interval with the highest bound is split at the document with the largest of these maxima. That document is scored
and bounds are computed for both subintervals. This repeats until no bound reaches the k-th best score.
"""

import numpy as np

# Split the top intervals in batches of about this many (interval, term) pairs to amortize NumPy's per-call overhead.
_PAIRS_PER_BATCH = 2048
_IMPACT_SHIFT = 32
# Each interval is a row of (first document, exclusive end, score upper bound, pivot document).
_FIRST, _BOUND = 0, 2


class PostingLists:
    """Posting lists over documents numbered from 0 to ``count - 1``, each with a sparse table of its impacts.

    The lists are concatenated in ``documents`` and ``impacts`` in descending order of ``sizes``. Each table level is
    only needed by lists at least as long as its width, so it covers just a prefix of the postings.
    """

    def __init__(
        self, sizes: np.ndarray, documents: np.ndarray, impacts: np.ndarray, count: int
    ):
        self._count = count
        self._keys = np.repeat(np.arange(len(sizes)) * count, sizes) + documents
        # Maps a random tiebreaker to its document. Always breaking ties between equal impacts toward the same side
        # would split a run of duplicates one document at a time.
        self._holder_of_lot = np.random.default_rng(0).permutation(count)
        widths = 2 ** np.arange(int(sizes.max(initial=1)).bit_length())
        level_lengths = [sizes[sizes >= width].sum() - width + 1 for width in widths]
        self._level_starts = np.cumsum([1, *level_lengths])
        # Entry 0 is a sentinel for empty ranges.
        self._maxima = np.zeros(self._level_starts[-1], np.int64)
        _, *levels = np.split(self._maxima, self._level_starts[:-1])
        levels[0][:] = (
            impacts << _IMPACT_SHIFT | self._holder_of_lot.argsort()[documents]
        )
        for prev_level, level, width in zip(levels, levels[1:], widths):
            np.maximum(
                prev_level[: len(level)],
                prev_level[width : width + len(level)],
                out=level,
            )

    def best(
        self, list_ids: np.ndarray, weights: np.ndarray, k: int, min_score: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` documents scoring at least ``min_score``, including ties, and their scores.

        A score is the weighted sum of the document's impacts in the posting lists given by ``list_ids``. The weights
        and ``min_score`` must be positive.
        """
        (frontier,) = self._intervals(list_ids, weights, np.array([[0], [self._count]]))
        results = frontier[:0]
        batch_size = max(1, _PAIRS_PER_BATCH // len(list_ids))
        while len(frontier := frontier[frontier[:, _BOUND] >= min_score]):
            frontier = frontier[np.argsort(-frontier[:, _BOUND])]
            start, stop, _, pivot = frontier[:batch_size].T
            left, scored, right = self._intervals(
                list_ids, weights, np.array([start, pivot, pivot + 1, stop])
            )
            frontier = np.concatenate([frontier[batch_size:], left, right])
            results = np.concatenate([results, scored])
            if len(results) >= k:
                min_score = max(min_score, np.partition(results[:, _BOUND], -k)[-k])
            results = results[results[:, _BOUND] >= min_score]
        return results[:, _FIRST], results[:, _BOUND]

    def _intervals(
        self, list_ids: np.ndarray, weights: np.ndarray, edges: np.ndarray
    ) -> np.ndarray:
        """Build the intervals between consecutive rows of ``edges``. A single-document bound is the exact score."""
        offsets = np.searchsorted(
            self._keys, list_ids[:, None, None] * self._count + edges
        )
        maxima = self._range_maxima(offsets[:, :-1], offsets[:, 1:]).reshape(
            len(list_ids), -1
        )
        term_bounds = (maxima >> _IMPACT_SHIFT) * weights[:, None]
        tiebreakers = (
            maxima[term_bounds.argmax(axis=0), np.arange(maxima.shape[1])]
            % 2**_IMPACT_SHIFT
        )
        columns = [
            edges[:-1].ravel(),
            edges[1:].ravel(),
            term_bounds.sum(axis=0),
            self._holder_of_lot[tiebreakers],
        ]
        return np.array(columns).T.reshape(len(edges) - 1, -1, len(columns))

    def _range_maxima(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return the maximum of each range of postings, using the two sparse table entries that cover it."""
        non_empty = stop > start
        level = np.frexp((stop - start) | 1)[1] - 1
        offset = self._level_starts[level]
        return np.maximum(
            self._maxima[(offset + start) * non_empty],
            self._maxima[(offset + stop - (1 << level)) * non_empty],
        )
