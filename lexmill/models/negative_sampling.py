"""Executor-side training: one AdaGrad pass over the weighted pairs between a word block and a context block.

Each pair moves its word vector toward its context vector and away from negative samples. These are drawn from the same
context block and shared across a batch of pairs, so scoring them takes one matrix product (Lerer et al. 2019).
"""

import numpy as np

NUM_NEGATIVE_SAMPLES = 5
NOISE_EXPONENT = 0.75

_PAIR_BATCH_SIZE = 256
_NOISE_BATCH_SIZE = 32
_LEARNING_RATE = 0.5


def record_dtype(dimension: int) -> np.dtype:
    """Return the dtype of a block's per-word record: count, accumulated squared gradients and vector."""
    return np.dtype([("n", "<f4"), ("squares", "<f4"), ("vector", "<f4", (dimension,))])


def train_cell(
    words: np.ndarray,
    contexts: np.ndarray,
    word_slots: np.ndarray,
    context_slots: np.ndarray,
    weights: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Train the word and context blocks in place on the given pairs, which may be empty."""
    # Split a large weight across several updates, adding one update each time the weight doubles.
    num_updates = np.frexp(weights)[1].clip(min=1)
    update_weights = (weights / num_updates).astype(np.float32)[:, None]
    order = rng.permutation(np.arange(len(weights), dtype=np.int32).repeat(num_updates))
    starts = range(0, len(order), _PAIR_BATCH_SIZE)
    noise_weights = contexts["n"].astype(np.float64) ** NOISE_EXPONENT
    for start, neg_idx in zip(
        starts,
        rng.choice(
            len(noise_weights),
            (len(starts), _NOISE_BATCH_SIZE),
            p=noise_weights / noise_weights.sum(),
        ),
    ):
        batch = order[start : start + _PAIR_BATCH_SIZE]
        word_idx = word_slots[batch]
        pos_idx = context_slots[batch]
        word_vecs = words["vector"][word_idx]
        pos_vecs = contexts["vector"][pos_idx]
        neg_vecs = contexts["vector"][neg_idx]
        pos_grad = update_weights[batch] * (
            _sigmoid(np.einsum("ij,ij->i", word_vecs, pos_vecs))[:, None] - 1
        )
        neg_grad = (
            update_weights[batch]
            * _sigmoid(word_vecs @ neg_vecs.T)
            * (NUM_NEGATIVE_SAMPLES / _NOISE_BATCH_SIZE)
        )
        _apply_adagrad_update(
            words, word_idx, pos_grad * pos_vecs + neg_grad @ neg_vecs
        )
        _apply_adagrad_update(
            contexts,
            np.concatenate([pos_idx, neg_idx]),
            np.concatenate([pos_grad * word_vecs, neg_grad.T @ word_vecs]),
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _apply_adagrad_update(
    block: np.ndarray, slots: np.ndarray, gradients: np.ndarray
) -> None:
    """Sum the gradients per slot and apply an AdaGrad step to each vector in place."""
    unique_slots, first_idx, inverse_idx, counts = np.unique_all(slots)
    grad_sums = gradients[first_idx]
    duplicate_idx = np.flatnonzero(counts > 1)
    grad_sums[duplicate_idx] = (duplicate_idx[:, None] == inverse_idx).astype(
        np.float32
    ) @ gradients
    block["squares"][unique_slots] += np.einsum("ij,ij->i", grad_sums, grad_sums)
    block["vector"][unique_slots] -= (
        grad_sums
        * (_LEARNING_RATE / np.sqrt(1 + block["squares"][unique_slots]))[:, None]
    )
