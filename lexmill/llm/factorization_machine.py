"""A factorization machine over sets of terms (Rendle 2010), trained on an in-memory sample.

A document has hundreds of terms and therefore around 100,000 term pairs, nearly all of them noise. If all pairs are
treated equally, the model overfits long before it finds the few that matter. Every term has a weight and latent
factors, but terms fall into two groups. An *informative* term is significantly associated with one class, alone or in
a pair; it has feature value 1 and is learned freely. The rest are *context* terms: their feature values are scaled by
the text's L2 norm, and their parameters are kept close to 0.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, product

import numpy as np

logger = logging.getLogger(__name__)

# Candidate (weight, factor) L2 penalties for informative terms, selected by validation loss.
PENALTY_GRID = tuple(product((0.002, 0.05), (0.1, 10.0)))
# Early stopping: stop when PATIENCE epochs together reduce the mean validation loss by less than LEAST_GAIN.
PATIENCE, LEAST_GAIN = 2, 0.001

_VALIDATION_STRIDE = 5
_STEPS_PER_EPOCH = 64
_CONTEXT_PENALTY = 0.3
# AdaGrad learning rates.
_WEIGHT_RATE = 1.5
_FACTOR_RATE = 0.3
_CONTEXT_RATE = 0.1
_INITIAL_FACTOR_SCALE = 0.01
# The interaction search uses toxic examples that a linear model scores below this probability,
# with up to this many clean examples for each.
_EXPLAINED, _CLEAN_PER_UNEXPLAINED = 0.9, 4


@dataclass(frozen=True)
class Examples:
    """Labeled texts in random order. ``terms`` holds each text's distinct term ids, all less than ``vocabulary``."""

    terms: Sequence[np.ndarray]
    toxic: np.ndarray
    vocabulary: int

    def take(self, rows: np.ndarray) -> "Examples":
        return Examples(
            [self.terms[row] for row in rows], self.toxic[rows], self.vocabulary
        )

    def only(self, term_mask: np.ndarray) -> "Examples":
        """Restrict the examples to the terms in ``term_mask``, reindexing the term ids in their existing order."""
        new_ids = term_mask.cumsum(dtype=np.int32) - 1
        return Examples(
            [new_ids[terms[term_mask[terms]]] for terms in self.terms],
            self.toxic,
            int(term_mask.sum()),
        )

    def flat(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated term ids and the number of terms in each text."""
        return np.concatenate([np.empty(0, np.int32), *self.terms]), np.array(
            list(map(len, self.terms)), int
        )

    def occurrences(self) -> np.ndarray:
        """Return each term's document frequency in clean texts (row 0) and toxic texts (row 1)."""
        counts = np.zeros((2, self.vocabulary), np.int32)
        for terms, toxic in zip(self.terms, self.toxic):
            counts[int(toxic), terms] += 1
        return counts


@dataclass
class FactorizationMachine:
    """Model parameters: a mask of informative terms (``telling``), a weight and factor column per term, and a bias."""

    telling: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float

    def margins(
        self, terms: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's log-odds, each term's feature value, and the factor sum of the other terms in its text.

        ``terms`` is concatenated across texts. The factor sums give all pairwise interactions in linear time.
        """
        values = np.maximum(
            self.telling[terms],
            (lengths.clip(min=1).astype(np.float32) ** -0.5).repeat(lengths),
        )
        factors = self.factors.take(terms, axis=1) * values
        other_factor_sums = (
            _sum_by_text(factors, lengths).repeat(lengths, axis=1) - factors
        )
        contributions = (
            self.weights[terms] * values + (factors * other_factor_sums).sum(axis=0) / 2
        )
        return (
            self.bias + _sum_by_text(contributions, lengths).astype(float),
            values,
            other_factor_sums,
        )

    def loss(self, examples: Examples) -> float:
        margins, *_ = self.margins(*examples.flat())
        return float(
            np.logaddexp(0, np.where(examples.toxic, -margins, margins)).sum()
            / max(1, len(margins))
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def fit_factorization_machine(
    examples: Examples, rank: int, max_epochs: int
) -> FactorizationMachine:
    """Tune the penalties and epoch count on a 20% validation split, then refit on all examples and terms.

    Tuning trials exclude context terms, which barely affect the loss but account for nearly all of the computation.
    """
    is_validation = (
        np.arange(len(examples.terms)) % _VALIDATION_STRIDE == _VALIDATION_STRIDE - 1
    )
    training, validation = (
        examples.take(np.flatnonzero(mask)) for mask in (~is_validation, is_validation)
    )
    is_informative = _select_informative_terms(training)
    training, validation = training.only(is_informative), validation.only(
        is_informative
    )
    _, epochs, penalties = min(
        (*_run_trial(training, validation, rank, candidate, max_epochs), candidate)
        for candidate in PENALTY_GRID
    )
    logger.info(
        "Validation chose %d of at most %d epochs, and the penalties %s.",
        epochs,
        max_epochs,
        penalties,
    )
    return _model_after_epochs(
        epochs,
        _train_adagrad(examples, _select_informative_terms(examples), rank, penalties),
    )


def _run_trial(
    training: Examples,
    validation: Examples,
    rank: int,
    penalties: tuple[float, float],
    max_epochs: int,
) -> tuple[float, int]:
    """Train with early stopping and return the validation loss and number of the last epoch that improved enough."""
    best_loss, best_epoch = np.inf, 1
    models = _train_adagrad(
        training, np.ones(training.vocabulary, bool), rank, penalties
    )
    for epoch, model in enumerate(islice(models, max_epochs), 1):
        if (loss := model.loss(validation)) < best_loss - LEAST_GAIN:
            best_loss, best_epoch = loss, epoch
        elif epoch - best_epoch >= PATIENCE:
            break
    return best_loss, best_epoch


def _model_after_epochs(
    epochs: int, models: Iterator[FactorizationMachine]
) -> FactorizationMachine:
    return next(islice(models, epochs - 1, None))


def _train_adagrad(
    examples: Examples,
    is_informative: np.ndarray,
    rank: int,
    penalties: tuple[float, float],
) -> Iterator[FactorizationMachine]:
    """Minimize the regularized log loss with AdaGrad, yielding the same mutable model after each shuffled epoch."""
    rng = np.random.default_rng(0)
    doc_frequencies = examples.occurrences().sum(axis=0)
    # Row 0 holds the weights and the other rows the factors. In the hyperparameter tables below,
    # column 0 applies to context terms and column 1 to informative terms.
    parameters = (
        rng.standard_normal((1 + rank, len(is_informative)), np.float32)
        * _INITIAL_FACTOR_SCALE
    )
    parameters[0] = 0
    learning_rates = np.c_[
        [_CONTEXT_RATE] * (1 + rank), [_WEIGHT_RATE] + [_FACTOR_RATE] * rank
    ].astype(np.float32)
    l2_penalties = np.c_[
        [_CONTEXT_PENALTY] * (1 + rank), [penalties[0]] + [penalties[1]] * rank
    ].astype(np.float32)
    prior_odds = (examples.toxic.sum() + 1) / ((~examples.toxic).sum() + 1)
    model = FactorizationMachine(
        is_informative, parameters[0], parameters[1:], float(np.log(prior_odds))
    )
    grad_sq_sums = np.full_like(parameters, 0.01)
    bias_grad_sq_sum = 0.01
    index_by_term = np.zeros(len(is_informative), np.intp)
    while True:
        order = rng.permutation(len(examples.terms))
        for batch in map(
            examples.take, filter(len, np.array_split(order, _STEPS_PER_EPOCH))
        ):
            terms, lengths = batch.flat()
            margins, values, other_factor_sums = model.margins(terms, lengths)
            errors = sigmoid(margins) - batch.toxic
            weight_grads = errors.repeat(lengths) * values
            batch_terms, term_counts = np.unique_counts(terms)
            index_by_term[batch_terms] = np.arange(len(batch_terms))
            term_indices, term_groups = index_by_term[terms], is_informative[
                batch_terms
            ].astype(int)
            gradient = np.array(
                [
                    np.bincount(term_indices, weight_grads * scale)
                    for scale in (1, *other_factor_sums)
                ],
                np.float32,
            )
            # Spread each term's penalty across its occurrences, so a step only updates the terms in its batch.
            gradient += (
                l2_penalties[:, term_groups]
                * parameters[:, batch_terms]
                * (term_counts / doc_frequencies[batch_terms])
            )
            grad_sq_sums[:, batch_terms] = updated_sq_sums = (
                grad_sq_sums[:, batch_terms] + gradient**2
            )
            parameters[:, batch_terms] -= (
                learning_rates[:, term_groups] * gradient / np.sqrt(updated_sq_sums)
            )
            bias_grad_sq_sum += errors.sum() ** 2
            model.bias -= float(_WEIGHT_RATE * errors.sum() / np.sqrt(bias_grad_sq_sum))
        yield model


def _select_informative_terms(examples: Examples) -> np.ndarray:
    """Return a mask of the terms that pass a G-test against the label, individually or in a pair.

    The significance level is roughly 1 / (number of examples) for single terms and 1 / (number of pairs) for pairs.
    """
    is_significant = _log_likelihood_ratio(
        examples.occurrences(), examples.toxic
    ) > np.log(len(examples.terms) + 1)
    filtered = examples.only(is_significant)
    linear_model = _model_after_epochs(
        PATIENCE,
        _train_adagrad(
            filtered, np.ones(filtered.vocabulary, bool), 0, PENALTY_GRID[0]
        ),
    )
    hard_positives = np.flatnonzero(
        examples.toxic
        & (sigmoid(linear_model.margins(*filtered.flat())[0]) < _EXPLAINED)
    )
    negatives = np.flatnonzero(~examples.toxic)[
        : _CLEAN_PER_UNEXPLAINED * len(hard_positives)
    ]
    return is_significant | _select_interacting_terms(
        examples.take(np.append(hard_positives, negatives)),
        2 * np.log(examples.vocabulary + 1),
    )


def _select_interacting_terms(examples: Examples, min_gain: float) -> np.ndarray:
    """Return a mask of terms in a pair whose log-likelihood ratio exceeds either term's by more than ``min_gain``."""
    counts = examples.occurrences()
    # Prune by upper bound: at best, a pair occurs in all of a term's toxic texts and none of its clean ones.
    is_candidate = _log_likelihood_ratio(counts * [[0], [1]], examples.toxic) > min_gain
    filtered = examples.only(is_candidate)
    term_llr = _log_likelihood_ratio(counts[:, is_candidate], examples.toxic)
    contingency_cells = [
        terms + int(toxic) * filtered.vocabulary
        for terms, toxic in zip(filtered.terms, filtered.toxic)
    ]
    terms, lengths = filtered.flat()
    rows_by_term = np.split(
        np.arange(len(lengths)).repeat(lengths)[terms.argsort()],
        np.bincount(terms).cumsum(),
    )

    def has_interaction(term: int) -> bool:
        pair_counts = np.bincount(
            np.concatenate([contingency_cells[row] for row in rows_by_term[term]]),
            minlength=2 * len(term_llr),
        )
        return (
            _log_likelihood_ratio(pair_counts.reshape(2, -1), examples.toxic)
            - np.maximum(term_llr, term_llr[term])
        ).max() > min_gain

    is_candidate[is_candidate] = list(map(has_interaction, range(filtered.vocabulary)))
    return is_candidate


def _log_likelihood_ratio(counts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Compute the log-likelihood ratio of each column of (clean, toxic) counts against the smoothed class priors."""
    class_priors = (np.bincount(toxic, minlength=2)[:, None] + 1) / (len(toxic) + 2)
    return (
        counts
        * np.log(counts.clip(min=1) / (counts.sum(axis=0).clip(min=1) * class_priors))
    ).sum(axis=0)


def _sum_by_text(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    sums = np.zeros((*values.shape[:-1], len(lengths)), values.dtype)
    sums[..., lengths > 0] = np.add.reduceat(
        values, (lengths.cumsum() - lengths)[lengths > 0], axis=-1
    )
    return sums
