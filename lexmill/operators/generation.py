"""Sample continuations of many prompts from a count-based language model.

Generation is sequential per prompt, so the parallelism is across prompts. The most frequent histories
are broadcast, up to the size limit, and sampled locally in each task. A prompt that reaches any other
history samples one symbol via a join with the rest of the model, then resumes local sampling. Both
paths produce the same symbols.

Sampling has two stages: pick one of the history's tiers (groups of successors with equal counts),
then pick uniformly within that tier. A history with a million successors has only a few thousand
tiers, so a prompt is never joined with all the successors of its history.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from lexmill.functions.randomness import random_key, uniform_at_step
from lexmill.operators.language_models import SymbolUnit
from lexmill.plans.arrays import to_lists
from lexmill.plans.lookups import (
    get_broadcast_limit,
    fits_broadcast,
    lookup,
    salted_lookup,
)
from lexmill.plans.ranking import number_rows
from lexmill.plans.staging import Measured, measure, size_aggregates, stage, store

# Weights are scaled to integers so that their sums do not depend on which prompts share a batch.
_WEIGHT_SCALE = 2**40


def temperature_or_default(temperature: Column) -> Column:
    """Return the temperature, or 1 where it is null, NaN or not positive."""
    return F.when((temperature > 0) & ~F.isnan(temperature), temperature).otherwise(1.0)


@dataclass(frozen=True)
class Sampler:
    """Samples up to ``length`` symbols with probability proportional to ``count ** (1 / temperature)``."""

    unit: SymbolUnit
    order: int
    length: int
    seed: int

    def generate(
        self,
        transitions: DataFrame,
        prompts: DataFrame,
        id_column: str,
        text_column: str,
        temperature: Column,
    ) -> DataFrame:
        """Return ``start_history`` and ``generated`` per prompt, stopping early at a history with no successors."""
        frequent_transitions, rare_transitions = _split_by_frequency(stage(transitions))
        start_history = self.unit.history(self.unit.symbols(text_column), self.order)
        states = prompts.select(
            F.col(id_column).alias("id"),
            start_history.alias("start"),
            temperature_or_default(temperature).alias("temperature"),
            random_key(self.seed, id_column).alias("key"),
        ).withColumns(
            {"history": F.col("start"), "step": F.lit(0), "generated": F.lit("")}
        )
        advance_locally = self._walker(frequent_transitions)
        states = advance_locally(states)
        if rare_transitions is not None:
            advance_by_join = self._joiner(rare_transitions)
            is_active = F.isnotnull("history") & (F.col("step") < self.length)
            staged = stage(states)
            while not staged.frame.where(is_active).isEmpty():
                advanced = advance_locally(advance_by_join(staged.where(is_active)))
                # A checkpoint would keep the plan's size estimate, whose digit count doubles with each self-join.
                staged = measure(
                    store(
                        staged.frame.where(~is_active)
                        .unionByName(advanced)
                        .repartition("id")
                    )
                )
            states = staged.frame
        return states.select("id", "start", "generated").toDF(
            id_column, "start_history", "generated"
        )

    def _history_after(self, sampled_text: Column) -> Column:
        extended = F.concat_ws(
            self.unit.separator, "history", F.nullif(sampled_text, F.lit(""))
        )
        if self.unit.separator:
            return F.substring_index(extended, self.unit.separator, -self.order)
        return F.right(extended, F.lit(self.order))

    def _advanced(
        self, sampled_text: Column, num_symbols: Column | int
    ) -> dict[str, Column]:
        """Return the updated state columns after appending ``sampled_text``, which has ``num_symbols`` symbols."""
        generated = F.concat_ws(
            self.unit.separator,
            *(F.nullif(part, F.lit("")) for part in ("generated", sampled_text))
        )
        return {
            "history": self._history_after(sampled_text),
            "step": F.col("step") + num_symbols,
            "generated": generated,
        }

    def _walker(self, transitions: DataFrame) -> Callable[[DataFrame], DataFrame]:
        """Build a function that advances prompts without a shuffle while their history is in ``transitions``."""
        edges = transitions.orderBy("history", F.desc("n"), "next").withColumn(
            "leads_to", self._history_after(F.col("next"))
        )
        broadcast_index = transitions.sparkSession.sparkContext.broadcast(
            _build_transition_index(edges.toArrow())
        )
        length = self.length
        separator = self.unit.separator

        @F.arrow_udf("symbols string, count int")
        def sample_symbols(
            history: pa.Array, temperature: pa.Array, key: pa.Array, step: pa.Array
        ) -> pa.Array:
            symbols = _generate_batch(
                broadcast_index.value,
                history,
                temperature.to_numpy(),
                key.to_numpy(),
                step.to_numpy(),
                length,
            )
            fields = pc.binary_join(symbols, separator), symbols.value_lengths()
            return pa.StructArray.from_arrays(fields, ["symbols", "count"])

        def advance_locally(states: DataFrame) -> DataFrame:
            sampled = states.withColumn(
                "drawn", sample_symbols("history", "temperature", "key", "step")
            )
            return sampled.withColumns(
                self._advanced(F.col("drawn.symbols"), F.col("drawn.count"))
            ).drop("drawn")

        return advance_locally

    def _joiner(self, transitions: DataFrame) -> Callable[[Measured], DataFrame]:
        """Build a function that advances prompts by one symbol. A history not in ``transitions`` becomes null."""
        numbered = number_rows(transitions, ["history", F.desc("n"), "next"], "edge")
        tiers = numbered.frame.groupBy("history", "n").agg(
            F.min("edge").alias("first"), F.count("*").alias("size")
        )
        sorted_tiers = F.sort_array(F.collect_list(F.struct("first", "n", "size")))
        tiers_by_history = measure(
            store(tiers.groupBy("history").agg(sorted_tiers.alias("tiers")))
        )
        edges = replace(numbered, frame=store(numbered.frame.select("edge", "next")))

        def advance_by_join(states: Measured) -> DataFrame:
            def join_table(df: DataFrame, table: Measured, key: str) -> DataFrame:
                return (
                    table.frame.join(F.broadcast(df), key)
                    if fits_broadcast(states)
                    else lookup(df, table, key)
                )

            with_tiers = join_table(
                states.frame.drop("start", "generated"), tiers_by_history, "history"
            )
            sampled_edges = with_tiers.select(
                "id",
                _draw_from_tiers("tiers", "temperature", "key", "step").alias("edge"),
            )
            sampled = states.frame.join(
                join_table(sampled_edges, edges, "edge"), "id", "left"
            )
            updates = self._advanced(F.col("next"), 1)
            updates["history"] = F.when(F.isnotnull("next"), updates["history"])
            return sampled.withColumns(updates).drop("edge", "next")

        return advance_by_join


def _split_by_frequency(transitions: Measured) -> tuple[DataFrame, DataFrame | None]:
    """Split transitions into the most frequent histories that fit in a broadcast and the rest (None if all fit)."""
    if fits_broadcast(transitions):
        return transitions.frame, None
    # Eight buckets per doubling of a history's count leave only a few hundred buckets to collect.
    buckets = transitions.frame.groupBy("history").agg(
        F.floor(8 * F.log2(F.sum("n"))).alias("grade")
    )
    bucketed = store(salted_lookup(transitions.frame, buckets, ["history"]))
    bucket_sizes = sorted(
        bucketed.groupBy("grade").agg(*size_aggregates(transitions.frame)).collect(),
        reverse=True,
    )
    limit = get_broadcast_limit(transitions.frame.sparkSession)
    cumulative_sizes = accumulate(size for _, _, size in bucket_sizes)
    is_frequent = F.col("grade").isin(
        [
            row.grade
            for row, total in zip(bucket_sizes, cumulative_sizes)
            if total <= limit
        ]
    )
    return bucketed.where(is_frequent).drop("grade"), bucketed.where(~is_frequent).drop(
        "grade"
    )


def _sample_edges(
    tiers: dict[str, np.ndarray],
    first_tier: np.ndarray,
    num_tiers: np.ndarray,
    temperature: np.ndarray,
    keys: np.ndarray,
    step: np.ndarray,
) -> np.ndarray:
    """Sample one edge per prompt from the ``num_tiers`` tiers starting at ``first_tier``, most frequent first."""
    starts = np.cumsum(num_tiers) - num_tiers
    tier_indices = np.arange(num_tiers.sum()) + np.repeat(
        first_tier - starts, num_tiers
    )
    relative_counts = tiers["n"][tier_indices] / np.repeat(
        tiers["n"][first_tier], num_tiers
    )
    weights = tiers["size"][tier_indices] * relative_counts ** np.repeat(
        1 / temperature, num_tiers
    )
    int_weights = (
        weights / np.repeat(np.add.reduceat(weights, starts), num_tiers) * _WEIGHT_SCALE
    ).astype(np.int64)
    cum_weights = np.cumsum(int_weights)
    offset = (
        uniform_at_step(keys, 2 * step) * np.add.reduceat(int_weights, starts)
    ).astype(np.int64)
    sampled_tiers = tier_indices[
        np.searchsorted(
            cum_weights,
            cum_weights[starts] - int_weights[starts] + offset,
            side="right",
        )
    ]
    return tiers["first"][sampled_tiers] + (
        uniform_at_step(keys, 2 * step + 1) * tiers["size"][sampled_tiers]
    ).astype(np.int64)


@F.arrow_udf(LongType())
def _draw_from_tiers(
    tiers: pa.Array, temperature: pa.Array, key: pa.Array, step: pa.Array
) -> pa.Array:
    flat_tiers = {
        name: tiers.flatten().field(name).to_numpy() for name in ("first", "n", "size")
    }
    num_tiers = tiers.value_lengths().to_numpy()
    return pa.array(
        _sample_edges(
            flat_tiers,
            np.cumsum(num_tiers) - num_tiers,
            num_tiers,
            temperature.to_numpy(),
            key.to_numpy(),
            step.to_numpy(),
        )
    )


def _build_transition_index(edges: pa.Table) -> dict:
    """Index sorted edges for sampling: each history's tiers, and each edge's symbol and next history."""
    histories = edges["history"].combine_chunks().dictionary_encode()
    history_ids = histories.indices.to_numpy()
    counts = edges["n"].to_numpy()
    tier_starts = np.flatnonzero(
        np.diff(history_ids, prepend=-1) | np.diff(counts, prepend=-1)
    )
    return {
        "histories": histories.dictionary,
        "first_tier": np.searchsorted(
            history_ids[tier_starts], np.arange(len(histories.dictionary) + 1)
        ),
        "tiers": {
            "first": tier_starts,
            "n": counts[tier_starts],
            "size": np.diff(tier_starts, append=len(counts)),
        },
        "symbols": edges["next"].combine_chunks(),
        "leads_to": pc.index_in(edges["leads_to"], histories.dictionary)
        .fill_null(-1)
        .to_numpy(),
    }


def _generate_batch(
    index: dict,
    history: pa.Array,
    temperature: np.ndarray,
    keys: np.ndarray,
    steps: np.ndarray,
    length: int,
) -> pa.ListArray:
    """Advance a batch of prompts, each from its current step up to ``length``, and return their new symbols."""
    history_ids = (
        pc.index_in(history, index["histories"]).fill_null(-1).to_numpy().copy()
    )
    edges = np.full((len(history_ids), length), -1, dtype=np.int32)
    for offset in range(length):
        active = np.flatnonzero((history_ids >= 0) & (steps + offset < length))
        if len(active) == 0:
            break
        start = index["first_tier"][history_ids[active]]
        stop = index["first_tier"][history_ids[active] + 1]
        sampled = _sample_edges(
            index["tiers"],
            start,
            stop - start,
            temperature[active],
            keys[active],
            steps[active] + offset,
        )
        edges[active, offset], history_ids[active] = sampled, index["leads_to"][sampled]
    return to_lists(index["symbols"].take(edges[edges >= 0]), (edges >= 0).sum(axis=1))
