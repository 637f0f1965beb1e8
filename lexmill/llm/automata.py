"""Inside a task: deterministic acyclic automata over words, whose arcs carry counts.

An automaton is a transducer from phrases to numbers: it reads a phrase word by word, and the weight of the last arc
is that phrase's count. An arc of weight 0 only leads on to longer phrases. States lie in layers by their distance
from the start, and every operation handles a whole layer at once.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lexmill.llm.words import bytes_to_strings
from lexmill.plans.arrays import flat_values, to_lists


class Layer(NamedTuple):
    """How many arcs leave each state, and those arcs by state and label. Targets are states of the next layer."""

    fan_outs: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    targets: np.ndarray

    def sources(self) -> np.ndarray:
        return np.arange(len(self.fan_outs)).repeat(self.fan_outs)

    def first_arcs(self) -> np.ndarray:
        """Where the arcs of each state begin, and where the last ones end."""
        return np.append(0, self.fan_outs.cumsum())

    def arcs_of(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All arcs that leave the states, and for each the place of its state among those."""
        fan_outs = self.fan_outs[states]
        places = np.arange(len(states)).repeat(fan_outs)
        return (
            np.arange(len(places))
            + (self.first_arcs()[states] - fan_outs.cumsum() + fan_outs)[places],
            places,
        )


@dataclass(frozen=True)
class CountAutomaton:
    """Labels index the sorted ``words``. Until it is ``minimized``, every arc has a target of its own."""

    words: pa.Array
    layers: Sequence[Layer]

    @classmethod
    def count(
        cls,
        words: pa.Array,
        heads: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        depth: int,
    ) -> tuple["CountAutomaton", np.ndarray]:
        """Count every prefix of many paths, and tell the last arc of each path within its layer.

        A path is the word at its head and then ``length`` words from its start. The automaton grows by one word
        at a time: the prefixes of the next length are sorted, and each that differs from the one before adds an arc.
        """
        alphabet, labels = _build_sorted_alphabet(words)
        arcs = np.zeros(len(heads), np.int32)
        layers = []
        states = 1
        for step in range(depth):
            going = lengths >= step
            read = labels[starts[going] + (step - 1) if step else heads]
            layer, arcs[going] = _merge_arcs(
                arcs[going], read, 1, states, len(alphabet)
            )
            layers.append(layer)
            states = len(layer.labels)
        return cls(alphabet, layers), arcs

    @classmethod
    def union(
        cls, automata: Sequence["CountAutomaton"], least: int = 1
    ) -> "CountAutomaton":
        """The sum of the automata's counts, without phrases whose sum is below ``least``, and their extensions.

        A state of the union is a set of ``members``, the states that one phrase leads to in each automaton.
        """
        alphabet, labels = _build_sorted_alphabet(
            pa.concat_arrays([automaton.words for automaton in automata])
        )
        members = np.arange(len(automata))
        owners = np.zeros(len(automata), np.int32)
        layers, states = [], 1
        for joint in _concat_layers(automata):
            arcs, member = joint.arcs_of(members)
            read = labels[joint.labels[arcs]]
            weights = joint.weights[arcs]
            layer, merged = _merge_arcs(
                owners[member], read, weights, states, len(alphabet), least
            )
            members = joint.targets[arcs[merged >= 0]]
            owners = merged[merged >= 0]
            layers.append(layer)
            states = len(layer.labels)
        return cls(alphabet, layers)

    def compose(self, counts: "CountAutomaton") -> "CountAutomaton":
        """This automaton's phrases with the weights that ``counts`` gives them, or 0. It must not be minimized.

        Each state is paired with the state of ``counts`` that the same words lead to, or with -1.
        """
        renamed = (
            pc.index_in(self.words, counts.words)
            .fill_null(len(counts.words))
            .to_numpy()
        )
        partners = np.zeros(1, np.int64)
        layers = []
        width = len(counts.words) + 1
        for own, other in zip(self.layers, counts.layers):
            offered = other.sources() * width + other.labels
            wanted = partners[own.sources()] * width + renamed[own.labels]
            arcs = np.searchsorted(offered, wanted)
            arcs[np.append(offered, 0)[arcs] != wanted] = len(offered)
            layers.append(own._replace(weights=np.append(other.weights, 0)[arcs]))
            partners = np.append(other.targets, -1)[arcs]
        return CountAutomaton(self.words, layers)

    def split(self, cuts: Sequence[Sequence[str]]) -> Iterator["CountAutomaton"]:
        """The phrases before the first of the sorted cuts, and those from each cut on. It must not be minimized."""
        first_arcs = [layer.first_arcs() for layer in self.layers]
        borders = [list(self._border(cut, first_arcs)) for cut in [[], *cuts]]
        borders.append([(len(layer.labels),) * 2 for layer in self.layers])
        for lower, upper in pairwise(borders):
            layers, states = [], slice(0, 2)
            for layer, firsts, (start, own), (_, stop) in zip(
                self.layers, first_arcs, lower, upper
            ):
                weights = np.append(
                    np.zeros(own - start, np.int64), layer.weights[own:stop]
                )
                fan_outs = np.diff(firsts[states].clip(start, stop))
                layers.append(
                    Layer(
                        fan_outs,
                        layer.labels[start:stop],
                        weights,
                        np.arange(stop - start),
                    )
                )
                states = slice(start, stop + 1)
            yield CountAutomaton(self.words, layers)

    def _border(
        self, cut: Sequence[str], first_arcs: list[np.ndarray]
    ) -> Iterator[tuple[int, int]]:
        """Per layer, the first arc that leads to phrases from ``cut`` on, and the first that ends such a phrase."""
        arc, on_cut = 0, len(cut) > 0
        for depth, (layer, firsts) in enumerate(zip(self.layers, first_arcs)):
            if on_cut:
                stop = firsts[arc + 1]
                arc = bisect_left(
                    layer.labels, cut[depth], firsts[arc], stop, key=self._word
                )
                on_cut = (
                    bool(arc < stop)
                    and self._word(layer.labels[arc]) == cut[depth]
                    and depth + 1 < len(cut)
                )
            else:
                arc = firsts[arc]
            yield arc, arc + on_cut

    def _word(self, label: int) -> str:
        return self.words[label].as_py()

    def minimized(self) -> "CountAutomaton":
        """The same counts without unused words, and with one state for all of a layer that have equal arcs.

        From the last layer back, each state is looked up by its arcs in a register (Daciuk and others 2000).
        """
        used = np.zeros(len(self.words), bool)
        for layer in self.layers:
            used[layer.labels] = True
        renamed = used.cumsum(dtype=np.int32) - 1
        layers = []
        registered = np.zeros(len(self.layers[-1].targets), np.int64)
        for layer in reversed(self.layers):
            arcs = np.stack(
                [renamed[layer.labels], layer.weights, registered[layer.targets]],
                axis=1,
                dtype=np.int64,
            )
            arc_bytes = arcs.shape[1] * arcs.itemsize
            buffers = [
                None,
                pa.py_buffer(layer.first_arcs() * arc_bytes),
                pa.py_buffer(arcs.ravel()),
            ]
            register = pa.Array.from_buffers(
                pa.large_binary(), len(layer.fan_outs), buffers
            ).dictionary_encode()
            sizes, content = _to_lengths_and_bytes(register.dictionary)
            layers.append(
                Layer(
                    sizes // arc_bytes,
                    *content.view(np.int64).reshape(-1, arcs.shape[1]).T
                )
            )
            registered = register.indices.to_numpy()
        return CountAutomaton(self.words.take(np.flatnonzero(used)), layers[::-1])

    def phrases(self) -> Iterator[tuple[pa.ListArray, np.ndarray]]:
        """The counted phrases of each length, as lists of words, and their counts."""
        states = np.zeros(1, np.int64)
        paths = np.empty((1, 0), np.int64)
        for layer in self.layers:
            arcs, path = layer.arcs_of(states)
            states = layer.targets[arcs]
            paths = np.c_[paths[path], layer.labels[arcs]]
            weights = layer.weights[arcs]
            counted = paths[weights > 0]
            yield to_lists(
                self.words.take(counted.ravel()), np.full(*counted.shape)
            ), weights[weights > 0]

    def to_bytes(self) -> bytes:
        """A compressed Arrow stream with one row, in which every array has the narrowest type that holds it."""
        arrays = [*_to_lengths_and_bytes(self.words), *chain.from_iterable(self.layers)]
        narrow = (
            array.astype(np.min_scalar_type(array.max(initial=0))) for array in arrays
        )
        row = pa.record_batch(
            {
                str(place): to_lists(array, [len(array)])
                for place, array in enumerate(narrow)
            }
        )
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, row.schema, options=options) as stream:
            stream.write(row)
        return sink.getvalue().to_pybytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "CountAutomaton":
        row = pa.ipc.open_stream(
            data, options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_next_batch()
        lengths, letters, *arrays = map(flat_values, row.columns)
        wide = [array.astype(np.int64) for array in arrays]
        fields = len(Layer._fields)
        return cls(
            bytes_to_strings(letters, lengths),
            [Layer(*wide[at : at + fields]) for at in range(0, len(wide), fields)],
        )


def _build_sorted_alphabet(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct words in byte order, and the place of each word among them."""
    encoded = words.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    return (
        encoded.dictionary.take(order),
        order.argsort().astype(np.int32)[encoded.indices.to_numpy()],
    )


def _merge_arcs(
    sources: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray | int,
    states: int,
    alphabet: int,
    least: int = 1,
) -> tuple[Layer, np.ndarray]:
    """Sort arcs and add up those of one source and label. Also tell which arc each became, or -1 if it fell short."""
    keys, merged = _unique_with_inverse(sources * np.int64(alphabet) + labels)
    sums = np.zeros(len(keys), np.int64)
    np.add.at(sums, merged, weights)
    if least > 1:
        kept = (sums >= least) | (sums == 0)
        keys = keys[kept]
        sums = sums[kept]
        merged = np.where(kept, kept.cumsum() - 1, -1)[merged]
    fan_outs = np.bincount(keys // alphabet, minlength=states).astype(np.int32)
    return (
        Layer(
            fan_outs,
            (keys % alphabet).astype(np.int32),
            sums,
            np.arange(len(keys), dtype=np.int32),
        ),
        merged,
    )


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``np.unique`` with the inverse, in a third of the memory. It sorts ``keys`` in place."""
    order = keys.argsort()
    places = np.empty(len(keys), np.int32)
    keys[:] = keys[order]
    is_new = np.ones(len(keys), bool)
    is_new[1:] = keys[1:] != keys[:-1]
    places[order] = is_new.cumsum(dtype=np.int32) - 1
    return keys[is_new], places


def _concat_layers(automata: Sequence[CountAutomaton]) -> Iterator[Layer]:
    """The layers of all automata as one, with their states and their words numbered on from one to the next."""
    first_words = np.cumsum([0, *(len(automaton.words) for automaton in automata)])
    by_depth = list(zip(*(automaton.layers for automaton in automata)))
    # The targets of the last layer are never followed, so any numbers will do there.
    for layers, following in zip(by_depth, [*by_depth[1:], by_depth[-1]]):
        first_states = np.cumsum([0, *(len(layer.fan_outs) for layer in following)])
        shifted = (
            layer._replace(labels=layer.labels + word, targets=layer.targets + state)
            for layer, word, state in zip(layers, first_words, first_states)
        )
        yield Layer(*map(np.concatenate, zip(*shifted)))


def _to_lengths_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of ``as_strings``, for an array that is no slice of another."""
    lengths = pc.binary_length(values).to_numpy()
    return lengths, np.frombuffer(values.buffers()[2] or b"", np.uint8, lengths.sum())
