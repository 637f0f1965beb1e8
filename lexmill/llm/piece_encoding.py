"""SentencePiece encoding and decoding. Encoding is a single-pass Viterbi search over an Aho-Corasick automaton.

The automaton scans each word once. At each position its output links list the pieces that end there, and each piece
relaxes that position's best score using the best score at the piece's start.

A unigram model scores a path by the sum of its pieces' log probabilities. BPE scores are merge priorities, so summing
them is meaningless. However, the BPE encoding is the only path on which every adjacent pair of pieces, when encoded in
isolation, yields the same two pieces. For BPE, a transition therefore scores 0 between such compatible pieces and
negative infinity otherwise, and the same search returns exactly the ids that standard BPE merging would.
"""

import codecs
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import compress, count, groupby, pairwise
from math import inf
from operator import ne

import pyarrow as pa
from pyspark.sql import DataFrame

from lexmill.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_SYMBOL,
    UNKNOWN,
    PieceModel,
    read_tokenizer_file,
)
from lexmill.llm.rows import annotate, annotate_batches
from lexmill.llm.word_cache import WordCache

_PAIRS_PER_PIECE = 4096
_BYTEWISE_ERROR_HANDLER = "lexmill.replace_each_byte"


def encode_pieces(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Tokenize each text in full, and add ``token_ids``, the token count ``n_tokens``, and ``lossless``.

    No BOS or EOS token is added. Out-of-vocabulary characters fall back to byte pieces, or to the unknown piece if the
    model has no byte pieces. ``lossless`` indicates whether the text round-trips through decoding. It is false when
    normalization changes the text, or when a literal ``▁`` is decoded as a space. A null text is treated as
    empty and has no tokens, and empty input produces empty output. Text length is limited only by task memory, which
    must fit the text, its words and its token ids.
    """
    model = PieceModel.parse(read_tokenizer_file(docs.sparkSession, model_path))

    def make_encode_fn() -> Callable:
        encoder = PieceEncoder(model)
        decoder = PieceDecoder(model)

        def encode(texts: pa.Array) -> tuple:
            ids = encoder.encode(texts)
            decoded_texts = (
                decoder.decode(row_ids.values.to_numpy().tolist()) for row_ids in ids
            )
            return (
                ids,
                ids.value_lengths(),
                [
                    decoded == (text.as_py() or "")
                    for decoded, text in zip(decoded_texts, texts)
                ],
            )

        return encode

    return annotate_batches(
        docs,
        text,
        make_encode_fn,
        "token_ids array<int>, n_tokens long, lossless boolean",
    )


def decode_pieces(
    rows: DataFrame, model_path: str, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode each array of token ids and add the text as ``decoded``.

    Control tokens are dropped, and each invalid UTF-8 byte is replaced with U+FFFD. The result is null if the array is
    null or contains a null or out-of-vocabulary id.
    """
    model = PieceModel.parse(read_tokenizer_file(rows.sparkSession, model_path))

    def make_decode_fn() -> Callable:
        decoder = PieceDecoder(model)
        valid_ids = frozenset(range(len(model.pieces)))
        return lambda ids: (
            (
                decoder.decode(ids)
                if ids is not None and valid_ids.issuperset(ids)
                else None
            ),
        )

    return annotate(rows, token_ids, make_decode_fn, "decoded string")


class _State(dict):
    """An automaton state that represents a piece prefix and maps each next character to the next state.

    ``failure`` is the state for its longest proper suffix in the automaton. ``outputs`` lists the pieces that end here,
    longest first: its own, then those reached through its output link. Transitions via the failure link are memoized.
    """

    __slots__ = ("failure", "outputs")

    def __init__(self):
        self.failure, self.outputs = None, ()

    def __missing__(self, character: str) -> "_State":
        target = self[character] = (
            self if self.failure is None else self.failure[character]
        )
        return target


def _build_automaton(outputs: dict[str, tuple]) -> _State:
    """Build an Aho-Corasick automaton from a mapping of pieces to outputs, and return its root state."""
    root = _State()
    for piece, output in outputs.items():
        state = root
        for character in piece:
            state = (
                state[character]
                if character in state
                else state.setdefault(character, _State())
            )
        state.outputs = (output,)
    queue = deque([root])
    while queue:
        state = queue.popleft()
        for character, child in state.items():
            child.failure = root if state is root else state.failure[character]
            child.outputs += child.failure.outputs
            queue.append(child)
    return root


class _BoundedCache(dict):
    """A memoization cache that computes values on first access and evicts all entries when it is full."""

    __slots__ = ("compute", "capacity")

    def __init__(self, compute: Callable, capacity: int):
        self.compute, self.capacity = compute, capacity

    def __missing__(self, key):
        if len(self) >= self.capacity:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class PieceEncoder:
    """A per-task encoder that holds the automaton and caches word encodings and piece pair compatibility."""

    def __init__(self, model: PieceModel):
        self._ids = model.ids_of(NORMAL)
        self._byte_ids = model.ids_of(BYTE)
        self._scores = {
            piece: model.scores[token_id] for piece, token_id in self._ids.items()
        }
        self._unknown_id = model.kinds.index(UNKNOWN)
        self._pre_tokens = model.pre_tokenizer()
        self._histories = _BoundedCache(self._history, len(model.pieces))

        def build_output(piece: str) -> tuple:
            may_follow = (
                _BoundedCache(partial(self._may_follow, piece), _PAIRS_PER_PIECE)
                if model.algorithm == BPE
                else None
            )
            return piece, len(piece), self._scores[piece], may_follow

        self._start = _build_automaton(
            {piece: build_output(piece) for piece in self._ids}
        )
        self._paths = WordCache(
            lambda words: pa.array(
                self._best_paths(words.to_pylist()), pa.list_(pa.int32())
            )
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, reusing cached encodings for words this task has already seen."""
        words = self._pre_tokens(texts)
        ids_by_word = self._paths.results(words.flatten())
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(words.offsets), ids_by_word.values
        )

    def _best_paths(self, sorted_words: list[str]) -> Iterator[tuple[int, ...]]:
        """Run the Viterbi search on each word, resuming after its common prefix with the previous word.

        ``states``, ``best_scores`` and ``last_pieces`` are indexed by the number of characters consumed. They hold the
        automaton state, and the score and last piece of the best path.
        """
        previous_word = ""
        states = [self._start]
        best_scores = [0.0]
        last_pieces = [""]
        for word in sorted_words:
            prefix_length = next(
                compress(count(), map(ne, previous_word, word)), len(previous_word)
            )
            del (
                states[prefix_length + 1 :],
                best_scores[prefix_length + 1 :],
                last_pieces[prefix_length + 1 :],
            )
            for character in word[prefix_length:]:
                state = states[-1][character]
                # An out-of-vocabulary character has no outputs, so every path must consume it as is.
                max_score = -inf if state.outputs else best_scores[-1]
                best_piece = character
                for piece, length, score, may_follow in state.outputs:
                    if may_follow is None:
                        if best_scores[-length] + score > max_score:
                            max_score = best_scores[-length] + score
                            best_piece = piece
                    elif may_follow[last_pieces[-length]]:
                        max_score, best_piece = 0.0, piece
                        break
                states.append(state)
                best_scores.append(max_score)
                last_pieces.append(best_piece)
            previous_word = word
            yield self._trace_back(last_pieces)

    def _trace_back(self, last_pieces: list[str]) -> tuple[int, ...]:
        ids = []
        end = len(last_pieces) - 1
        vocab = self._ids
        while end:
            piece = last_pieces[end]
            if piece in vocab:
                ids.append(vocab[piece])
            elif self._byte_ids:
                ids += [
                    self._byte_ids[f"<0x{byte:02X}>"]
                    for byte in reversed(piece.encode())
                ]
            elif ids[-1:] != [self._unknown_id]:
                ids.append(self._unknown_id)
            end -= len(piece)
        return tuple(ids[::-1])

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return the first symbol, last symbol and next merge priority at each BPE merge step of a piece."""
        symbols, steps = list(piece), []
        while True:
            priorities = [
                self._scores.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            max_priority = max(priorities, default=-inf)
            steps.append((symbols[0], symbols[-1], max_priority))
            if max_priority == -inf:
                return steps
            index = priorities.index(max_priority)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def _may_follow(self, piece: str, previous_piece: str) -> bool:
        """Check that both pieces fully merge before any merge across their boundary. The leftmost merge wins ties."""
        if not previous_piece:
            return self._histories[piece][-1][0] == piece
        left_steps = iter(self._histories[previous_piece])
        right_steps = iter(self._histories[piece])
        (_, left, left_priority), (right, _, right_priority) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_priority = self._scores.get(left + right, -inf)
            if (
                boundary_priority > left_priority
                and boundary_priority >= right_priority
            ):
                return False
            if left_priority == right_priority == -inf:
                return (left, right) == (previous_piece, piece)
            if left_priority >= right_priority:
                _, left, left_priority = next(left_steps)
            else:
                right, _, right_priority = next(right_steps)


class PieceDecoder:
    """Decodes token ids to text using a lookup table of the bytes for each id."""

    def __init__(self, model: PieceModel):
        processor = model.processor()
        to_bytes_by_kind = {
            NORMAL: lambda piece: piece.replace(SPACE_SYMBOL, " ").encode(),
            BYTE: lambda piece: bytes.fromhex(piece[3:5]),
            CONTROL: lambda piece: b"",
            UNKNOWN: lambda piece: processor.decode([processor.unk_id()]).encode(),
        }
        self._bytes = [
            to_bytes_by_kind[kind](piece)
            for piece, kind in zip(model.pieces, model.kinds)
        ]
        self._controls = {
            token_id for token_id, kind in enumerate(model.kinds) if kind == CONTROL
        }
        self._pieces = model.pieces
        self._has_dummy_prefix = processor.normalize("a").startswith(SPACE_SYMBOL)
        codecs.register_error(
            _BYTEWISE_ERROR_HANDLER, lambda error: ("�", error.start + 1)
        )

    def decode(self, ids: Sequence[int]) -> str:
        # Control pieces produce no text, but bytes on either side of one must not combine into a single character.
        control_ids = self._controls
        runs = (
            [ids]
            if control_ids.isdisjoint(ids)
            else (run for _, run in groupby(ids, control_ids.__contains__))
        )
        text = "".join(
            b"".join(map(self._bytes.__getitem__, run)).decode(
                errors=_BYTEWISE_ERROR_HANDLER
            )
            for run in runs
        )
        first_piece = next(
            (self._pieces[token_id] for token_id in ids if self._bytes[token_id]), ""
        )
        return (
            text[1:]
            if self._has_dummy_prefix and first_piece.startswith(SPACE_SYMBOL)
            else text
        )
