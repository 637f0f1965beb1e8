"""Exact token counting with a fast path that skips merges for single-token words.

Before any text is read, each vocabulary string is encoded on its own. Strings that encode to one token are called
*whole*. Vocabulary membership is not sufficient, because the merges may never produce a given string. Tasks then split
texts into pre-tokens, count each whole pre-token as 1, and run merges only on the rest, once per distinct pre-token.
"""

import re
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lexmill.functions.expressions import or_empty
from lexmill.llm.piece_model import NORMAL, PieceModel, read_tokenizer_file
from lexmill.llm.rows import annotate_batches
from lexmill.llm.word_cache import WordCache


class TokenizerStages(NamedTuple):
    """A tokenizer's vocabulary and its pre-tokenization and merge stages.

    ``split`` returns the pre-tokens of each text, with null in place of each special token. ``merge`` returns the token
    count of each pre-token.
    """

    vocabulary: list[str]
    split: Callable[[pa.Array], pa.ListArray]
    merge: Callable[[list[str]], list[int]]


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text: str = "text", *, limit: int = 4096
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens``, ``n_whole`` (tokens counted by the fast path) and ``over_limit``.

    ``tokenizer_path`` is a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file. Counts match that library's
    output for the full text, without added special tokens, truncation or padding. Null text is treated as empty, and
    empty input produces empty output. A text can be any length, provided that it and its pre-tokens fit in task memory.
    """
    serialized = read_tokenizer_file(docs.sparkSession, tokenizer_path)
    load_stages = (
        _load_json_stages
        if tokenizer_path.endswith(".json")
        else _load_sentencepiece_stages
    )
    single_token_strings = find_single_token_strings(load_stages(serialized))

    def make_counter() -> Callable:
        stages = load_stages(serialized)
        merge_cache = WordCache(
            lambda words: pa.array(stages.merge(words.to_pylist()), pa.int32())
        )
        return partial(_count, stages, single_token_strings, merge_cache)

    counts_df = annotate_batches(
        docs, or_empty(text), make_counter, "n_bytes long, n_tokens long, n_whole long"
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


def find_single_token_strings(stages: TokenizerStages) -> pa.Array:
    """Return the vocabulary strings that encode to exactly one token when treated as a pre-token."""
    return pa.array(stages.vocabulary).filter(
        np.array(stages.merge(stages.vocabulary)) == 1
    )


def _count(
    stages: TokenizerStages, whole: pa.Array, merged: WordCache, texts: pa.Array
) -> tuple:
    pre_tokens = stages.split(texts)
    words = pre_tokens.flatten()
    is_single_token = np.array(pc.or_(pc.is_in(words, whole), words.is_null()), bool)
    token_counts = np.ones(len(is_single_token), np.int32)
    token_counts[~is_single_token] = merged.results(words.filter(~is_single_token))

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, values.cumsum()][pre_tokens.offsets])

    return (
        pc.binary_length(texts),
        sum_per_text(token_counts),
        sum_per_text(is_single_token),
    )


def _load_sentencepiece_stages(serialized: bytes) -> TokenizerStages:
    model = PieceModel.parse(serialized)
    encode = partial(model.processor(normalizing=False).encode, num_threads=1)
    return TokenizerStages(
        list(model.ids_of(NORMAL)),
        model.pre_tokenizer(),
        lambda words: list(map(len, encode(words))),
    )


def _load_json_stages(serialized: bytes) -> TokenizerStages:
    tokenizer = Tokenizer.from_buffer(serialized)
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = sorted(
        tokenizer.get_added_tokens_decoder().values(),
        key=lambda token: -len(token.content),
    )
    if pre_tokenizer is None or any(
        token.lstrip or token.rstrip or token.single_word for token in added_tokens
    ):
        raise ValueError(
            "The tokenizer needs a pre-tokenizer, and added tokens that match without regard to context."
        )
    # Added tokens are matched before normalization, or after it if their ``normalized`` flag is set.
    raw_pattern, normalized_pattern = (
        re.compile(
            "|".join(
                re.escape(token.content)
                for token in added_tokens
                if token.normalized == is_normalized
            )
            or "(?!)"
        )
        for is_normalized in (False, True)
    )

    def pre_tokenize(text: str) -> list[str | None]:
        segments = map(
            normalizer.normalize_str if normalizer else str, raw_pattern.split(text)
        )
        words = []
        for part in (
            part for segment in segments for part in normalized_pattern.split(segment)
        ):
            words += [*(word for word, _ in pre_tokenizer.pre_tokenize_str(part)), None]
        return words[:-1]

    return TokenizerStages(
        list(tokenizer.get_vocab(with_added_tokens=False)),
        lambda texts: pa.concat_arrays(
            [
                pa.array([pre_tokenize(text.as_py())], pa.list_(pa.string()))
                for text in texts
            ]
        ),
        lambda words: [len(tokenizer.model.tokenize(word)) for word in words],
    )
