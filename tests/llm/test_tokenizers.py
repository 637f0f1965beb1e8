import os
import random
import struct

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lexmill.llm import jobs
from lexmill.llm.piece_encoding import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from lexmill.llm.piece_model import BPE, NORMAL, UNIGRAM, UNKNOWN, PieceModel
from lexmill.llm.token_counts import count_tokens
from lexmill.llm.word_cache import WordCache
from tests.llm.conftest import EDGE_CASE_TEXTS, assert_preserves_other_columns
from tests.support import read, rows

FRAGMENTS = [
    *"aeinrst .,\n\r0é▁=-",
    "the",
    "ing",
    "  ",
    " " * 17,
    "<unk>",
    "'s",
    "東",
    "🙂",
    "\U000e0041",
]
TEXT_STRATEGY = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map(
    "".join
)


def build_model_bytes(algorithm: int, scores: dict[str, float]) -> bytes:
    """Serialize a synthetic model with no byte pieces directly to the SentencePiece protobuf format."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = [
        ("<unk>", 0.0, UNKNOWN),
        *((piece, score, NORMAL) for piece, score in scores.items()),
    ]
    pieces = [
        encode_field(
            1, encode_field(1, p.encode()) + struct.pack("<BfBB", 0x15, s, 0x18, kind)
        )
        for p, s, kind in entries
    ]
    return b"".join(pieces) + encode_field(2, bytes([0x18, algorithm]))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=jobs.resolve_piece_model_path())


@pytest.fixture(scope="module")
def codec(library):
    model = PieceModel.parse(library.serialized_model_proto())
    return PieceEncoder(model), PieceDecoder(model)


@settings(max_examples=1500, deadline=None, database=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=3))
def test_viterbi_encoding_matches_bpe_merges(library, codec, texts):
    encoded = codec[0].encode(pa.array(texts)).to_pylist()
    assert encoded == [library.encode(text) for text in texts]
    assert [codec[1].decode(ids) for ids in encoded] == [
        text.replace("▁", " ") for text in texts
    ]


@settings(max_examples=1000, deadline=None, database=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(0, 31_999), max_size=8))
@example(ids=[197, 1, 131])
def test_decoding_arbitrary_ids_matches_sentencepiece(library, codec, ids):
    assert codec[1].decode(ids) == library.decode(ids)


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize("seed", range(10))
def test_random_vocabularies_with_ties_and_unknown_characters(algorithm, seed):
    rng = random.Random(seed)
    multi_char_pieces = (
        "".join(rng.choices("abc▁" if seed % 2 else "abc", k=rng.randint(2, 5)))
        for _ in range(40)
    )
    model = PieceModel.parse(
        build_model_bytes(
            algorithm,
            {piece: -rng.randint(1, 9) for piece in [*"abc▁", *multi_char_pieces]},
        )
    )
    encoder = PieceEncoder(model)
    decoder = PieceDecoder(model)
    processor = model.processor()
    texts = [
        "".join(rng.choices("aaabbcc x", k=rng.randint(0, 30))) for _ in range(200)
    ]
    encoded = encoder.encode(pa.array(texts)).to_pylist()
    assert encoded == processor.encode(texts)
    assert list(map(decoder.decode, encoded)) == list(map(processor.decode, encoded))


def test_document_token_ids_and_counts_match_sentencepiece(spark, sample_dir, library):
    texts = {doc["doc_id"]: doc["text"] for doc in read(sample_dir, "documents")}
    ids = {doc_id: library.encode(text) for doc_id, text in texts.items()}
    encoded_df = jobs.encode_documents(spark, sample_dir)
    assert sorted(rows(encoded_df)) == [
        (n, ids[n], len(ids[n]), True) for n in sorted(ids)
    ]
    counts_df = jobs.count_document_tokens(spark, sample_dir).drop("n_whole")
    assert sorted(rows(counts_df)) == [
        (n, len(texts[n].encode()), len(ids[n]), len(ids[n]) > 4096)
        for n in sorted(ids)
    ]


def test_edge_case_rows_round_trip(awkward_docs, no_docs, library):
    result = decode_pieces(
        encode_pieces(awkward_docs, jobs.resolve_piece_model_path()),
        f"file://{jobs.resolve_piece_model_path()}",
    )
    assert_preserves_other_columns(result)
    texts = [text or "" for _, text in EDGE_CASE_TEXTS]
    expected = [
        (library.encode(text), "▁" not in text, text.replace("▁", " "))
        for text in texts
    ]
    assert rows(result.select("token_ids", "lossless", "decoded")) == expected
    assert encode_pieces(no_docs, jobs.resolve_piece_model_path()).collect() == []


def test_invalid_ids_decode_to_null(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([5, None],), ([-1],), ([32_000],), ([],)], "token_ids array<int>"
    )
    assert [
        row.decoded
        for row in decode_pieces(ids_df, jobs.resolve_piece_model_path()).collect()
    ] == [None] * 4 + [""]


@pytest.mark.parametrize(
    "name", [jobs.PIECE_MODEL_FILENAME, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_token_counts_for_edge_case_rows(
    awkward_docs, no_docs, tokenizer_dir, library, name
):
    path = os.path.join(tokenizer_dir, name)
    texts = [text or "" for _, text in EDGE_CASE_TEXTS]
    is_json = name.endswith(".json")
    encoded = (
        Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
        if is_json
        else library.encode(texts)
    )
    result = count_tokens(awkward_docs, path, limit=len(encoded[6]))
    expected = [
        (len(text.encode()), len(ids), len(ids) > len(encoded[6]))
        for text, ids in zip(texts, encoded)
    ]
    assert rows(result.select("n_bytes", "n_tokens", "over_limit")) == expected
    assert_preserves_other_columns(result.where("doc_id = 8"))
    assert count_tokens(no_docs, path).collect() == []


def test_whole_word_fast_path_skips_pieces_unreachable_by_merges(spark, tmp_path):
    path = tmp_path / "small.model"
    path.write_bytes(
        build_model_bytes(
            BPE, {"▁a": -1, "▁ab": -2, "▁cab": -3, "▁": -4, "a": -5, "b": -6, "c": -7}
        )
    )
    counts_df = count_tokens(
        spark.createDataFrame([("ab cab a",)], "text string"), str(path)
    )
    assert rows(counts_df.select("n_tokens", "n_whole")) == [(6, 2)]


def test_rejects_unsupported_model_type():
    with pytest.raises(ValueError, match="unigram and BPE"):
        PieceModel.parse(build_model_bytes(3, {"a": -1}))


def test_word_cache_computes_each_word_once_until_full():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pc.utf8_length(words)

    cache = WordCache(compute_lengths, most_bytes=100)
    for words in (["bb", "a", "bb"], ["a", "c" * 100], [], ["a"]):
        assert cache.results(pa.array(words, pa.string())).to_pylist() == list(
            map(len, words)
        )
    assert cache_misses == ["a", "bb", "c" * 100, "a"]
