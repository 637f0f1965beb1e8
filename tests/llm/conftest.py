"""Small fixtures that cover corpus edge cases. All text is synthetic."""

import os

import pytest

LONG_TEXT = " ".join(f"word{number % 5003} and" for number in range(120_000))
PLAIN_TEXT = (
    "The ferry leaves the harbour at seven, and the gulls follow it out to the islands."
)
EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "12 345 !?"),
    (5, "One"),
    (6, "ÀÉ İK Straße\u00a0ohne\u2003Ende 東京 🙂\x00\x1c▁ <s> <|endoftext|>"),
    (7, PLAIN_TEXT),
    (7, PLAIN_TEXT),
    (7, "Another text under an id that is taken."),
    (8, PLAIN_TEXT),
    (None, PLAIN_TEXT.upper()),
    (None, "A text whose id is missing."),
    (-9, LONG_TEXT),
    (10, "x" * 50_000),
]
# Names that the operators use for their output and temporary columns.
CONFLICTING_COLUMNS = """score key row text_hash _result _key _cell _placing _parsed _row _sent spans words group rank slot
    n_lines _dropped position hash lines term part path block id _word _bits""".split()
DOTTED_COLUMNS = {
    "meta.tags": "map('a', 1)",
    "meta.url": "'here'",
    "meta.parts": "array('one')",
    "meta.origin": "named_struct('site.name', 'there')",
}


@pytest.fixture
def awkward_docs(spark):
    """Edge-case ``doc_id`` and ``text`` rows, plus columns with conflicting names, dotted names and nested types."""
    docs_df = spark.createDataFrame(EDGE_CASE_TEXTS, "doc_id long, text string")
    extra_cols = dict.fromkeys(CONFLICTING_COLUMNS, "'mine'") | DOTTED_COLUMNS
    return docs_df.selectExpr(
        "*", *(f"{value} AS `{name}`" for name, value in extra_cols.items())
    )


@pytest.fixture
def no_docs(awkward_docs):
    return awkward_docs.limit(0)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def assert_preserves_other_columns(result_df, *output_cols: str) -> None:
    """Assert that the extra columns of ``awkward_docs`` pass through unchanged, except for ``output_cols``."""
    preserved_cols = [name for name in CONFLICTING_COLUMNS if name not in output_cols]
    assert len(set(result_df.columns)) == len(result_df.columns)
    dotted_exprs = (
        "`meta.tags`.a",
        "`meta.url`",
        "`meta.parts`[0]",
        "`meta.origin`.`site.name`",
    )
    expected = (*["mine"] * len(preserved_cols), 1, "here", "one", "there")
    assert result_df.selectExpr(
        *preserved_cols, *dotted_exprs
    ).distinct().collect() == [expected]
