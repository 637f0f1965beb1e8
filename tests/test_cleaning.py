"""Tests that compare the cleaning and stemming jobs with pure-Python reference implementations."""

import random
import re
import string
from collections import Counter, defaultdict
from functools import reduce

import pytest

from lexmill.functions.stemming import porter_stem, swedish_stem
from lexmill.jobs import cleaning
from tests import stemmers
from tests.support import (
    ascii_only,
    assert_same_rows,
    read_latest_posts,
    nfkd,
    read,
    read_word_list,
    get_output_path,
)


class ReferenceCleaner:
    """Pure-Python reference implementation of the cleaning steps, applied to a single string."""

    def __init__(self, data_dir):
        list_names = (
            "symbols",
            "contractions",
            "replacements",
            "glued",
            "latex",
            "stop_en",
            "lemmas",
        )
        self.lists = {name: read_word_list(data_dir, name) for name in list_names}

    def symbols(self, text):
        return "".join(f" {c} " if c in self.lists["symbols"] else c for c in text)

    def contractions(self, text):
        return reduce(
            lambda acc, rule: acc.replace(*rule),
            self.lists["contractions"].items(),
            text,
        )

    def rewrite(self, text, list_name):
        rules = self.lists[list_name]
        return re.sub(
            "|".join(map(re.escape, rules)), lambda match: rules[match[0]], text
        )

    def clean_spaced(self, text):
        return [
            self.rewrite(
                collapse_whitespace(
                    nfkd(self.contractions(self.symbols(mask(text))))
                ).strip(),
                "replacements",
            )
        ]

    def clean_stripped(self, text):
        return [
            self.rewrite(
                nfkd(
                    collapse_whitespace(
                        self.symbols(replace_punctuation(self.contractions(mask(text))))
                    ).strip()
                ),
                "replacements",
            )
        ]

    def clean_for_analyzer(self, text):
        text = re.sub(
            "[0-9]+",
            r" \g<0> ",
            self.symbols(
                self.contractions(collapse_whitespace(nfkd(text)).strip().lower())
            ),
        )
        return [
            collapse_whitespace(re.sub(r"\d", " ", text)).rstrip(),
            collapse_whitespace(mask(replace_punctuation(text))).rstrip(),
        ]

    def clean_for_embeddings(self, text):
        text = self.rewrite(
            self.rewrite(
                self.contractions(collapse_whitespace(nfkd(text)).strip()),
                "replacements",
            ),
            "glued",
        )
        text = self.rewrite(
            re.sub(r"\[/?math\]", " LaTex math ", text), "latex"
        ).replace("\\", " LaTex ")
        return [
            collapse_whitespace(
                re.sub("[0-9]", r" \g<0> ", self.symbols(text))
            ).rstrip()
        ]

    def tokens(self, text):
        raw_tokens = re.sub(
            r"\d", " ", self.symbols(self.contractions(nfkd(text).lower()))
        ).split()
        return [token for token in raw_tokens if token not in self.lists["stop_en"]]

    def analyze_tokens(self, text):
        return [[stemmers.porter(token) for token in self.tokens(text)]]


def mask(text):
    return re.sub("[0-9]{2,}", lambda match: "#" * min(len(match[0]), 5), text)


def collapse_whitespace(text):
    return re.sub(r"\s+", " ", text)


def replace_punctuation(text):
    return "".join(" " if c in string.punctuation and c != "\\" else c for c in text)


@pytest.mark.parametrize(
    "job",
    [
        "clean_spaced",
        "clean_stripped",
        "clean_for_analyzer",
        "clean_for_embeddings",
        "analyze_tokens",
    ],
)
def test_question_cleaning(spark, data_dir, job):
    result_df = getattr(cleaning, job)(spark, data_dir)
    clean = getattr(ReferenceCleaner(data_dir), job)
    nulls = [None] * (len(result_df.columns) - 1)
    texts = {
        question["qid"]: question["question_text"]
        for question in read(data_dir, "questions")
    }
    assert_same_rows(
        result_df,
        [
            (qid, *(nulls if text is None else clean(text)))
            for qid, text in texts.items()
        ],
    )


def test_lemmatization_without_stemming(spark, edge_dir):
    cleaner = ReferenceCleaner(edge_dir)
    expected = [
        (
            q["qid"],
            [
                cleaner.lists["lemmas"].get(token, token)
                for token in cleaner.tokens(q["question_text"])
            ],
        )
        for q in read(edge_dir, "questions")
        if q["question_text"] is not None
    ]
    assert_same_rows(
        cleaning.analyze_tokens(spark, edge_dir, stem=False, lemmatize=True).dropna(),
        expected,
    )


def test_unicode_normalization(spark, data_dir):
    def normalize(text):
        return (
            (None,) * 3
            if text is None
            else (nfkd(text), ascii_only(nfkd(text)), ascii_only(text).strip())
        )

    expected = [
        (post["post_id"], *normalize(post["tweet"]))
        for post in read_latest_posts(data_dir)
    ]
    assert_same_rows(cleaning.normalize_unicode(spark, data_dir), expected)


def test_swedish_stem_groups(spark, data_dir, tmp_path):
    stop_words = read_word_list(data_dir, "stop_sv")
    word_counts_by_stem = defaultdict(Counter)
    post_ids_by_stem = defaultdict(set)
    stemmed_posts = []
    for post in read_latest_posts(data_dir):
        if post["lang"] == "sv" and post["tweet"] is not None:
            letters = "".join(c if c.isalpha() else " " for c in post["tweet"].lower())
            words = [word for word in letters.split() if word not in stop_words]
            stemmed_posts.append(
                (post["post_id"], [stemmers.swedish(word) for word in words])
            )
            for word, stem in zip(words, stemmed_posts[-1][1]):
                word_counts_by_stem[stem][word] += 1
                post_ids_by_stem[stem].add(post["post_id"])
    groups_df = cleaning.stem_groups_swedish(spark, data_dir, output_dir=str(tmp_path))
    assert_same_rows(
        groups_df,
        [
            (stem, sorted(counts), counts.total(), len(post_ids_by_stem[stem]))
            for stem, counts in word_counts_by_stem.items()
        ],
    )
    assert_same_rows(
        spark.read.parquet(str(get_output_path(spark, tmp_path, "stemmed_posts"))),
        stemmed_posts,
    )


@pytest.mark.parametrize(
    ("stemmer", "examples"),
    [
        (
            porter_stem,
            "caresses:caress ponies:poni feed:feed agreed:agre sing:sing hopping:hop falling:fall filing:file sky:sky "
            "happy:happi relational:relat generalizations:gener oscillators:oscil adoption:adopt controlling:control "
            "rate:rate cease:ceas sensibly:sensibli analogy:analogi is:is Cats:Cats",
        ),
        (
            swedish_stem,
            "hoppade:hopp klokheterna:klok friskt:frisk klarlagd:klarlag huset:huset kärlekslöst:kärlekslös öar:öar",
        ),
    ],
    ids=["porter", "swedish"],
)
def test_known_stems(spark, stemmer, examples):
    pairs = [tuple(example.split(":")) for example in examples.split()]
    assert_same_rows(
        spark.createDataFrame(pairs, "word string, stem string").select(
            "word", stemmer("word")
        ),
        pairs,
    )


@pytest.mark.parametrize(
    ("stemmer", "in_python", "letters", "endings"),
    [
        (porter_stem, stemmers.porter, "aeiyybllsttwz", stemmers.ENGLISH_SUFFIXES),
        (swedish_stem, stemmers.swedish, "aöoyksxtnß𝔞", stemmers.SWEDISH_SUFFIXES),
    ],
    ids=["porter", "swedish"],
)
def test_stemmers_match_reference_on_random_words(
    spark, stemmer, in_python, letters, endings
):
    rng = random.Random(0)
    words = {
        "".join(
            rng.choices(letters, k=rng.randint(0, 6))
            + rng.choices(endings, k=rng.randint(0, 3))
        )
        for _ in range(30_000)
    }
    df = spark.createDataFrame([(word,) for word in words], "word string")
    assert_same_rows(
        df.select("word", stemmer("word")), [(word, in_python(word)) for word in words]
    )
