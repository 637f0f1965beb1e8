"""Edge-case rows to append to the sample tables. All text is synthetic."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LONG_WORD = "pneumonoultramicroscopicsilicovolcanoconiosis"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\u00a0\u3000\r\n\u0085\u2028",
    "?!...",
    "a",
    "I'm SURE Bob’s dog won't, and They're late \\ \"quoted\" I O'Neil McDonald X-Ray 3D",
    "7 42 365 2019 1234567 a12b ٢٤ １２３ ½ x²",
    "caf\u00e9 cafe\u0301 \ufb01ne Stra\u00dfe 𝔞𝔟𝔞𝔟 😀 雲灯 Ø № ™ \u00a8",
    "[math]\\frac{1}{2} \\left( \\in \\infty \\unknown[/math] Whatabout luhwoluhwo",
    "Se https://www.example.com/a! http:/google.com/ pic.twitterlol epic.fail PIC.X # @ #Tag, @a@b a#b Vörlex nätbruk",
    "<br /><<b>> <> a<\n>b < c > <>x> ~ ~ UNK BOS EOS",
    "One.  Two!\u00a0Three?\nFour\r\nfive e.g. six...  . ",
    "Faihon   Braiskpresk and Braiskpresk met Beafe, Beafe and Faihon",
    "teh hte th eth Teh tHe ÅÄ ca "
    + " ".join(
        [LONG_WORD[1:], LONG_WORD[:20] + "X" + LONG_WORD[20:] + "Y", LONG_WORD * 9]
    ),
    " ".join(f"w{number % 90}" for number in range(3000)),
    "the the the",
    "the the the",
]
START_TIME = datetime(2024, 2, 1, 23, 59, tzinfo=UTC)


def _make_vector_line(word: str, first_value: str = "0.5", count: int = 300) -> str:
    return " ".join(
        [
            word,
            first_value,
            *(
                f"{(index * len(word)) % 11 / 10 - 0.5:.1f}"
                for index in range(count - 1)
            ),
        ]
    )


def _make_post(post_id: int, tweet: str | None, hours: int = 0, **fields) -> dict:
    defaults = {
        "created_at": START_TIME,
        "username": "made_up",
        "lang": "sv",
        "stats": {"likes": hours, "replies": None},
    }
    return {
        "post_id": post_id,
        "tweet": tweet,
        "scraped_at": START_TIME + timedelta(hours=hours),
        **defaults,
        **fields,
    }


def _make_cell(
    image_id: int,
    y: int,
    x: int,
    score: float,
    distances=(2, 6, 3, 4),
    angle: float = 0.0,
) -> dict:
    return {
        "image_id": image_id,
        "y": y,
        "x": x,
        "score": score,
        "angle": angle,
    } | dict(zip(("d0", "d1", "d2", "d3"), distances))


def _build_edge_case_rows() -> dict[str, list[dict]]:
    all_texts = list(enumerate(EDGE_CASE_TEXTS))
    non_null_texts = all_texts[1:]
    sentences = [
        (None, None, None),
        ([], [], []),
        ([None], ["NN"], ["B-PER"]),
        (
            ["a", None, "BOS", "ab", "c"],
            ["DT", "JJ", "NN", "NN", None],
            ["I-PER", "I-PER", "I-ORG", None, "I-ORG"],
        ),
        (
            ["a", "bc", "dihus", "x y"],
            ["DT", "DT", "JJ", "NNS"],
            ["B-LOC", "B-LOC", "I-LOC", "PER"],
        ),
        (["zzdihus", "q", None, "Dihus", "𝔞𝔟𝔞𝔟"], ["NN"], ["O"]),
        (["x y", "c"], None, None),
    ]
    csv_files = {
        "train/a.csv": 'qid,question_text,target\r\ne1,"a, ""b""\r\nc\\",1\r\n\r\ne2,,0\n,text,1\ne3,x,2\ne4,x\n'
        '"e5",nan,"0"\ne1, later\rsame ,0\ne6,"",1\ne7,x, 1\n""\nedge3,new,1',
        "train/b.csv": "qid,question_text,target\ne2,from b,1\n",
        "train/header.csv": "qid,question_text,target",
        "test/a.csv": 'qid,question_text\ne2,"from\n\ntest"\nedge5,\ne8,x,1\n',
    }
    vector_lines = [
        "",
        _make_vector_line("abc") + "  ",
        _make_vector_line(LONG_WORD, "-1.5E-3"),
        _make_vector_line("ÄÅ", "+.5"),
        _make_vector_line("w1"),
        _make_vector_line("w1", count=299),
        _make_vector_line("w2", count=301),
        _make_vector_line("w2", "2."),
        *(
            _make_vector_line(f"w{3 + index}", invalid_value)
            for index, invalid_value in enumerate(
                ["NaN", "Infinity", "1e39", "1f", "0x1p3", ""]
            )
        ),
        _make_vector_line("two\u00a0words"),
        _make_vector_line("two words"),
    ]
    scores = [
        ("edge1", 0.35),
        ("edge2", 0.35),
        ("edge2", 0.35),
        ("edge3", 0.0),
        ("edge4", 1.0),
        ("edge5", 0.07),
    ]
    invalid_scores = [
        ("edge6", None),
        ("edge7", 1.5),
        ("edge8", float("nan")),
        ("unknown", 0.5),
        ("edge_target_2", 0.5),
    ]
    logits = [
        (None, 1),
        ([], 0),
        ([1.0, None], 0),
        ([float("inf"), 0.0], 0),
        ([1.0], 1),
        ([1.0], -1),
        ([1.0], None),
    ]
    return {
        "questions": [
            *(
                {
                    "qid": f"edge{n}",
                    "row_no": -n - 1,
                    "question_text": text,
                    "target": n % 2,
                }
                for n, text in all_texts
            ),
            *(
                {"qid": f"new{n}", "row_no": 2**40 + n, "question_text": text}
                for n, text in all_texts[:6]
            ),
            {
                "qid": "edge_target_2",
                "row_no": 10**6,
                "question_text": "the dihu",
                "target": 2,
            },
        ],
        "question_files": [
            {"path": path, "received_at": START_TIME, "content": text}
            for path, text in csv_files.items()
        ],
        "posts": [
            *(_make_post(n, text) for n, text in all_texts),
            *[_make_post(100, "#old Vörlex nätbruk", 1)] * 2,
            _make_post(100, None, 5, username=None, stats=None),
            _make_post(
                101, "VÖRLEX Nätbruk hoppade hoppas klokheterna #a #a", created_at=None
            ),
        ],
        "review_files": [
            *(
                {
                    "path": f"{('train', 'test')[n % 3 == 0]}/{('neg', 'pos')[n % 2]}/e {n}",
                    "content": text,
                }
                for n, text in non_null_texts
            ),
            *(
                {"path": path, "content": "solo"}
                for path in ("Train/pos/x.txt", "train/pos/a/b.txt", "x/train/pos/c")
            ),
        ],
        "text_files": [
            {"file_id": n, "path": f"edge/{n}", "content": text}
            for n, text in non_null_texts
        ],
        "documents": [{"doc_id": -n - 1, "text": text} for n, text in all_texts],
        "prompts": [
            {
                "prompt_id": n,
                "prompt": text,
                "temperature": (None, 0.0, -1.0, 0.01)[n % 4],
            }
            for n, text in all_texts
        ],
        "tagged_sentences": [
            {
                "sentence_id": n,
                "tokens": tokens,
                "pos_tags": pos_tags,
                "entity_tags": entity_tags,
            }
            for n, (tokens, pos_tags, entity_tags) in enumerate(sentences)
        ],
        "vector_lines": [
            {"line_no": 1000 + n, "line": line} for n, line in enumerate(vector_lines)
        ],
        "model_scores": [
            *(
                {"run_id": 1, "fold": 0, "epoch": epoch, "qid": qid, "score": score}
                for epoch in (1, 2)
                for qid, score in scores + invalid_scores
            ),
            {"run_id": 1, "fold": 0, "epoch": 3, "qid": "edge1", "score": None},
            {"run_id": 2, "fold": 7, "epoch": 1, "qid": "edge2", "score": 0.2},
        ],
        "screenshots": [
            {"image_id": 1, "width": 640, "height": 640, "words": None},
            {
                "image_id": 2,
                "width": 333,
                "height": 1,
                "words": [{"x": 2, "y": 0, "word": w} for w in (" é", None, "ok\t")],
            },
        ],
        "detector_cells": [
            *[_make_cell(1, 5, 10, 0.9)] * 2,
            _make_cell(1, 5, 11, 0.9),
            _make_cell(1, 5, 12, 0.5),
            _make_cell(1, 40, 40, 0.49),
            _make_cell(2, 0, 0, 0.7, (9, 500, 400, 9), -0.3),
            _make_cell(3, 1, 1, 0.8),
        ],
        "embeddings": [
            {"vec_id": -n - 1, "embedding": values, "label": label}
            for n, (values, label) in enumerate([*logits, ([1e30, 1e30, -1e30], 1)])
        ],
        **dict.fromkeys(
            ["word_lists", "tagger_weights", "token_vectors", "entity_network"], []
        ),
    }


def write_edge_cases(data_dir: str, output_dir: Path) -> None:
    for name, extra_rows in _build_edge_case_rows().items():
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        extended_table = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows, table.schema)]
        )
        pq.write_table(extended_table, output_dir / f"{name}.parquet")
