import random

from lexmill.llm import jobs, jobs_sql
from lexmill.llm.url_filters import apply_url_rules
from tests.llm.conftest import EDGE_CASE_TEXTS, assert_preserves_other_columns
from tests.support import assert_matches_sql, assert_same_rows, rows

RULES_SCHEMA = "host string, path string, verdict string"


def judge(spark, urls, rules, **options):
    pages_df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    result_df = apply_url_rules(
        pages_df, spark.createDataFrame(rules, RULES_SCHEMA), **options
    )
    return rows(result_df.orderBy("page_id").select("host", "path", "rule", "verdict"))


def test_job_matches_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.judge_page_urls(spark, sample_dir), jobs_sql.URL_VERDICTS, sample_dir
    )


def test_url_parsing_and_rule_matching(spark):
    # These URLs are synthetic test data.
    cases = {
        "https://Blog.EXAMPLE.com/en/1?x=/fr/": (
            "blog.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "https://a.www.example.com/en/#top": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "https://example.com?/en/": ("example.com", "", None, "review"),
        "https://example.com:80/en/": ("example.com:80", "/en/", None, "review"),
        "://net/fr/http://example.com/en/": (
            "net",
            "/fr/http://example.com/en/",
            "net/fr/",
            "block",
        ),
        "http://É.net/es/\n": ("É.net", "/es/\n", "net/es/", "block"),
        "http://"
        + "a." * 50_000
        + "net/es/": ("a." * 50_000 + "net", "/es/", "net/es/", "block"),
        "example.com/en/": ("", "", None, "review"),
        None: ("", "", None, "review"),
    }
    assert judge(spark, cases, jobs.URL_RULES, default="review") == list(cases.values())


def test_breaks_ties_and_ignores_invalid_rules(spark):
    rules = [
        ("a.org", "/", "allow"),
        ("org", "/xy", "block"),
        ("B.org", None, "allow"),
        ("b.org", "", "block"),
    ]
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("c.org", "/", None),
        ("c.org", "/", "maybe"),
    ]
    actual = judge(
        spark,
        ["x://a.org/xy", "x://b.org", "x://c.org/", ""],
        rules * 2 + invalid_rules,
    )
    assert [row[2:] for row in actual] == [
        ("a.org/", "allow"),
        ("b.org", "block"),
        (None, "allow"),
        (None, "allow"),
    ]


def test_nested_rules_across_partitions_match_brute_force(spark, no_broadcast):
    rng = random.Random(0)

    def make_url_parts(max_path_length: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "ab", "a-b"], k=rng.randint(1, 3)))
        return host, "/" + "".join(
            rng.choices("x/é", k=rng.randint(0, max_path_length))
        )

    rules = {make_url_parts(3): rng.choice(["allow", "block"]) for _ in range(60)}
    url_parts = [make_url_parts(7) for _ in range(2000)] + [("ab.a", "/xx")] * 1000
    expected = []
    for host, path in url_parts:
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_match = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        expected.append(
            (
                host,
                path,
                best_match and "".join(best_match),
                rules.get(best_match, "allow"),
            )
        )
    urls = [f"http://{host}{path}" for host, path in url_parts]
    assert (
        judge(spark, urls, [(*rule, verdict) for rule, verdict in rules.items()])
        == expected
    )


def test_edge_case_rows_and_empty_inputs(spark, awkward_docs, no_docs):
    rules_df = spark.createDataFrame(jobs.URL_RULES, RULES_SCHEMA)
    pages_df = awkward_docs.selectExpr(
        "*", "concat('http://net/es/', text) AS host", "0 AS rule", "0 AS verdict"
    )
    result_df = apply_url_rules(pages_df, rules_df, "host", "doc_id")
    assert_preserves_other_columns(result_df, "path")
    expected = [
        (doc_id, "allow" if text is None else "block")
        for doc_id, text in EDGE_CASE_TEXTS
    ]
    assert_same_rows(result_df.select("doc_id", "verdict"), expected)
    assert apply_url_rules(no_docs, rules_df, "text", "doc_id").collect() == []
    assert judge(spark, ["http://net/es/"], []) == [("net", "/es/", None, "allow")]
