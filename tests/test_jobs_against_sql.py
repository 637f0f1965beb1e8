"""Tests that every job with a reference SQL query returns the same rows as that query."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from lexmill.cli import discover_jobs
from tests.support import assert_matches_sql, assert_scalable_plans, recorded_plans


def _get_reference_sql(job) -> str | None:
    module = f"{job.__module__}_sql"
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


JOBS = {
    name: (job, _get_reference_sql(job))
    for name, job in discover_jobs().items()
    if _get_reference_sql(job)
}
JOBS_WITH_LOOKUPS = [
    "author_top_terms",
    "backoff_next_words",
    "balance_classes",
    "embed_tokens",
    "encode_decode_sequences",
    "kneser_ney_scores",
    "lemmatize_sentences",
    "pool_embeddings",
    "pos_tag_sentences",
    "tag_entities",
    "word_char_features",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, data_dir, name):
    job, sql = JOBS[name]
    with recorded_plans() as plans:
        assert_matches_sql(job(spark, data_dir), sql, data_dir)
    assert_scalable_plans(plans)


@pytest.mark.parametrize("name", JOBS_WITH_LOOKUPS)
def test_job_matches_sql_without_broadcast(spark, edge_dir, no_broadcast, name):
    job, sql = JOBS[name]
    assert_matches_sql(job(spark, edge_dir), sql, edge_dir)
