"""Command-line entry point for the corpus jobs: ``python -m lexmill.llm JOB DATA_DIR [options]``."""

from lexmill.cli import main
from lexmill.llm import jobs

JOBS = [
    jobs.identify_languages,
    jobs.score_toxicity,
    jobs.count_document_tokens,
    jobs.report_contamination,
    jobs.search_embeddings,
    jobs.group_near_duplicates,
    jobs.encode_documents,
    jobs.judge_page_urls,
    jobs.shard_documents,
    jobs.score_predictability,
    jobs.deduplicate_lines,
    jobs.search_benchmark_items,
    jobs.list_collocations,
]

if __name__ == "__main__":
    main(available={job.__name__: job for job in JOBS})
