"""Run a corpus job from the command line: ``python -m tallygrove.llm JOB DATA_DIR``."""

from collections.abc import Sequence

from tallygrove.command_line import run_job
from tallygrove.llm import jobs

JOBS = (
    jobs.nearest_neighbours,
    jobs.embedding_near_duplicates,
    jobs.toxicity_scores,
    jobs.archive_pages,
    jobs.identify_languages,
    jobs.mix_sources,
    jobs.byte_pair_round_trip,
    jobs.count_tokens,
    jobs.format_conversations,
    jobs.near_duplicate_documents,
    jobs.top_inner_products,
    jobs.cluster_embeddings,
    jobs.audit_filters,
)


def main(argv: Sequence[str] | None = None) -> None:
    run_job("tallygrove.llm", JOBS, argv)


if __name__ == "__main__":
    main()
