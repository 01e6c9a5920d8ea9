"""Command-line entry point for the corpus queries."""

import sys

from wardtally.cli import main
from wardtally.llm import queries

JOBS = (
    queries.archived_pages,
    queries.exact_copies,
    queries.licence_summary,
    queries.near_copies,
    queries.nearest_embeddings,
    queries.packing_plan,
    queries.page_texts,
    queries.quality_scores,
    queries.source_mix,
    queries.token_counts,
)

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
