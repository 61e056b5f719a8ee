"""Command-line interface for listing and running corpus jobs."""

import argparse
from collections.abc import Sequence

from ridegauge import cli
from ridegauge.llm import jobs

JOBS = (
    jobs.page_texts,
    jobs.repaired_conversations,
    jobs.collapsed_texts,
    jobs.language_predictions,
    jobs.quality_verdicts,
    jobs.pseudonymized_texts,
    jobs.common_line_removals,
    jobs.repeated_passages,
    jobs.near_duplicate_groups,
    jobs.benchmark_overlap,
    jobs.piece_ids,
    jobs.token_record_digests,
    jobs.shard_places,
)
MAX_DISPLAY_CHARS = 64


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "ridegauge.llm", description="Corpus preparation on Spark."
    )
    cli.dispatch(parser, {job.__name__: job for job in JOBS}, argv, MAX_DISPLAY_CHARS)


if __name__ == "__main__":
    main()
