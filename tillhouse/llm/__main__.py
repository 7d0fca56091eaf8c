"""Run one corpus operator on a directory of tables: ``python -m tillhouse.llm NAME DATA_DIR TARGET``."""

import argparse
from collections.abc import Sequence

from tillhouse.llm import queries
from tillhouse.session import build_session

JOBS = (
    queries.page_texts,
    queries.language_predictions,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.simhash_groups,
    queries.texts_without_repeats,
    queries.document_fingerprints,
    queries.source_mix,
    queries.document_token_counts,
    queries.encoding_digests,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="tillhouse.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "data_dir",
            help="the folder with documents.parquet, labels.parquet and pages.parquet",
        )
        job_parser.add_argument("target", help="a folder that does not exist yet")
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(
        build_session(f"tillhouse {args.job.__name__}"), args.data_dir
    ).write.parquet(args.target)


if __name__ == "__main__":
    main()
