"""Run one corpus job from the command line: ``python -m tickweave.llm --help``."""

import argparse
from collections.abc import Sequence

from tickweave.llm import jobs
from tickweave.plans.sizing import estimate_size_bytes
from tickweave.session import build_session, scale_shuffle_partitions
from tickweave.sources.tables import write_files

# The main input table of each job, whose size determines the number of shuffle partitions.
_INPUT_TABLES = {
    jobs.page_texts: "pages",
    jobs.license_scan: "documents",
    jobs.quality_selection: "documents",
    jobs.toxicity_scores: "documents",
    jobs.text_duplicates: "documents",
    jobs.embedding_duplicates: "embeddings",
    jobs.similar_documents: "documents",
    jobs.source_mix: "documents",
    jobs.token_export: "documents",
    jobs.packed_windows: "documents",
}
_JOB_ARTIFACTS = {
    jobs.similar_documents: "the index",
    jobs.token_export: "the token files",
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tickweave.llm", description="Prepare training data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in _INPUT_TABLES:
        description = job.__doc__
        subparser = subparsers.add_parser(
            job.__name__, help=description.replace("%", "%%"), description=description
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--result", required=True, help="a new folder for the result"
        )
        if job in _JOB_ARTIFACTS:
            subparser.add_argument(
                "--output", help=f"a new, shared folder for {_JOB_ARTIFACTS[job]}"
            )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job on its full input table and write the result as Parquet."""
    options = vars(_parser().parse_args(argv))
    job, data_dir, result_dir = (
        options.pop(name) for name in ("job", "data", "result")
    )
    spark = build_session(job.__name__)
    scale_shuffle_partitions(
        spark, estimate_size_bytes(jobs.read(spark, data_dir, _INPUT_TABLES[job]))
    )
    write_files(job(spark, data_dir, **options), result_dir)


if __name__ == "__main__":
    main()
