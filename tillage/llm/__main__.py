"""Command-line entry point: ``python -m tillage.llm JOB --source DIR [--output DIR]``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tillage.llm import queries
from tillage.llm.arc import convert_arc_to_warc
from tillage.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.quality_verdicts,
        queries.language_predictions,
        queries.near_duplicate_groups,
        queries.embedding_duplicates,
        queries.url_verdicts,
        queries.source_mix,
        queries.token_counts,
        queries.packed_pieces,
        queries.training_shards,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tillage.llm", description="Training-data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(name, help=job.__doc__)
        job_parser.add_argument(
            "--source",
            metavar="DIR",
            required=True,
            help="folder of <table>.parquet sources",
        )
        job_parser.add_argument(
            "--output",
            metavar="DIR",
            help="write the result to this new Parquet folder",
        )
        if job is queries.training_shards:
            job_parser.add_argument(
                "--folder",
                metavar="DIR",
                required=True,
                help="empty folder for the shards",
            )
    convert_parser = subparsers.add_parser(
        "convert_archives", help="Convert a folder of ARC files to WARC."
    )
    convert_parser.add_argument(
        "--source",
        metavar="DIR",
        required=True,
        help="folder of plain or gzipped ARC files",
    )
    convert_parser.add_argument(
        "--target", metavar="DIR", required=True, help="empty folder for the WARC files"
    )
    convert_parser.add_argument(
        "--skip-damaged",
        action="store_true",
        help="pass over damaged records instead of failing",
    )

    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    if name not in JOBS:
        print(f"{convert_arc_to_warc(build_session(), **options)} records written")
        return
    job = JOBS[name]
    source = options.pop("source")
    output = options.pop("output")
    result = job(build_session(), source, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
