"""Command-line interface for the corpus operators: read ``documents`` from one directory and write to another."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from modelframe.llm import jobs
from modelframe.llm.outputs import WRITERS
from modelframe.runtime import build_session
from modelframe.sources.tables import read_table, write_table


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="modelframe.llm", description=__doc__)
    parser.add_argument("job", choices=jobs.__all__)
    parser.add_argument(
        "--input", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="folder for the result")
    parser.add_argument(
        "--apply",
        action="store_true",
        help="write the texts or ids themselves instead of a report",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    if args.apply:
        WRITERS[args.job](read_table(spark, args.input, "documents"), args.output)
        return
    job = getattr(jobs, args.job)
    job_dirs = [args.input, args.output] if job is jobs.token_records else [args.input]
    write_table(job(spark, *job_dirs), args.output, "result")


if __name__ == "__main__":
    main()
