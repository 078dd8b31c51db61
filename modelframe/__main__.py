"""Command-line interface: run a job on an input directory, or score a table with a saved model."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from modelframe.plans import (
    clinical,
    documents,
    embeddings,
    flowers,
    hatching,
    homes,
    passengers,
    ridership,
    score_logs,
    shots,
)
from modelframe.plans.outputs import publish_outputs
from modelframe.runtime import build_session, releasing_tables
from modelframe.streaming.scoring import score_stream, score_table

_STUDIES = (
    passengers,
    shots,
    ridership,
    homes,
    hatching,
    flowers,
    score_logs,
    clinical,
    documents,
    embeddings,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by ``<study>.<function>``."""
    return {
        f"{study.__name__.rpartition('.')[2]}.{name}": getattr(study, name)
        for study in _STUDIES
        for name in study.__all__
    }


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in get_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("modelframe").setLevel(logging.INFO)
    spark = build_session()
    with releasing_tables(spark):
        _run_command(spark, args)


def _run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.command == "score":
        score_table(spark, args.model, args.input, args.table, args.output)
    elif args.command == "score-stream":
        score_stream(
            spark, args.model, args.input, args.table, args.output, args.merge_key
        )
    elif "output_dir" in inspect.signature(job := get_jobs()[args.job]).parameters:
        job(spark, args.input, args.output)
    else:
        publish_outputs(job(spark, args.input), args.output)


def _build_parser() -> argparse.ArgumentParser:
    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument("--input", required=True, help="folder of the input tables")
    io_parser.add_argument("--output", required=True, help="folder for the results")
    scoring_parser = argparse.ArgumentParser(add_help=False, parents=[io_parser])
    scoring_parser.add_argument("model", help="folder of a saved workflow")
    scoring_parser.add_argument("table", help="name of the table to score")

    parser = argparse.ArgumentParser(prog="modelframe", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show all jobs")
    subparsers.add_parser("run", parents=[io_parser], help="run a job").add_argument(
        "job", choices=get_jobs(), metavar="job"
    )
    subparsers.add_parser("score", parents=[scoring_parser], help="score a whole table")
    stream_parser = subparsers.add_parser(
        "score-stream",
        parents=[scoring_parser],
        help="score the files that are new since last time",
    )
    stream_parser.add_argument(
        "--merge-key", help="keep one prediction per value of this column"
    )
    return parser


if __name__ == "__main__":
    main()
