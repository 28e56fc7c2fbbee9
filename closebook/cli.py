"""Run research pipeline stages or a predefined query from the command line or spark-submit."""

import argparse
import dataclasses
import logging
import sys
from collections.abc import Callable, Sequence

from closebook.errors import MissingInputError, NoDataError
from closebook.operators.backtest import SCHEDULES
from closebook.operators.strategies import STRATEGIES
from closebook.plans.research import ResearchConfig, ResearchRun
from closebook.queries.catalog import Query, all_queries
from closebook.session import build_session

STAGES = {
    "ingest": ResearchRun.ingest,
    "features": ResearchRun.build_features,
    "backtest": ResearchRun.backtest,
    "summary": ResearchRun.summary,
    "export": ResearchRun.export,
    "run": ResearchRun.run,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("closebook").setLevel(logging.INFO)
    try:
        options.pop("command")(**options)
    except (MissingInputError, NoDataError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("closebook", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, stage in STAGES.items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(stage), argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(command=_run_stage, stage=stage)
        subparser.add_argument("--config", required=True, help="a JSON or YAML file")
        subparser.add_argument(
            "--strategy", dest="strategies", action="append", choices=STRATEGIES
        )
        subparser.add_argument(
            "--cost-bps", type=float, help="trading cost in basis points"
        )
        subparser.add_argument("--capital", type=float, help="starting cash")
        subparser.add_argument(
            "--schedule", choices=SCHEDULES, help="how often to rebalance"
        )

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a data folder."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="name")
    for name, query in all_queries().items():
        subparser = query_subparsers.add_parser(
            name, help=_get_docstring_summary(query)
        )
        subparser.set_defaults(command=_run_query, query=query)
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--output", help="a new folder for the rows; else a few are shown"
        )
    return parser


def _get_docstring_summary(func: Callable) -> str:
    return func.__doc__.splitlines()[0]


def _run_stage(stage: Callable, config: str, **overrides: object) -> None:
    settings = dataclasses.replace(ResearchConfig.from_file(config), **overrides)
    summary_df = stage(ResearchRun(build_session(), settings))
    if summary_df is not None:
        summary_df.orderBy(*summary_df.columns[:2]).show(truncate=False, vertical=True)


def _run_query(query: Query, data: str, output: str | None) -> None:
    result_df = query(build_session(), data)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()
