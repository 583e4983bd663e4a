"""Command-line interface: ``python -m panelcast COMMAND``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import MISSING, fields
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.aliases import PRODUCTION
from panelcast.plans import promotion, serving, tracking, training
from panelcast.plans.training import RunArguments
from panelcast.session import build_session
from panelcast.sources.tables import overwrite_table
from panelcast.streaming.runner import Pace


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and show the first rows of its result. Return exit code 1 if a training run was rejected."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    result_df = options.run(build_session(), options)
    is_training = options.command in ("series", "ticker")
    result_df.show(truncate=False, vertical=is_training)
    return int(is_training and result_df.filter("status = 'ok'").isEmpty())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "panelcast", description="Forecast, backtest and serve event contracts."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[SparkSession, argparse.Namespace], DataFrame]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--output-dir",
            required=True,
            help="the folder for results, models and the ledger",
        )
        subparser.set_defaults(run=handler)
        return subparser

    for name, handler in {"series": _series, "ticker": _ticker}.items():
        train_parser = add_command(name, handler)
        train_parser.add_argument("name", help=f"the {name} to train on")
        train_parser.add_argument(
            "--as-of",
            type=_instant,
            required=True,
            help="the end of the history window",
        )
        train_parser.add_argument(
            "--experiment", help="a name under which the ledger groups runs"
        )
        for field in fields(RunArguments):
            if field.default is not MISSING:
                flag = "--" + field.name.replace("_", "-")
                train_parser.add_argument(
                    flag,
                    type=type(field.default),
                    default=field.default,
                    help="default: %(default)s",
                )

    promote_parser = add_command("promote", _promote)
    promote_parser.add_argument("run_id", type=int)
    promote_parser.add_argument(
        "--alias", default=PRODUCTION, help="default: %(default)s"
    )
    promote_parser.add_argument(
        "--at", type=_instant, required=True, help="when the alias changes"
    )

    pnl_parser = add_command("pnl", _pnl)
    pnl_parser.add_argument(
        "--end", type=_instant, required=True, help="the end of the history window"
    )
    pnl_parser.add_argument(
        "--window-days",
        type=int,
        default=serving.SERVING_WINDOW_DAYS,
        help="default: %(default)s",
    )
    pnl_parser.add_argument(
        "--series", nargs="+", default=(), help="the series to serve; default: all"
    )

    add_command("runs", _runs).add_argument(
        "--experiment", help="show only the runs of this experiment"
    )
    add_command("score", _score)

    job_parser = add_command("job", _job)
    job_parser.add_argument(
        "job", type=_find_job, help="such as plans.reports.pnl_curve"
    )
    job_parser.add_argument(
        "--every",
        help="keeps a stream running, with a batch this often, such as '1 minute'",
    )
    return parser


def _series(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Tune, backtest, report and save a model for one series."""
    return training.train_series(
        spark, options.data_dir, options.name, *_get_training_options(options)
    )


def _ticker(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Tune, backtest and report a model for one ticker."""
    return training.train_ticker(
        spark, options.data_dir, options.name, *_get_training_options(options)
    )


def _promote(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Register a run's saved model, and point an alias to it."""
    return promotion.promote(
        spark,
        options.data_dir,
        options.output_dir,
        options.run_id,
        options.at,
        options.alias,
    )


def _pnl(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Serve every series' last finished session, and publish its weights and PnL."""
    filter_args = (options.end, options.window_days, options.series)
    return serving.yesterday_pnl_documents(
        spark, options.data_dir, options.output_dir, *filter_args
    )


def _runs(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rank the logged runs of each series, those trained into the output folder included."""
    leaderboard_df = tracking.run_leaderboard(
        spark, options.data_dir, options.output_dir, options.experiment
    )
    return leaderboard_df.drop("artifacts").orderBy(
        F.asc_nulls_last("series_rank"), "series_ticker"
    )


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score the submitted observations with the production models."""
    return serving.score_observations(spark, options.data_dir, options.output_dir)


def _job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run any job with its default arguments, and store what it returns under 'jobs'."""
    job = options.job
    optional_kwargs = {
        "output_dir": options.output_dir,
        "pace": Pace(interval=options.every),
    }
    kwargs = {
        name: value
        for name, value in optional_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    return overwrite_table(
        job(spark, options.data_dir, **kwargs),
        f"{options.output_dir}/jobs/{job.__name__}",
    ).read()


def _get_training_options(
    options: argparse.Namespace,
) -> tuple[RunArguments, str, str | None]:
    run_args = RunArguments(
        **{field.name: getattr(options, field.name) for field in fields(RunArguments)}
    )
    return run_args, options.output_dir, options.experiment


def _instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp or 'now'. Assume UTC if no time zone is given."""
    dt = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return dt if dt.tzinfo else dt.replace(tzinfo=UTC)


def _find_job(path: str) -> Callable[..., DataFrame]:
    module_name, _, job_name = path.rpartition(".")
    try:
        return getattr(importlib.import_module(f"panelcast.{module_name}"), job_name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"there is no job {path}") from error
