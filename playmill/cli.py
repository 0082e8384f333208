"""Load a game store's deliveries into a warehouse, keep it current, and analyse it."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext, suppress
from datetime import date
from functools import partial
from types import ModuleType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playmill.errors import MissingTableError, PlaymillError
from playmill.models import queries as models
from playmill.plans import incremental, queries, refresh, staging
from playmill.plans.per_game import exclude_add_ons
from playmill.quality import deliveries
from playmill.quality import queries as quality
from playmill.quality.loads import load_summary
from playmill.reports import queries as reports
from playmill.schemas import REVIEWS, STAGING
from playmill.session import build_session
from playmill.sources.csv_files import LATIN_1, export_csv, read_records
from playmill.sources.delivery import read_delivery
from playmill.sources.inputs import stream_files
from playmill.sources.jdbc import Database, append_rows, bulk_load
from playmill.sources.json_lines import read_lines, stream_lines
from playmill.sources.tables import Table
from playmill.sources.warehouse import Warehouse
from playmill.streaming import ingest, marts, sessions
from playmill.streaming.runner import stream_reviews

logger = logging.getLogger(__name__)

Arguments = argparse.Namespace


def _get_module_queries(module: ModuleType) -> list[Callable[..., DataFrame]]:
    return [
        query
        for _, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__
    ]


REPORTS = {
    report.__name__: report
    for report in (
        queries.hours_by_rating,
        queries.price_review_summary,
        queries.tags_summary,
        queries.rating_hours_correlation,
        queries.review_facts,
        queries.backfill_mart_history,
        *_get_module_queries(quality),
        *_get_module_queries(reports),
        *_get_module_queries(models),
    )
}

_LOADERS = {
    "games": staging.load_games,
    "games-strict": staging.load_games_strictly,
    "users": staging.load_users,
    "users-inferred": staging.load_users_inferred,
    "reviews": staging.load_reviews,
    "reviews-of-games": staging.load_reviews_of_games,
    "tags": staging.load_metadata,
}

# Streaming jobs over typed reviews, each with the staging tables it uses as static inputs.
_REVIEW_STREAMS = {
    "distinct-reviews": (ingest.start_review_dedupe, []),
    "hours-mart": (marts.start_hours_mart, ["games"]),
    "price-mart": (marts.start_price_mart, ["games"]),
    "tags-mart": (marts.start_tags_mart, ["metadata"]),
    "weekly-reviews": (marts.start_weekly_reviews, []),
    "sessions": (sessions.start_sessions, []),
}

# Streaming outputs stored outside the catalog. The sql command registers them as temporary views.
_STREAM_VIEWS = {
    marts.WEEKLY_REVIEWS: marts.weekly_reviews,
    sessions.REVIEW_SESSIONS: sessions.review_sessions,
}


def _get_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.name)


def _get_table(spark: SparkSession, args: Arguments) -> Table:
    layer, _, name = args.table.rpartition(".")
    return _get_warehouse(spark, args).table(layer or STAGING, name)


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _ingest_reviews(warehouse: Warehouse, args: Arguments) -> DataFrame:
    records = read_records(
        warehouse.spark,
        args.input,
        REVIEWS.names,
        encoding=args.encoding,
        in_order=True,
    )
    return incremental.ingest_reviews(
        warehouse, records, args.delivery_id, args.date_format
    )


def _check(spark: SparkSession, args: Arguments) -> None:
    """Profile a delivery before loading it, and show what would be rejected, dropped by cleaning or changed."""
    warehouse = _get_warehouse(spark, args)
    delivery = read_delivery(spark, args.input, encoding=args.encoding)
    report_dfs = [
        deliveries.profile_delivery(delivery),
        deliveries.count_rejections(delivery),
        deliveries.audit_cleaning_removals(warehouse, delivery),
    ]
    if (games_table := warehouse.table(STAGING, "games")).exists():
        changes_df = deliveries.price_changes(
            games_table.read(), exclude_add_ons(delivery.games)
        )
        report_dfs.append(changes_df.groupBy("status").count())
    if (reviews_table := warehouse.table(STAGING, "recommendations")).exists():
        report_dfs.append(
            deliveries.review_changes(reviews_table.read(), delivery.reviews)
        )
    for df in report_dfs:
        df.orderBy(df.columns[:2]).show(args.rows, truncate=False)


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the warehouse from a directory with the four source files, or resume an interrupted rebuild."""
    options = refresh.RefreshOptions(
        args.clean,
        args.filter_reviews,
        args.fail_on_reject,
        args.encoding,
        args.date_format,
    )
    load_summary(
        spark, refresh.refresh(_get_warehouse(spark, args), args.input, options)
    ).show(truncate=False)


def _stage(spark: SparkSession, args: Arguments) -> None:
    """Overwrite one staging table from its source file."""
    loader = _LOADERS[args.loader]
    supported_options = {"encoding", "date_format", "fail_on_reject"} & set(
        inspect.signature(loader).parameters
    )
    loader(
        _get_warehouse(spark, args),
        args.input,
        **{name: getattr(args, name) for name in supported_options},
    )


def _rebuild(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the core layer, the marts and the correlation coefficient from the current staging data."""
    loads = refresh.rebuild(
        _get_warehouse(spark, args), fail_on_reject=args.fail_on_reject
    )
    load_summary(spark, loads).show(truncate=False)


def _load_csv(spark: SparkSession, args: Arguments) -> None:
    """Append any CSV input with a header row to a table."""
    staging.append_csv(_get_table(spark, args), args.input, encoding=args.encoding)


def _load_json(spark: SparkSession, args: Arguments) -> None:
    """Overwrite a table from any JSON Lines input, and show the most common fields and types."""
    _, fields_df = staging.load_json_table(
        _get_table(spark, args), args.input, fail_on_reject=args.fail_on_reject
    )
    fields_df.orderBy("record_count", ascending=False).show(truncate=False)


def _add_tags(spark: SparkSession, args: Arguments) -> None:
    """Insert the delivered tag lists for games not yet in staging."""
    incremental.add_tag_lists(
        _get_warehouse(spark, args),
        read_lines(spark, args.input),
        delivery_id=args.delivery_id,
    )


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge a directory with the four source files into staging, and update the core layer and the marts."""
    csv_options = {"encoding": args.encoding, "date_format": args.date_format}
    incremental.merge_delivery(
        _get_warehouse(spark, args), args.input, args.delivery_id, **csv_options
    )


def _merge_reviews(spark: SparkSession, args: Arguments) -> None:
    """Merge a CSV delivery into the staged reviews. The next rebuild propagates it to the marts."""
    warehouse = _get_warehouse(spark, args)
    merge_fn = (
        incremental.append_unseen_reviews
        if args.only_unseen
        else incremental.merge_reviews
    )
    merge_fn(warehouse, _ingest_reviews(warehouse, args))


def _update_hours(spark: SparkSession, args: Arguments) -> None:
    """Append a CSV delivery to the staged reviews, and update the hours mart incrementally."""
    warehouse = _get_warehouse(spark, args)
    incremental.append_to_hours_mart(
        warehouse, _ingest_reviews(warehouse, args), args.delivery_id
    )


def _start_stream(warehouse: Warehouse, args: Arguments) -> StreamingQuery:
    spark = warehouse.spark
    if args.stream == "stage-reviews":
        options = {
            "encoding": args.encoding,
            "date_format": args.date_format,
            "every": args.every,
        }
        return ingest.start_review_staging(
            warehouse, stream_files(spark, args.input), **options
        )
    if args.stream == "stage-tags":
        return ingest.start_tag_list_staging(
            warehouse, stream_lines(spark, args.input), every=args.every
        )
    start_query, static_tables = _REVIEW_STREAMS[args.stream]
    static_dfs = [warehouse.table(STAGING, name).read() for name in static_tables]
    return start_query(
        warehouse, *static_dfs, stream_reviews(spark, args.input), every=args.every
    )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Stream incoming files into a table: CSV or JSON Lines for staging, otherwise Parquet reviews."""
    _start_stream(_get_warehouse(spark, args), args).awaitTermination()


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export a table as headerless CSV, or load it into the database configured by spark.playmill.jdbc.*."""
    df = _get_table(spark, args).read()
    if args.csv:
        export_csv(df, args.csv)
    elif args.append_to:
        append_rows(df, Database.from_settings(spark), args.append_to)
    else:
        bulk_load(df, Database.from_settings(spark), args.database_table, df.schema)


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL query on the warehouse. Tables are named <name>_<layer>.<table>."""
    warehouse, views = _get_warehouse(spark, args), []
    for name, read_view in _STREAM_VIEWS.items():
        with suppress(MissingTableError):
            read_view(warehouse).createOrReplaceTempView(name)
            views.append(name)
    # A warehouse may contain only these streaming outputs.
    with suppress(MissingTableError) if views else nullcontext():
        refresh.register_tables(warehouse)
    _write_or_show(spark.sql(args.query), args)


def _report(spark: SparkSession, args: Arguments) -> None:
    """Run a report or model on a warehouse's staging layer, or on a directory of Parquet tables."""
    report = REPORTS[args.report]
    if "learn_before" in inspect.signature(report).parameters:
        report = partial(report, learn_before=args.learn_before.isoformat())
    _write_or_show(report(spark, args.data), args)


_OPTIONS = {
    "--warehouse": {"required": True, "help": "the warehouse's root folder"},
    "--name": {
        "default": "playmill",
        "help": "the prefix of the warehouse's catalog namespaces",
    },
    "--input": {"required": True, "help": "the file, folder or pattern to read"},
    "--table": {"required": True, "help": "layer.table; the layer defaults to staging"},
    "--delivery-id": {
        "required": True,
        "help": "names the delivery, so that offering it again changes nothing",
    },
    "--encoding": {"default": LATIN_1, "help": "the character set of CSV input"},
    "--date-format": {
        "help": "how CSV input spells dates, as a Spark pattern such as dd/MM/yyyy; ISO by default"
    },
    "--clean": {
        "action": "store_true",
        "help": "drop incomplete, repeated and unconvertible records",
    },
    "--filter-reviews": {
        "action": "store_true",
        "help": "load only the reviews of retained games",
    },
    "--fail-on-reject": {
        "action": "store_true",
        "help": "stop at a bad record instead of quarantining it",
    },
    "--only-unseen": {
        "action": "store_true",
        "help": "add new review ids and leave stored reviews as they are",
    },
    "--every": {
        "help": "keep running at this interval, such as '5 minutes'; by default stop when caught up"
    },
    "--data": {
        "required": True,
        "help": "a warehouse root or a folder of <table>.parquet tables",
    },
    "--learn-before": {
        "type": date.fromisoformat,
        "default": models.LEARN_BEFORE,
        "help": "the day from which reviews are held out of the recommender and the verdict model",
    },
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of showing it"
    },
    "--rows": {"type": int, "default": 30, "help": "how many rows to show"},
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playmill", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_cmd(
        name: str, run: Callable[[SparkSession, Arguments], None], *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    warehouse_opts = ("--warehouse", "--name")
    load_opts = ("--warehouse", "--name", "--input")
    add_cmd("check", _check, *load_opts, "--encoding", "--rows")
    csv_opts = ("--encoding", "--date-format")
    add_cmd(
        "refresh",
        _refresh,
        *load_opts,
        *csv_opts,
        "--clean",
        "--filter-reviews",
        "--fail-on-reject",
    )
    add_cmd("stage", _stage, *load_opts, *csv_opts, "--fail-on-reject").add_argument(
        "loader", choices=_LOADERS
    )
    add_cmd("rebuild", _rebuild, *warehouse_opts, "--fail-on-reject")
    add_cmd("load-csv", _load_csv, *load_opts, "--table", "--encoding")
    add_cmd("load-json", _load_json, *load_opts, "--table", "--fail-on-reject")
    add_cmd("add-tags", _add_tags, *load_opts, "--delivery-id")
    add_cmd("merge", _merge, *load_opts, *csv_opts, "--delivery-id")
    add_cmd(
        "merge-reviews",
        _merge_reviews,
        *load_opts,
        *csv_opts,
        "--delivery-id",
        "--only-unseen",
    )
    add_cmd("update-hours", _update_hours, *load_opts, *csv_opts, "--delivery-id")
    stream_parser = add_cmd("stream", _stream, *load_opts, *csv_opts, "--every")
    stream_parser.add_argument(
        "stream", choices=["stage-reviews", "stage-tags", *_REVIEW_STREAMS]
    )
    target_group = add_cmd(
        "export", _export, *warehouse_opts, "--table"
    ).add_mutually_exclusive_group(required=True)
    target_group.add_argument("--csv", help="the folder to write")
    target_group.add_argument("--database-table", help="the database table to replace")
    target_group.add_argument("--append-to", help="the database table to append to")
    add_cmd("sql", _sql, *warehouse_opts, "--output", "--rows").add_argument("query")
    report_parser = add_cmd(
        "report", _report, "--data", "--learn-before", "--output", "--rows"
    )
    report_parser.add_argument(
        "report", choices=REPORTS, metavar="report", help=", ".join(REPORTS)
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playmill").setLevel(logging.INFO)
    try:
        args.run(
            spark
            or build_session(
                settings=dict(setting.split("=", 1) for setting in args.conf)
            ),
            args,
        )
    except (PlaymillError, OSError, AnalysisException) as error:
        logger.error("%s", error)
        return 1
    return 0
