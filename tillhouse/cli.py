"""Run the shop warehouse: its streaming jobs, batch jobs, reports and ad-hoc SQL."""

import argparse
import inspect
import logging
import zlib
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, timedelta
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, to_json

from tillhouse.catalog import queries
from tillhouse.functions.clock import SHOP_ZONE, DayRange, ShopClock
from tillhouse.reports.revenue import TODAY, query_gmv_by_date, parse_date_keys
from tillhouse.session import build_session
from tillhouse.sources.jdbc import read_jdbc_dimensions
from tillhouse.sources.kafka import with_kafka_sources
from tillhouse.sources.shop import Shop
from tillhouse.storage.appended import AppendOnlyDataset
from tillhouse.storage.compaction import TARGET_FILE_BYTES, compact
from tillhouse.storage.files import Location
from tillhouse.streaming import chain, publishing, serving
from tillhouse.streaming.quarantine import replay_quarantine
from tillhouse.streaming.runner import Mode, Run
from tillhouse.streaming.topics import linked_by_topics
from tillhouse.warehouse import Warehouse

_JOB_OPTIONS = (
    "lateness",
    "retention",
    "cadence",
    "spread",
    "database",
    "start_at",
    "table",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    args = _build_parser().parse_args(argv)
    args.command(args)


def _list(_args: argparse.Namespace) -> None:
    """List the streaming jobs and the queries."""
    jobs = {name: start_job for name, (start_job, _) in chain.JOBS.items()}
    for title, functions in (("Streaming jobs", jobs), ("Queries", queries())):
        print(f"{title}:")
        for name, function in functions.items():
            print(f"  {name:32}{_docstring_summary(function)}")


def _build(args: argparse.Namespace) -> None:
    """Build or catch up all core layers from the raw inputs, and show their sizes."""
    options = _get_explicit_options(args, _JOB_OPTIONS)
    spark = build_session()
    args.mode = args.mode or Mode.SETTLE
    build_args = (args.input, args.warehouse, _run(args))
    chain.build_warehouse(spark, *build_args, args.zone, args.seed, **options).show()


def _stream(args: argparse.Namespace) -> None:
    """Run the selected streaming jobs, chained through the warehouse."""
    spark = build_session()
    warehouse = Warehouse(spark, args.warehouse)
    shop = Shop.open(spark, args.input, args.zone)
    options = _get_explicit_options(args, _JOB_OPTIONS)
    topics = dict(args.topic or ())
    if args.topic_folder:
        warehouse = linked_by_topics(
            warehouse, Location(spark, args.topic_folder), topics
        )
    elif topics:
        # Only the broker knows each partition's latest offset, so the source handles start_at.
        start_at = options.pop("start_at", "oldest")
        shop, warehouse = with_kafka_sources(
            shop, warehouse, args.kafka, topics, start_at
        )
    if args.dimensions_jdbc:
        shop = replace(
            shop, dimensions=read_jdbc_dimensions(spark, args.dimensions_jdbc)
        )
    shop = chain.with_upstream_outputs(args.after, shop, warehouse)
    chain.run_jobs(args.jobs, shop, warehouse, _run(args), **options)


def _query(args: argparse.Namespace) -> None:
    """Run a batch job, audit, report or model, and show or save its result."""
    query_fn = queries()[args.name]
    options = _get_explicit_options(
        args, ("output_dir", "zone", "cutoff", "top", "table", "dictionary_path")
    )
    if args.first_day or args.last_day:
        options["days"] = DayRange(args.first_day, args.last_day)
    if unsupported := options.keys() - inspect.signature(query_fn).parameters.keys():
        raise SystemExit(f"{args.name} does not take: {', '.join(sorted(unsupported))}")
    _save_or_show(query_fn(build_session(), args.input, **options), args)


def _gmv(args: argparse.Namespace) -> None:
    """Print a day's gross merchandise value from the stored product statistics, as JSON."""
    clock = ShopClock(args.zone)
    stats_df = _open_existing_warehouse(args).product_stats.read(
        parse_date_keys([args.date], clock)
    )
    gmv_df = query_gmv_by_date(stats_df, clock, [args.date])
    response = struct("status", col("gmv").alias("data"))
    print(gmv_df.select(to_json(response, {"ignoreNullFields": "false"})).first()[0])


def _sql(args: argparse.Namespace) -> None:
    """Run a SQL query over the stored datasets and dimension tables."""
    _open_existing_warehouse(args).create_views()
    _save_or_show(build_session().sql(args.statement), args)


def _publish(args: argparse.Namespace) -> None:
    """Publish a stored dataset to Kafka or to a database table."""
    dataset = _get_appended_dataset(args, args.dataset)
    if args.kafka:
        sink_type = "kafka"
        sink = publishing.kafka_sink(args.kafka, args.to)
    else:
        sink_type = "jdbc"
        sink = publishing.jdbc_sink(args.jdbc, args.to or args.dataset)
    query_name = (
        f"publish_{args.dataset}_to_{sink_type}_{quote(args.to or 'default', safe='')}"
    )
    publishing.start_publishing(
        dataset, sink, _run(args), query_name
    ).awaitTermination()


def _serve(args: argparse.Namespace) -> None:
    """Publish incremental changes to the dimension and dashboard tables as keyed upserts."""
    spark = build_session()
    tables = serving.get_serving_tables(_open_existing_warehouse(args)).values()
    if args.folder:
        sink = serving.FileUpsertSink(Location(spark, args.folder))
    elif args.kafka:
        sink = serving.ExternalUpsertSink(publishing.kafka_upsert_sink(args.kafka))
    else:
        sink = serving.ExternalUpsertSink(publishing.jdbc_sink(args.jdbc, "upserts"))
    address = args.folder or args.kafka or args.jdbc
    checkpoint_dir = (
        Location(spark, args.checkpoints) / f"serve-{zlib.crc32(address.encode()):x}"
    )
    serving.publish_upserts(tables, sink, checkpoint_dir)


def _compact(args: argparse.Namespace) -> None:
    """Compact small files in closed daily partitions and list the folders that can be archived."""
    for name in args.datasets:
        dataset = _get_appended_dataset(args, name)
        compact(dataset, args.first_open_day, args.file_mb << 20)
        for folder in dataset.superseded():
            print(folder)


def _replay(args: argparse.Namespace) -> None:
    """Replay quarantined change records that now match a routing rule."""
    routing_rules = Shop.open(build_session(), args.input).table_process
    replay_quarantine(_open_existing_warehouse(args), routing_rules.read())


def _get_appended_dataset(args: argparse.Namespace, name: str) -> AppendOnlyDataset:
    dataset = _open_existing_warehouse(args).datasets().get(name)
    if not isinstance(dataset, AppendOnlyDataset):
        raise SystemExit(f"{name} is not a dataset that a job appends to")
    return dataset


def _open_existing_warehouse(args: argparse.Namespace) -> Warehouse:
    """Open a warehouse, exiting if it is missing so that a mistyped path is not read as empty."""
    spark = build_session()
    if not Location(spark, args.warehouse).exists():
        raise SystemExit(f"there is no warehouse at {args.warehouse}")
    return Warehouse(spark, args.warehouse)


def _run(args: argparse.Namespace) -> Run:
    return Run(
        args.checkpoints,
        **_get_explicit_options(args, ("mode", "interval", "max_files", "slice_days")),
    )


def _get_explicit_options(
    args: argparse.Namespace, names: Sequence[str]
) -> dict[str, object]:
    """Return the options that the user set, so that all others keep the library's defaults."""
    return {
        name: value
        for name in names
        if (value := getattr(args, name, None)) is not None
    }


def _save_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.rows, truncate=False)


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    input_opts, warehouse_opts, zone_opts, stream_opts, job_opts, output_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    input_opts.add_argument("--input", required=True, help="folder of input tables")
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="folder of stored datasets"
    )
    zone_opts.add_argument(
        "--zone", default=SHOP_ZONE, help="the shop's time zone (%(default)s)"
    )
    stream_opts.add_argument(
        "--checkpoints", required=True, help="folder of restart data"
    )
    mode_help = "build settles by default, and other commands catch up"
    stream_opts.add_argument("--mode", type=Mode, choices=list(Mode), help=mode_help)
    stream_opts.add_argument(
        "--interval", type=_parse_seconds, help="seconds between live micro-batches"
    )
    stream_opts.add_argument(
        "--max-files", type=int, help="most input files per micro-batch"
    )
    stream_opts.add_argument(
        "--slice-days", type=int, help="most days that settling rebuilds at once"
    )
    job_opts.add_argument(
        "--lateness", type=_parse_seconds, help="seconds that input may be out of order"
    )
    job_opts.add_argument(
        "--retention",
        type=_parse_seconds,
        help="seconds that a period stays correctable",
    )
    job_opts.add_argument(
        "--cadence", type=_parse_seconds, help="seconds between decisions on jumps"
    )
    job_opts.add_argument(
        "--spread", type=int, help="tasks that share the lines of one order"
    )
    job_opts.add_argument("--database", help="the database to capture")
    job_opts.add_argument(
        "--start-at", choices=["oldest", "newest"], help="where capture begins"
    )
    output_opts.add_argument(
        "--rows", type=int, default=20, help="rows to show (%(default)s)"
    )
    output_opts.add_argument(
        "--save", help="write the result as Parquet to this new folder instead"
    )

    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Callable, *parents: argparse.ArgumentParser):
        summary = _docstring_summary(command)
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("list", _list)
    build_cmd = add_command(
        "build", _build, input_opts, warehouse_opts, stream_opts, job_opts, zone_opts
    )
    build_cmd.add_argument(
        "--seed", action="store_true", help="start from the input's dimensions"
    )

    stream_cmd = add_command(
        "stream", _stream, input_opts, warehouse_opts, stream_opts, job_opts, zone_opts
    )
    job_kwargs = {"nargs": "+", "choices": list(chain.JOBS), "metavar": "JOB"}
    stream_cmd.add_argument("jobs", **job_kwargs)
    stream_cmd.add_argument(
        "--after", default=(), help="upstream jobs that run elsewhere", **job_kwargs
    )
    stream_cmd.add_argument(
        "--table", help="the database.table that table_capture follows"
    )
    stream_cmd.add_argument(
        "--kafka", default="localhost:9092", help="bootstrap servers for --topic"
    )
    stream_cmd.add_argument(
        "--topic", type=_parse_key_value, action="append", metavar="INPUT=TOPIC"
    )
    stream_cmd.add_argument(
        "--topic-folder", help="link the jobs by JSON topics in this folder"
    )
    stream_cmd.add_argument(
        "--dimensions-jdbc", metavar="URL", help="read dimensions from a database"
    )

    query_cmd = add_command("query", _query, input_opts, output_opts)
    query_cmd.add_argument("name", choices=list(queries()), metavar="NAME")
    query_cmd.add_argument(
        "--output", dest="output_dir", help="folder for the tables that it stores"
    )
    query_cmd.add_argument("--zone", help="the shop's time zone")
    query_cmd.add_argument(
        "--first-day", type=date.fromisoformat, help="first day to rebuild"
    )
    query_cmd.add_argument(
        "--last-day", type=date.fromisoformat, help="last day to rebuild"
    )
    query_cmd.add_argument(
        "--cutoff", type=date.fromisoformat, help="first day not to learn from"
    )
    query_cmd.add_argument("--top", type=int, help="length of a ranking")
    query_cmd.add_argument("--table", help="the database.table to follow")
    query_cmd.add_argument(
        "--dictionary", dest="dictionary_path", help="file of Chinese words"
    )

    gmv_cmd = add_command("gmv", _gmv, warehouse_opts, zone_opts)
    gmv_cmd.add_argument(
        "--date", type=int, default=TODAY, help="yyyyMMdd; today by default"
    )

    add_command("sql", _sql, warehouse_opts, output_opts).add_argument("statement")

    publish_cmd = add_command("publish", _publish, warehouse_opts, stream_opts)
    publish_cmd.add_argument("dataset")
    publish_cmd.add_argument(
        "--to", help="topic or table; routed facts name their own topics"
    )
    sink_group = publish_cmd.add_mutually_exclusive_group(required=True)
    sink_group.add_argument("--kafka", help="bootstrap servers")
    sink_group.add_argument("--jdbc", help="JDBC URL")

    serve_cmd = add_command("serve", _serve, warehouse_opts)
    serve_cmd.add_argument(
        "--checkpoints", required=True, help="folder of restart data"
    )
    sink_group = serve_cmd.add_mutually_exclusive_group(required=True)
    sink_group.add_argument(
        "--folder", help="folder that gets the upserts of each table"
    )
    sink_group.add_argument(
        "--kafka", help="bootstrap servers; each table is a keyed topic"
    )
    sink_group.add_argument(
        "--jdbc", help="JDBC URL; rows are added to the table upserts"
    )

    compact_cmd = add_command("compact", _compact, warehouse_opts)
    compact_cmd.add_argument("datasets", nargs="+", metavar="DATASET")
    compact_cmd.add_argument("--first-open-day", type=date.fromisoformat, required=True)
    compact_cmd.add_argument(
        "--file-mb", type=int, default=TARGET_FILE_BYTES >> 20, help="size of a file"
    )

    add_command("replay", _replay, input_opts, warehouse_opts)
    return parser
