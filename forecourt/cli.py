"""Command-line interface for interactive use and scheduled jobs.

Jobs print their report as a single line of JSON. Queries print one JSON line per row, or write
Parquet with ``--output``. Any failure exits with a non-zero status.
"""

import argparse
import dataclasses
import datetime as dt
import json
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt import schemas
from forecourt.functions.dates import DEFAULT_YEARS
from forecourt.models import suspect_loads
from forecourt.named_reports import REPORTS, ReportRequest
from forecourt.operators import gate, lookups, quality, sketches
from forecourt.plans import compaction, ingest, quarantine
from forecourt.plans.chain import run_pipeline
from forecourt.plans.cycle import run_cycle
from forecourt.plans.deploy import GOLD_VIEWS, deploy
from forecourt.plans.publish import import_bronze, publish, rebuild_silver, restate
from forecourt.plans.refresh import refresh_brand_years
from forecourt.plans.rollback import roll_back_loads
from forecourt.runtime.scratch import temporary_scratch
from forecourt.sources import landing
from forecourt.sources.lake import DEFAULT_DATABASE, Lake
from forecourt.streaming import lake_feeds, live_results
from forecourt.streaming.inputs import read_parquet_stream

Options = argparse.Namespace

_TABLES = ("bronze", "quarantine", "silver", "serving")
_MEGABYTE = 1024 * 1024


def _parse_parameter(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _parse_year_range(text: str) -> range:
    first, last = map(int, text.split("-"))
    return range(first, last + 1)


_ARGUMENTS: dict[str, dict] = {
    "csv": dict(help="a CSV file, or a folder or glob of them"),
    "folder": dict(help="the folder in which files arrive"),
    "inbox": dict(help="the folder to which senders deliver"),
    "former": dict(help="the bronze folder of the former lake"),
    "loads": dict(type=int, nargs="+", help="the load_id of each load"),
    "calls": dict(help="Parquet files of logged lookup calls"),
    "statement": dict(help="SQL text, with :name markers for parameters"),
    "brand": dict(help="the brand's exact name"),
    "report": dict(choices=list(REPORTS), metavar="report", help="one of: %(choices)s"),
    "result": dict(choices=list(live_results.LIVE_RESULTS)),
    "--run": dict(help="a name for this run; repeating a named run adds no rows twice"),
    "--rule": dict(
        nargs=3,
        action="append",
        default=[],
        metavar=("FIELD", "CONDITION", "MESSAGE"),
        help="an added check, such as: Month 'month BETWEEN 1 AND 12' 'Out of range'",
    ),
    "--param": dict(
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter; the value is read as JSON, or else taken as text",
    ),
    "--prefix": dict(help="keep the months that start with this text, such as a year"),
    "--year": dict(
        type=int, help="default: all years, or the current one if a report needs one"
    ),
    "--years": dict(
        type=_parse_year_range,
        default=DEFAULT_YEARS,
        metavar="FIRST-LAST",
        help="the plausible years",
    ),
    "--at": dict(type=dt.datetime.fromisoformat, help="a date and time; default: now"),
    "--brand": dict(
        action="append", default=[], help="a brand to report on; may be repeated"
    ),
    "--output": dict(
        help="write the rows to this new Parquet folder instead of printing them"
    ),
    "--before": dict(
        metavar="YYYYMMDD", help="leave this and later ingestion dates alone"
    ),
    "--target-mb": dict(type=int, default=compaction.TARGET_FILE_BYTES // _MEGABYTE),
    "--as-of": dict(
        type=dt.date.fromisoformat, default=dt.date.today(), help="default: today"
    ),
    "--days": dict(type=int, default=quarantine.RETENTION_DAYS),
    "--checkpoint": dict(
        required=True, help="a folder on shared storage for this stream alone"
    ),
    "--every": dict(
        help="an interval such as '1 hour'; without it, take what has arrived and end"
    ),
}

_COMMANDS: dict[str, tuple[Callable[[Lake, Options], Any], tuple[str, ...]]] = {}


def _register_command(name: str, *arg_names: str) -> Callable:
    def decorator(handler: Callable[[Lake, Options], Any]) -> Callable:
        _COMMANDS[name] = (handler, arg_names)
        return handler

    return decorator


def _build_rules(options: Options) -> list[gate.ValidationRule]:
    return [gate.ValidationRule(*rule) for rule in options.rule]


def _get_session_time(lake: Lake) -> dt.datetime:
    """Return the current time in the session time zone, which file timestamps also use."""
    return lake.spark.range(1).select(F.localtimestamp()).first()[0]


def _read_lookup_requests(lake: Lake, options: Options) -> DataFrame:
    return lake.spark.read.schema(schemas.LOOKUP_REQUESTS).parquet(options.calls)


@_register_command("ingest", "csv", "--run", "--rule")
def _ingest(lake: Lake, options: Options) -> Any:
    """Validate CSV files and route their rows to bronze or quarantine."""
    return ingest.ingest_csv(lake, options.csv, options.run, _build_rules(options))


@_register_command("bootstrap", "csv", "--rule")
def _bootstrap(lake: Lake, options: Options) -> Any:
    """Run a one-time backfill of the lake from historical files."""
    return ingest.bootstrap(lake, options.csv, _build_rules(options))


@_register_command("screen", "csv", "--rule", "--years", "--output")
def _score_loads(lake: Lake, options: Options) -> Any:
    """Score CSV files against the loads in bronze, without ingesting them."""
    validated_df = gate.validate_rows(
        landing.read_csv(lake.spark, options.csv), _build_rules(options)
    )
    model = suspect_loads.fit(lake.bronze.read(), options.years)
    return suspect_loads.score(model, gate.get_valid_rows(validated_df))


@_register_command("profile", "csv", "--output")
def _profile(lake: Lake, options: Options) -> Any:
    """Profile the raw values in CSV files, without ingesting them."""
    return quality.profile_feed(landing.read_csv(lake.spark, options.csv))


@_register_command("repeats", "csv", "--output")
def _find_duplicate_files(lake: Lake, options: Options) -> Any:
    """Find CSV files that duplicate an earlier file, without ingesting them."""
    return quality.find_duplicate_loads(landing.read_csv(lake.spark, options.csv))


@_register_command("publish", "--run")
def _publish(lake: Lake, options: Options) -> Any:
    """Rebuild silver from bronze and update the serving table."""
    return publish(lake, options.run or "manual")


@_register_command("rebuild-silver")
def _rebuild_silver(lake: Lake, options: Options) -> Any:
    """Rebuild silver only, for lakes whose serving table is maintained by a streaming job."""
    return {"silver_version": rebuild_silver(lake)}


@_register_command("deploy")
def _deploy(lake: Lake, options: Options) -> Any:
    """Register silver, the quarantine table and the gold views in the catalog."""
    return deploy(lake)


@_register_command("run", "csv", "--run", "--rule")
def _run(lake: Lake, options: Options) -> Any:
    """Ingest, publish and deploy, stopping at the first failure."""
    return run_pipeline(lake, options.csv, options.run, _build_rules(options))


@_register_command("cycle", "folder", "--at", "--rule")
def _cycle(lake: Lake, options: Options) -> Any:
    """Ingest newly landed files, then compact, publish, refresh and expire."""
    return run_cycle(
        lake,
        options.folder,
        options.at or _get_session_time(lake),
        _build_rules(options),
    )


@_register_command("land", "inbox", "folder", "--at")
def _land(lake: Lake, options: Options) -> Any:
    """Move inbox files to the landing directory, giving each a unique name."""
    landed_at = options.at or _get_session_time(lake)
    return {
        "landed": landing.move_inbox_files(
            lake.spark, options.inbox, options.folder, landed_at
        )
    }


@_register_command("import-bronze", "former")
def _import_bronze(lake: Lake, options: Options) -> Any:
    """Import the bronze files of a legacy lake, then publish."""
    return import_bronze(lake, options.former)


@_register_command("withdraw", "loads")
def _roll_back_loads(lake: Lake, options: Options) -> Any:
    """Roll back bad loads from bronze, silver and the serving table."""
    load_ids_df = lake.spark.range(1).select(
        F.explode(F.lit(options.loads)).alias("load_id")
    )
    report = roll_back_loads(lake, load_ids_df)
    return {"withdrawn": report.withdrawn, "dates": report.dates}


@_register_command("restate", "csv")
def _restate(lake: Lake, options: Options) -> Any:
    """Merge restated figures into silver. The next publish overwrites them."""
    return restate(lake, landing.read_csv(lake.spark, options.csv))


@_register_command("refresh", "--before")
def _refresh(lake: Lake, options: Options) -> Any:
    """Incrementally refresh the brand-year aggregates from changed bronze date partitions."""
    return refresh_brand_years(lake, options.before)


@_register_command("compact", "--target-mb", "--before")
def _compact(lake: Lake, options: Options) -> Any:
    """Compact small files in bronze, by default for all date partitions before today."""
    cutoff_date = options.before or f"{dt.date.today():%Y%m%d}"
    return compaction.compact(lake.bronze, options.target_mb * _MEGABYTE, cutoff_date)


@_register_command("expire", "--as-of", "--days")
def _expire(lake: Lake, options: Options) -> Any:
    """Expire old quarantine partitions. Files are not deleted; the report lists their location."""
    return quarantine.expire(lake, options.as_of, options.days)


@_register_command("replay", "--rule")
def _replay(lake: Lake, options: Options) -> Any:
    """Repair quarantined share values and move the rows that now pass validation to bronze."""
    return {"recovered": quarantine.replay_shares(lake, _build_rules(options))}


@_register_command("unused")
def _list_unused_folders(lake: Lake, options: Options) -> Any:
    """List directories of old versions and superseded files that readers no longer need."""
    live_tables = [
        live_results.get_live_table(lake, name) for name in live_results.LIVE_RESULTS
    ]
    tables = [
        lake.silver,
        lake.serving.versions,
        lake.brand_years,
        lake.daily_units,
        *live_tables,
    ]
    unused_paths = [path for table in tables for path in table.unused_locations()]
    retired_paths = (
        lake.bronze.retired_locations() + lake.quarantine.retired_locations()
    )
    return {"unused": retired_paths + unused_paths}


@_register_command("sql", "statement", "--param", "--output")
def _sql(lake: Lake, options: Options) -> Any:
    """Run SQL against silver, the quarantine table and the gold views."""
    if not all(map(lake.catalog.has, GOLD_VIEWS)):
        deploy(lake)
    return lake.catalog.sql(options.statement, dict(options.param))


@_register_command("lookup", "brand", "--prefix", "--output")
def _lookup(lake: Lake, options: Options) -> Any:
    """Fetch a brand's monthly history from the serving table."""
    return lookups.get_brand_history(
        lake.serving.read([options.brand]), options.brand, options.prefix
    )


@_register_command("respond", "brand", "--prefix", "--output")
def _get_lookup_response(lake: Lake, options: Options) -> Any:
    """Return the full lookup response for a brand: its items, or the reason there are none."""
    request_df = lake.spark.range(1).select(F.lit(options.brand).alias("manufacturer"))
    return lookups.build_full_responses(
        lake.serving.read([options.brand]), request_df, [options.prefix or ""]
    )


@_register_command("answer", "calls", "--output")
def _answer_lookup_requests(lake: Lake, options: Options) -> Any:
    """Build a response from the serving table for every request in a lookup log."""
    return lookups.build_request_responses(
        _read_lookup_requests(lake, options), lake.serving.read()
    )


@_register_command("hot-brands", "calls", "--output")
def _find_hot_brands(lake: Lake, options: Options) -> Any:
    """Find the most frequently requested brands in a lookup log."""
    return sketches.find_hot_brands(_read_lookup_requests(lake, options))


@_register_command("report", "report", "--year", "--years", "--brand", "--output")
def _report(lake: Lake, options: Options) -> Any:
    """Compute a named report."""
    return REPORTS[options.report](
        ReportRequest(lake, options.year, options.brand, options.years)
    )


@_register_command("live", "result", "--output")
def _read_live_result(lake: Lake, options: Options) -> Any:
    """Read a result table maintained by a streaming job."""
    return live_results.get_live_table(lake, options.result).read()


@_register_command("stream-ingest", "folder", "--checkpoint", "--every", "--rule")
def _stream_ingest(lake: Lake, options: Options) -> Any:
    """Validate and ingest each newly landed CSV file once."""
    rules = _build_rules(options)
    return lake_feeds.start_ingest(
        lake, options.folder, options.checkpoint, options.every, rules
    )


@_register_command("stream-serving", "--checkpoint", "--every")
def _stream_serving(lake: Lake, options: Options) -> Any:
    """Upsert new bronze rows into the serving table."""
    return lake_feeds.start_serving_refresh(lake, options.checkpoint, options.every)


@_register_command("stream-trend", "--checkpoint", "--every")
def _stream_trend(lake: Lake, options: Options) -> Any:
    """Update the monthly trend from new bronze rows."""
    return live_results.start_monthly_trend(lake, options.checkpoint, options.every)


@_register_command("stream-leaders", "folder", "--checkpoint", "--every")
def _stream_leaders(lake: Lake, options: Options) -> Any:
    """Update each year's top ten from a Parquet stream of raw rows."""
    feed_df = read_parquet_stream(lake.spark, options.folder, schemas.FEED)
    history_df = lake.bronze.read()
    return live_results.start_leaderboard(
        lake, feed_df, history_df, options.checkpoint, options.every
    )


@_register_command("stream-gate", "folder", "--checkpoint", "--every")
def _stream_quality_metrics(lake: Lake, options: Options) -> Any:
    """Update hourly rejected-row counts from a Parquet stream of raw rows."""
    feed_df = read_parquet_stream(lake.spark, options.folder, schemas.FEED)
    return live_results.start_gate_metrics(
        lake, feed_df, options.checkpoint, options.every
    )


@_register_command("stream-traffic", "folder", "--checkpoint", "--every")
def _stream_traffic(lake: Lake, options: Options) -> Any:
    """Update daily lookup traffic from a Parquet stream of request logs."""
    requests_df = read_parquet_stream(
        lake.spark, options.folder, schemas.LOOKUP_REQUESTS
    )
    return live_results.start_lookup_traffic(
        lake, requests_df, options.checkpoint, options.every
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forecourt", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
        location_group = subparser.add_argument_group("locations")
        location_group.add_argument(
            "--lake", help="the folder that holds all tables not given below"
        )
        for table in _TABLES:
            location_group.add_argument(
                f"--{table}", help=f"the folder of the {table} table"
            )
        location_group.add_argument(
            "--database", default=DEFAULT_DATABASE, help="the catalog database"
        )
    return parser


def _output_result(result: Any, options: Options) -> None:
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif not isinstance(result, DataFrame):
        print(json.dumps(result, default=dataclasses.asdict))
    elif options.output:
        result.write.parquet(options.output)
    else:
        json_df = result.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
        for (line,) in json_df.toLocalIterator():
            print(line)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The Spark session is configured through ``spark-submit``."""
    options = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("forecourt").getOrCreate()
    locations = {table: getattr(options, table) for table in _TABLES}
    lake = Lake(spark, options.lake, options.database, **locations)
    with temporary_scratch():
        _output_result(options.handler(lake, options), options)
