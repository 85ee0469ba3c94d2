"""The command line: one subcommand per job."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import queries
from tallyhouse.operators.baskets import HOME_MARKET
from tallyhouse.operators.exports import ExportFormat
from tallyhouse.operators.spend_model import Boosting
from tallyhouse.plans import load, scoring
from tallyhouse.plans.batch import RunSettings, run_batch
from tallyhouse.plans.dashboard import refresh_dashboard
from tallyhouse.plans.ingest import ingest_exports
from tallyhouse.plans.reload import reload_warehouse
from tallyhouse.plans.summary import HEADLINES
from tallyhouse.runtime import checkpoint
from tallyhouse.session import build_session
from tallyhouse.sources.export_files import read_export_files
from tallyhouse.sources.files import is_local_path
from tallyhouse.sources.tables import enforce_schema
from tallyhouse.sources.warehouse import read_catalog, read_jdbc
from tallyhouse.sources.workspace import Workspace
from tallyhouse.streaming import intake, sales, serving
from tallyhouse.streaming.job import StreamJob

# Each location, and where it is if neither its option nor TALLYHOUSE_<NAME> says otherwise.
DEFAULT_LOCATIONS = {
    "input": "exports",
    "warehouse": "output/warehouse",
    "models": "output/models",
    "reports": "output/reports",
}
STREAM_JOBS = {
    "exports": intake.ExportIntake,
    "new-lines": intake.NewCleanLines,
    "quality": intake.DeliveryQuality,
    "hourly-revenue": sales.HourlyRevenue,
    "top-products": sales.TopProducts,
    "customer-rfm": sales.CustomerRfm,
    "cross-sell": serving.BasketCrossSell,
    "lookups": serving.CustomerLookups,
}

Options = argparse.Namespace
Command = Callable[[Workspace, Options], DataFrame]


def _build_export_format(options: Options) -> ExportFormat:
    return ExportFormat(encoding=options.encoding, time_pattern=options.time_pattern)


def _build_stream_job(workspace: Workspace, options: Options) -> StreamJob:
    """The chosen streaming job, with what it needs from the options or the workspace."""
    warehouse = workspace.warehouse
    models = workspace.models
    create = partial(STREAM_JOBS[options.job], workspace.spark, options.folder)
    match options.job:
        case "exports":
            return create(_build_export_format(options))
        case "new-lines":
            warehouse.require("fact_sales")
            return create(warehouse.sales.read())
        case "cross-sell":
            return create(models.load_rules())
        case "lookups":
            return create(checkpoint(scoring.score_customers(warehouse, models.load())))
    return create()


def run(workspace: Workspace, options: Options) -> DataFrame:
    """Run the whole batch job, from CSV exports to warehouse, models, chart tables and summary."""
    settings = RunSettings(
        _build_export_format(options), options.market, Boosting(trees=options.trees)
    )
    export_lines = read_export_files(workspace.spark, options.input)
    return run_batch(export_lines, workspace, settings).select(*HEADLINES)


def ingest(workspace: Workspace, options: Options) -> DataFrame:
    """Parse CSV exports into the warehouse's staging area, and count the records by outcome."""
    export_lines = read_export_files(workspace.spark, options.input)
    ingested = ingest_exports(
        export_lines, workspace.warehouse.staging, _build_export_format(options)
    )
    return ingested.records.groupBy("status", "reason").count()


def reload(workspace: Workspace, options: Options) -> DataFrame:
    """Replace the star schema from CSV exports without training, unless they have no clean line."""
    export_lines = read_export_files(workspace.spark, options.input)
    ingested = ingest_exports(
        export_lines, workspace.warehouse.staging, _build_export_format(options)
    )
    reload_warehouse(ingested, workspace.warehouse)
    return load.reconcile_tables(workspace.warehouse)


def merge(workspace: Workspace, options: Options) -> DataFrame:
    """Merge Parquet deliveries of invoice lines into the warehouse and update its RFM table."""
    load.merge_deliveries(
        workspace.spark.read.parquet(options.input), workspace.warehouse
    )
    load.refresh_customer_rfm(workspace.warehouse)
    return load.reconcile_tables(workspace.warehouse)


def rescore(workspace: Workspace, options: Options) -> DataFrame:
    """Merge deliveries, then refresh segments, forecasts and suggestions with the saved models."""
    feed = workspace.spark.read.parquet(options.input)
    profiles = scoring.rescore_after_deliveries(
        feed, workspace.warehouse, workspace.models.load()
    )
    return workspace.reports.write("rescored_customers", profiles)


def dashboard(workspace: Workspace, _: Options) -> DataFrame:
    """Refresh the dashboard's tables from the warehouse."""
    panels = refresh_dashboard(workspace.warehouse, workspace.reports)[
        "dashboard_panels"
    ]
    return panels.orderBy("panel", "entry_no")


def score(workspace: Workspace, options: Options) -> DataFrame:
    """Profile all customers or what-if prospects with the saved models, or show one's page."""
    models = workspace.models.load()
    if options.prospects:
        prospects = enforce_schema(
            workspace.spark.read.parquet(options.prospects), "prospect_profiles"
        )
        scores = scoring.score_prospects(prospects, models)
        return workspace.reports.write("prospect_scores", scores)
    if options.customer is not None:
        return scoring.build_customer_pages(
            workspace.warehouse, models, options.customer, others=False
        )
    profiles = scoring.score_customers(workspace.warehouse, models)
    return workspace.reports.write("customer_profiles", profiles)


def sql(workspace: Workspace, options: Options) -> DataFrame:
    """Run a Spark SQL statement over the warehouse's tables."""
    workspace.warehouse.register_views()
    return workspace.spark.sql(options.statement)


def publish(workspace: Workspace, options: Options) -> DataFrame:
    """Copy the warehouse to a catalog database or a JDBC URL, and reconcile what arrived there."""
    if options.target.startswith("jdbc:"):
        workspace.warehouse.publish_to_jdbc(options.target)
        return load.reconcile_customers(read_jdbc(workspace.spark, options.target))
    workspace.warehouse.publish_to_catalog(options.target)
    return load.reconcile_customers(read_catalog(workspace.spark, options.target))


def stream(workspace: Workspace, options: Options) -> DataFrame:
    """Run a streaming job on the files that land in the input folder."""
    job = _build_stream_job(workspace, options)
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    return job.run(job.arrivals(options.input), **trigger).result()


def query(workspace: Workspace, options: Options) -> DataFrame:
    """Run a ready-made query on the folder of input tables."""
    return queries.catalog()[options.name](workspace.spark, options.input)


def build_parser() -> argparse.ArgumentParser:
    """The parser for all subcommands; the environment is read for defaults now."""
    common = argparse.ArgumentParser(add_help=False)
    for name, fallback in DEFAULT_LOCATIONS.items():
        variable = f"TALLYHOUSE_{name.upper()}"
        default = os.environ.get(variable, fallback)
        common.add_argument(
            f"--{name}", default=default, help=f"${variable}, or else {fallback}"
        )
    common.add_argument(
        "--save", metavar="PATH", help="write the result as a new Parquet table"
    )
    common.add_argument(
        "--shared-disk",
        action="store_true",
        help="local paths are mounted on every machine",
    )
    csv = argparse.ArgumentParser(add_help=False)
    csv.add_argument(
        "--encoding", default=ExportFormat.encoding, help="of the CSV exports"
    )
    csv.add_argument(
        "--time-pattern", default=ExportFormat.time_pattern, help="of InvoiceDate"
    )

    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        about = {"help": command.__doc__, "description": command.__doc__}
        subparser = subcommands.add_parser(
            command.__name__, parents=[common, *parents], **about
        )
        subparser.set_defaults(command=command)
        return subparser

    batch = add(run, csv)
    batch.add_argument(
        "--market", default=HOME_MARKET, help="the country to mine rules for"
    )
    batch.add_argument(
        "--trees", type=int, default=Boosting.trees, help="in the spend model"
    )
    add(ingest, csv)
    add(reload, csv)
    add(merge)
    add(rescore)
    add(dashboard)
    whom = add(score).add_mutually_exclusive_group()
    whom.add_argument("--customer", type=int, metavar="ID")
    whom.add_argument("--prospects", metavar="PATH")
    add(sql).add_argument("statement")
    add(publish).add_argument("target")
    streaming = add(stream, csv)
    streaming.add_argument("job", choices=STREAM_JOBS)
    streaming.add_argument("folder", help="for the job's tables and checkpoints")
    streaming.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '5 minutes'"
    )
    add(query).add_argument(
        "name", choices=queries.catalog(), metavar="NAME", help="%(choices)s"
    )
    return parser


def validate_shared_locations(spark: SparkSession, options: Options) -> None:
    """On a cluster, refuse the locations that each machine would look for on its own disk."""
    if options.shared_disk or spark.sparkContext.master.startswith("local"):
        return
    paths = (
        getattr(options, name, None) for name in (*DEFAULT_LOCATIONS, "folder", "save")
    )
    local = [path for path in paths if path and is_local_path(spark, path)]
    if local:
        raise SystemExit(
            f"Executors do not share {', '.join(local)}; see also --shared-disk."
        )


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one subcommand, and show the first rows of its result or save all of them."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = spark or build_session()
    validate_shared_locations(spark, options)
    workspace = Workspace.at(spark, options.warehouse, options.models, options.reports)
    result = options.command(workspace, options)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(n=40, truncate=60)
