"""Command-line interface. Run ``python -m tillroll <command>``, or pass ``__main__.py`` to spark-submit."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from fractions import Fraction
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas
from tillroll.functions.campaigns import (
    CAMPAIGN_THRESHOLD,
    LIST_THRESHOLD,
    build_campaign_rules,
)
from tillroll.incremental.ledger import FedTable, split_into_batches
from tillroll.incremental.rfm import RfmTable
from tillroll.incremental.star_schema import (
    CustomerDimension,
    FactTable,
    ProductDimension,
)
from tillroll.models import tuning
from tillroll.models.training import Ensemble, TrainingSettings
from tillroll.operators.bundles import OFFERS
from tillroll.operators.marketing import Playbook, get_default_notes
from tillroll.operators.periods import HOLDOUT_DAYS
from tillroll.operators.sampling import SEED, TEST_SHARE
from tillroll.operators.star_schema import filter_valid_sales
from tillroll.plans import analysis, campaigns, ingestion, modelling, runs
from tillroll.plans.warehouse import PREDICTIONS, SEGMENTS, Warehouse
from tillroll.plans.weekly import WeeklyCampaigns
from tillroll.queries import get_query_catalog
from tillroll.session import build_session
from tillroll.sources.workbooks import YEARLY_SHEETS, read_workbook_folder
from tillroll.streaming import jobs
from tillroll.streaming.base import read_parquet_stream

MERGED_TABLES = {
    "facts": FactTable,
    "customers": CustomerDimension,
    "products": ProductDimension,
    "rfm": RfmTable,
}

# Maps each streaming job name to its class and source schema.
STREAMS = {
    "workbooks": (jobs.WorkbookStream, schemas.WORKBOOK_SCHEMA),
    "facts": (jobs.FactStream, schemas.FEED_LINE_SCHEMA),
    "audit": (jobs.QualityAuditStream, schemas.FEED_LINE_SCHEMA),
    "totals": (jobs.CustomerTotalsStream, schemas.INVOICE_LINE_SCHEMA),
    "cohorts": (jobs.CohortStream, schemas.INVOICE_LINE_SCHEMA),
    "campaigns": (jobs.CampaignStream, schemas.MODEL_SCORE_SCHEMA),
}


def ensemble(text: str) -> Ensemble:
    """Parse ``forest:TREES:DEPTH`` or ``boosting:TREES:DEPTH:RATE``."""
    kind, num_trees, max_depth, *learning_rate = text.split(":")
    return Ensemble(kind, int(num_trees), int(max_depth), *map(float, learning_rate))


OPTIONS = {
    "--warehouse": {
        "required": True,
        "help": "folder for tables, reports, exports and models",
    },
    "--workbooks": {"required": True, "help": "folder of .xlsx files"},
    "--sheets": {
        "nargs": "+",
        "default": YEARLY_SHEETS,
        "help": "sheets that every workbook must have",
    },
    "--lines": {
        "nargs": "*",
        "default": [],
        "help": "Parquet invoice lines to use along with the workbooks",
    },
    "--holdout-days": {
        "type": int,
        "default": HOLDOUT_DAYS,
        "help": "length of the holdout",
    },
    "--bins": {
        "type": int,
        "help": "bins of each histogram; by default the data decide",
    },
    "--rules": {
        "type": Path,
        "help": "JSON file with score levels, persona rules or campaign rules",
    },
    "--test-share": {
        "type": Fraction,
        "default": TEST_SHARE,
        "help": "share of customers kept for testing",
    },
    "--seed": {
        "type": int,
        "default": SEED,
        "help": "seed of the split and of the ensembles",
    },
    "--forest-trees": {
        "type": int,
        "help": "by default 200 for churn and 150 for spend",
    },
    "--forest-depth": {"type": int, "help": "by default 8 for churn and 6 for spend"},
    "--boosting-trees": {
        "type": int,
        "help": "by default 150 for churn and 100 for spend",
    },
    "--boosting-depth": {"type": int, "help": "by default 5 for churn and 4 for spend"},
    "--boosting-rate": {"type": float, "help": "learning rate, by default 0.05"},
    "--candidates": {
        "type": ensemble,
        "nargs": "+",
        "default": tuning.CANDIDATES,
        "help": "KIND:TREES:DEPTH[:RATE]",
    },
    "--folds": {
        "type": int,
        "default": tuning.FOLDS,
        "help": "folds of the cross-validation",
    },
    "--offers": {
        "type": int,
        "default": OFFERS,
        "help": "products to offer each customer",
    },
    "--models": {"help": "warehouse with the saved models, if it is another one"},
    "--notes": {
        "help": "Parquet table of campaign and note, to replace the built-in wording"
    },
    "--campaign-threshold": {
        "type": float,
        "default": CAMPAIGN_THRESHOLD,
        "help": "value for the win-back offer",
    },
    "--list-threshold": {
        "type": float,
        "default": LIST_THRESHOLD,
        "help": "value for the win-back list",
    },
    "--resume": {
        "action": "store_true",
        "help": "continue the latest run instead of starting a new one",
    },
    "--history": {
        "help": "Parquet invoice lines from before the feed; needed the first time only"
    },
    "--feed": {"required": True, "help": "Parquet feed lines to merge"},
    "--from-batch": {
        "type": int,
        "help": "skip the feed's batches before this one, as already merged",
    },
    "--state-partitions": {
        "type": int,
        "help": "partitions of the stream's state, fixed at its first start",
    },
    "--source": {"required": True, "help": "folder in which Parquet files arrive"},
    "--every": {"help": "keep running, with a batch this often, such as '5 minutes'"},
    "--data": {"required": True, "help": "folder of the input tables"},
    "--output": {
        "help": "new folder for the result as Parquet; without it, the first rows are shown"
    },
    "table": {"choices": MERGED_TABLES},
    "job": {"choices": STREAMS},
    "name": {
        "choices": get_query_catalog(),
        "metavar": "name",
        "help": "one of the queries below",
    },
}


def run(spark: SparkSession, options: Namespace) -> None:
    """Run every job in order, from workbooks to campaigns."""
    settings = runs.Settings(
        sheets=options.sheets,
        holdout_days=options.holdout_days,
        bins=options.bins,
        training=_build_training_settings(options),
        playbook=_playbook(options),
        list_threshold=options.list_threshold,
    )
    workbooks_df = read_workbook_folder(spark, options.workbooks)
    line_dfs = [
        spark.read.schema(schemas.INVOICE_LINE_SCHEMA).parquet(path)
        for path in options.lines
    ]
    runs.full_run(
        _warehouse(spark, options),
        workbooks_df,
        _load_campaign_notes(spark, options),
        line_dfs,
        settings,
        options.resume,
    )


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Load workbooks into the raw, fact and dimension tables and audit them."""
    ingestion.ingest_folder(spark, options.workbooks, options.warehouse, options.sheets)


def cohorts(spark: SparkSession, options: Namespace) -> None:
    """Build the retention table and its matrices."""
    analysis.build_retention(_warehouse(spark, options))
    analysis.report_cohort_matrices(_warehouse(spark, options))


def rollup(spark: SparkSession, options: Namespace) -> None:
    """Store a sketch of each cohort cell's buyers, and estimate distinct buyers for every month range."""
    warehouse = _warehouse(spark, options)
    analysis.build_cohort_sketches(
        warehouse, filter_valid_sales(warehouse.read_facts())
    )
    analysis.report_cohort_rollups(warehouse)


def rfm(spark: SparkSession, options: Namespace) -> None:
    """Build the RFM features and report their distributions."""
    analysis.build_rfm(_warehouse(spark, options), options.holdout_days)
    analysis.report_distributions(_warehouse(spark, options), options.bins)


def segment(spark: SparkSession, options: Namespace) -> None:
    """Score the RFM table and assign personas."""
    analysis.build_segments(_warehouse(spark, options), _playbook(options))


def label(spark: SparkSession, options: Namespace) -> None:
    """Attach holdout activity and churn labels to the segments."""
    analysis.build_labels(_warehouse(spark, options))


def churn(spark: SparkSession, options: Namespace) -> None:
    """Train the churn classifiers and save the best."""
    modelling.train_churn(_warehouse(spark, options), _build_training_settings(options))


def value(spark: SparkSession, options: Namespace) -> None:
    """Train the spend regressors, save the best and predict each labelled customer's lifetime value."""
    modelling.build_lifetime_value(
        _warehouse(spark, options), _build_training_settings(options)
    )


def tune(spark: SparkSession, options: Namespace) -> None:
    """Choose the churn and spend models by cross-validation, and save them."""
    warehouse = _warehouse(spark, options)
    modelling.tune_models(
        warehouse, options.candidates, options.folds, options.test_share, options.seed
    )


def correct(spark: SparkSession, options: Namespace) -> None:
    """Correct the stored predictions against the holdout, and save the correction."""
    warehouse = _warehouse(spark, options)
    modelling.train_correction(warehouse, warehouse.read(PREDICTIONS))


def forecast(spark: SparkSession, options: Namespace) -> None:
    """Predict lifetime value for current customers with the saved models."""
    warehouse = _warehouse(spark, options)
    modelling.build_forward_predictions(
        warehouse, warehouse.read_facts(), _playbook(options)
    )


def campaign(spark: SparkSession, options: Namespace) -> None:
    """Assign campaigns and export the CRM lists."""
    campaigns.build_campaigns(
        _warehouse(spark, options),
        _load_campaign_notes(spark, options),
        _playbook(options).campaigns,
        options.list_threshold,
    )


def preview(spark: SparkSession, options: Namespace) -> None:
    """Preview campaign reassignments under different rules without modifying the marketing master."""
    campaigns.preview_rules(_warehouse(spark, options), _playbook(options))


def offers(spark: SparkSession, options: Namespace) -> None:
    """Export product offers for the cross-sell audience."""
    campaigns.build_cross_sell(_warehouse(spark, options), options.offers)


def weekly(spark: SparkSession, options: Namespace) -> None:
    """For each new feed batch: merge it, rescore all customers and export the campaign changes."""
    model_warehouse = Warehouse(spark, options.models or options.warehouse)
    job = WeeklyCampaigns(
        _warehouse(spark, options),
        model_warehouse,
        _playbook(options),
        options.list_threshold,
    )
    _merge_feed_batches(spark, options, job)


def merge(spark: SparkSession, options: Namespace) -> None:
    """Merge feed batches into a table under the warehouse's incremental folder."""
    table = MERGED_TABLES[options.table](
        spark, _warehouse(spark, options).path(f"incremental/{options.table}")
    )
    _merge_feed_batches(spark, options, table)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job under the warehouse's streams folder, by default until all available data is processed."""
    warehouse = _warehouse(spark, options)
    job_class, schema = STREAMS[options.job]
    static_inputs = (
        [warehouse.read(SEGMENTS)] if job_class is jobs.CampaignStream else []
    )
    job = job_class(spark, warehouse.path(f"streams/{options.job}"), *static_inputs)
    job.start(
        read_parquet_stream(spark, options.source, schema),
        options.every,
        options.state_partitions,
    ).awaitTermination()


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query over a folder of input tables."""
    result_df = get_query_catalog()[options.name](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


_INPUT_OPTIONS = ("--workbooks", "--sheets", "--lines")
_RFM_OPTIONS = ("--holdout-days", "--bins")
_SPLIT_OPTIONS = ("--test-share", "--seed")
_MODEL_OPTIONS = (
    *_SPLIT_OPTIONS,
    *(name for name in OPTIONS if name.startswith(("--forest", "--boosting"))),
)
_RULE_OPTIONS = ("--rules", "--campaign-threshold")
_CAMPAIGN_OPTIONS = (*_RULE_OPTIONS, "--notes", "--list-threshold")
_FEED_OPTIONS = ("--history", "--feed", "--from-batch")

COMMANDS: dict[Callable[[SparkSession, Namespace], None], Sequence[str]] = {
    run: (
        "--warehouse",
        *_INPUT_OPTIONS,
        *_RFM_OPTIONS,
        *_MODEL_OPTIONS,
        *_CAMPAIGN_OPTIONS,
        "--resume",
    ),
    ingest: ("--warehouse", "--workbooks", "--sheets"),
    cohorts: ("--warehouse",),
    rollup: ("--warehouse",),
    rfm: ("--warehouse", *_RFM_OPTIONS),
    segment: ("--warehouse", "--rules"),
    label: ("--warehouse",),
    churn: ("--warehouse", *_MODEL_OPTIONS),
    value: ("--warehouse", *_MODEL_OPTIONS),
    tune: ("--warehouse", "--candidates", "--folds", *_SPLIT_OPTIONS),
    correct: ("--warehouse",),
    forecast: ("--warehouse", "--rules"),
    campaign: ("--warehouse", *_CAMPAIGN_OPTIONS),
    preview: ("--warehouse", *_RULE_OPTIONS),
    offers: ("--warehouse", "--offers"),
    weekly: (
        "--warehouse",
        "--models",
        *_FEED_OPTIONS,
        *_RULE_OPTIONS,
        "--list-threshold",
    ),
    merge: ("table", "--warehouse", *_FEED_OPTIONS),
    stream: ("job", "--warehouse", "--source", "--every", "--state-partitions"),
    query: ("name", "--data", "--output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Customer analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, option_names in COMMANDS.items():
        command_parser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        command_parser.set_defaults(command=command)
        for name in option_names:
            command_parser.add_argument(name, **OPTIONS[name])
        if command is query:
            command_parser.formatter_class = argparse.RawDescriptionHelpFormatter
            command_parser.epilog = "\n".join(
                f"{name}\n    {query_fn.__doc__}"
                for name, query_fn in get_query_catalog().items()
            )
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    options.command(build_session(f"tillroll {options.command.__name__}"), options)


def _warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse)


def _load_campaign_notes(spark: SparkSession, options: Namespace) -> DataFrame:
    return (
        spark.read.schema(schemas.CAMPAIGN_NOTE_SCHEMA).parquet(options.notes)
        if options.notes
        else get_default_notes(spark)
    )


def _playbook(options: Namespace) -> Playbook:
    default_playbook = Playbook(
        campaigns=build_campaign_rules(
            getattr(options, "campaign_threshold", CAMPAIGN_THRESHOLD)
        )
    )
    return (
        default_playbook.revised(options.rules.read_text(encoding="utf-8"))
        if options.rules
        else default_playbook
    )


def _build_training_settings(options: Namespace) -> TrainingSettings:
    forest = Ensemble("forest", options.forest_trees, options.forest_depth)
    boosting = Ensemble(
        "boosting",
        options.boosting_trees,
        options.boosting_depth,
        options.boosting_rate,
    )
    return TrainingSettings(options.test_share, options.seed, forest, boosting)


def _merge_feed_batches(
    spark: SparkSession, options: Namespace, table: FedTable
) -> None:
    if options.history:
        table.load(
            spark.read.schema(schemas.INVOICE_LINE_SCHEMA).parquet(options.history)
        )
    feed_df = spark.read.schema(schemas.FEED_LINE_SCHEMA).parquet(options.feed)
    for batch in split_into_batches(
        feed_df
        if options.from_batch is None
        else feed_df.filter(feed_df.batch_no >= options.from_batch)
    ):
        table.merge(batch)
