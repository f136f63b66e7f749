"""Command-line interface: ``python -m panelcast JOB --input FOLDER --output FOLDER``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from panelcast.defaults import FORECAST_MONTH
from panelcast.filesystem import Location
from panelcast.plans import (
    backfill,
    baselines,
    ensemble,
    exchange,
    features,
    ingest,
    inspection,
    linear,
    maintenance,
    monthly_run,
    panels,
    refresh_run,
    text,
    trees,
    validation,
)
from panelcast.runtime import build_session
from panelcast.sources.csv import MissingColumnsError
from panelcast.sources.tables import ParquetTable
from panelcast.sources.versions import find_obsolete_versions
from panelcast.streaming import late_reports, sales, scoring

JOBS = (
    inspection.input_profile,
    inspection.input_integrity_report,
    inspection.missing_values_per_row,
    inspection.sales_preview,
    inspection.grid_sizes,
    inspection.activity_spans,
    inspection.approx_grid_sizes,
    inspection.approx_units_quantiles,
    inspection.forecast_pair_coverage,
    inspection.csv_schema_profile,
    ingest.ingest_sales_files,
    ingest.sales_file_rejects,
    ingest.ingest_item_files,
    exchange.gzip_sales_round_trip,
    exchange.name_csv_round_trip,
    exchange.feature_store_round_trip,
    exchange.forecast_file_export,
    exchange.sorted_panel_export,
    panels.monthly_sales,
    panels.shop_month_totals,
    panels.item_month_totals,
    panels.category_month_totals,
    panels.dense_panel,
    panels.last_month_panel,
    panels.pair_means,
    panels.calendar_lags,
    panels.lagged_month_totals,
    panels.contiguous_folds,
    panels.random_holdout_split,
    panels.time_holdout_split,
    features.group_mean_encodings,
    features.past_only_encodings,
    features.out_of_fold_encodings,
    features.forecast_pair_encodings,
    features.pair_encodings,
    features.build_train_features,
    features.build_forecast_features,
    features.added_encoding_features,
    features.standardized_features,
    features.compact_feature_vectors,
    features.feature_summary,
    text.item_name_features,
    text.name_tokens_without_stop_words,
    text.name_vocabulary,
    text.raw_name_tfidf,
    text.item_term_vectors,
    text.item_term_columns,
    text.text_feature_table,
    text.text_model_holdout,
    baselines.baseline_forecast,
    baselines.history_mean_forecast,
    baselines.baseline_backtest,
    baselines.baseline_error_by_segment,
    linear.linear_forecast,
    linear.lag_regression_coefficients,
    linear.recursive_quarter_forecast,
    linear.linear_cross_validation,
    linear.linear_blend_weights,
    linear.leak_free_walk_forward,
    trees.encoded_forest_forecast,
    trees.forest_holdout_predictions,
    trees.boosted_forecast,
    trees.boosted_base_forecast,
    trees.boosted_holdout_predictions,
    trees.boosted_grid_search,
    ensemble.nearest_neighbour_forecast,
    ensemble.approx_nearest_neighbours,
    ensemble.neural_forecast,
    ensemble.neural_training_epochs,
    ensemble.walk_forward_predictions,
    ensemble.walk_forward_scores,
    ensemble.stacked_forecast,
    validation.holdout_model_comparison,
    validation.boosted_feature_importance,
    monthly_run.monthly_forecast_run,
    refresh_run.forecast_refresh_run,
    maintenance.monthly_sales_upsert,
    maintenance.catalog_upsert,
    maintenance.append_month_features,
    backfill.late_sales_lag_backfill,
    sales.stream_monthly_sales,
    sales.stream_pair_lags,
    sales.stream_forecast_error,
    sales.stream_sales_file_ingest,
    late_reports.stream_late_sales_upsert,
    late_reports.stream_late_arrivals,
    scoring.stream_forecast_scoring,
)

# Maps job parameter names to their CLI flags and argparse settings.
_OPTIONS = {
    "input_dir": ("--input", {"required": True, "help": "folder of the input tables"}),
    "output_dir": (
        "--output",
        {"required": True, "help": "folder of the stored tables"},
    ),
    "forecast_month": (
        "--forecast-month",
        {
            "type": int,
            "default": FORECAST_MONTH,
            "help": "number of the first month after history",
        },
    ),
    "holdout_month": (
        "--holdout-month",
        {
            "type": int,
            "default": validation.HOLDOUT_MONTH,
            "help": "number of the month to score",
        },
    ),
    "leak_free": (
        "--leak-free",
        {
            "action": "store_true",
            "help": "rebuild encodings and scaling for each month",
        },
    ),
    "tables": (
        "--tables",
        {
            "nargs": "+",
            "default": inspection.EXPORT_TABLES,
            "help": "the tables to profile",
        },
    ),
    "every": (
        "--every",
        {"help": 'keep running at this interval, such as "5 minutes"'},
    ),
}


def _run_job(spark: SparkSession, job: Callable, result: str | None, **options) -> None:
    df = job(spark, **options)
    if result:
        table = ParquetTable(Location(spark, result), df.schema)
        table.replace(df)
        df = table.read()
    df.show(truncate=40)


def _list_obsolete(spark: SparkSession, output_dir: str) -> None:
    """Print the directories of superseded and abandoned versions, which are safe to delete."""
    for version in find_obsolete_versions(Location(spark, output_dir)):
        print(version.path)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="panelcast", description="Monthly demand forecasting."
    )
    subparsers = parser.add_subparsers(
        title="jobs", dest="name", metavar="JOB", required=True
    )

    def add_command(name: str, func: Callable) -> argparse.ArgumentParser:
        docstring = inspect.getdoc(func)
        command = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        for parameter, (flag, settings) in _OPTIONS.items():
            if parameter in inspect.signature(func).parameters:
                command.add_argument(flag, dest=parameter, **settings)
        return command

    for job in JOBS:
        command = add_command(job.__name__, job)
        command.add_argument(
            "--result", help="folder in which to store the job's result as well"
        )
        command.set_defaults(run=_run_job, job=job)
    add_command("list_obsolete", _list_obsolete).set_defaults(run=_list_obsolete)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    handler = options.pop("run")
    app_name = f"panelcast {options.pop('name')}"
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    try:
        handler(build_session(app_name), **options)
    except (FileNotFoundError, MissingColumnsError) as exc:
        raise SystemExit(f"{app_name}: {exc}") from exc
