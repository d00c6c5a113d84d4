"""Command-line interface with one subcommand per job, plus ``query`` to run a named query."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow import schemas
from cohortflow.conventions import (
    CAP_MONTHS,
    MODEL_START_STEP,
    RETURN_RATE,
    SNAPSHOT_STEP,
    YEARS,
)
from cohortflow.functions.dates import DATE_FORMATS
from cohortflow.jobs import (
    backfill,
    intake,
    load_years,
    model_inputs,
    one_year,
    record_store,
    refresh,
    saved_exports,
)
from cohortflow.operators import model_checks
from cohortflow.plans.catalog import QUERIES, get_query_parameters
from cohortflow.session import build_session
from cohortflow.sources import csv_files, saved_files, tables, yearly_files
from cohortflow.streaming import feed, records
from cohortflow.streaming.batches import read_parquet_stream

Arguments = argparse.Namespace
Handler = Callable[[SparkSession, Arguments], None]

# Streaming job name -> (job function, input schema, required static table or None).
STREAMS = {
    "clean-stays": (records.stream_clean_stays, schemas.RECORDS_SCHEMA, None),
    "outflows": (records.stream_outflows, schemas.RECORDS_SCHEMA, None),
    "release-hazard": (records.stream_release_hazard, schemas.RECORDS_SCHEMA, None),
    "total-population": (
        feed.stream_total_population,
        schemas.UPDATES_SCHEMA,
        "custody_records",
    ),
    "daily-updates": (feed.stream_daily_updates, schemas.UPDATES_SCHEMA, None),
    "early-releases": (
        feed.stream_early_releases,
        schemas.UPDATES_SCHEMA,
        "offence_minimums",
    ),
}


def year_range(text: str) -> range:
    """Parse a single year (``2018``) or an inclusive range (``2000-2020``)."""
    first, _, last = text.partition("-")
    years = range(int(first), int(last or first) + 1)
    if not years:
        raise ValueError(text)
    return years


def assignment(text: str) -> tuple[str, str]:
    """Parse a ``KEY=VALUE`` argument."""
    key, value = text.split("=", 1)
    return key, value


def _build_assumptions(args: Arguments) -> model_inputs.Assumptions:
    return model_inputs.Assumptions(args.rate, args.month, args.cap, args.drop_repeats)


def _build_dialect(args: Arguments) -> yearly_files.DateDialect:
    formats = args.date_format or DATE_FORMATS
    return yearly_files.DateDialect(formats, args.strict_dates)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _print_run(run: model_inputs.RunResult) -> None:
    for name, value in {**run.funnel, **run.paths}.items():
        print(f"{name}: {value}")


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Build the three model tables from yearly files and publish them under a run tag."""
    io_args = args.input, args.destination, args.tag
    model_args = args.years, _build_assumptions(args), _build_dialect(args)
    _print_run(model_inputs.publish_model_inputs(spark, *io_args, *model_args))


def _export(spark: SparkSession, args: Arguments) -> None:
    """Build the three model tables from yearly files and export them as timestamped CSV files."""
    job = (
        model_inputs.export_model_inputs
        if args.returns
        else model_inputs.export_no_return_inputs
    )
    options = {
        "save": args.save,
        "row_numbers": args.row_numbers,
        "dialect": _build_dialect(args),
    }
    _print_run(
        job(
            spark,
            args.input,
            args.destination,
            args.years,
            _build_assumptions(args),
            **options,
        )
    )


def _check_run(spark: SparkSession, args: Arguments) -> None:
    """Validate the model tables of a published run and fail if any check reports an error."""
    published = model_inputs.read_published(spark, args.published, args.tag)
    findings = model_checks.check_model_tables(published)
    _write_or_show(findings.orderBy(F.desc("is_error"), "rule", "subject"), args.output)
    if error_count := findings.where("is_error").count():
        raise csv_files.BadInputError(f"the run {args.tag} has errors: {error_count}")


def _compare_runs(spark: SparkSession, args: Arguments) -> None:
    """Compare two published runs by offence, largest absolute population change first."""

    def compute_steady_state(tag: str) -> DataFrame:
        rate = model_inputs.read_run_metadata(spark, args.published, tag)["rate"]
        published = model_inputs.read_published(spark, args.published, tag)
        return model_checks.steady_state_check(published, rate=rate)

    changes = model_checks.compare_steady_states(
        *map(compute_steady_state, (args.before, args.after))
    )
    _write_or_show(
        changes.orderBy(F.abs("implied_change").desc(), "crime_type"), args.output
    )


def _export_year(spark: SparkSession, args: Arguments) -> None:
    """Export monthly admissions and daily release rates for one yearly file."""
    job_args = args.input, args.destination, args.year
    if args.rates_only:
        print(
            one_year.export_daily_hazard(spark, *job_args, dialect=_build_dialect(args))
        )
    else:
        print(
            *one_year.export_year(spark, *job_args, dialect=_build_dialect(args)),
            sep="\n",
        )


def _import_years(spark: SparkSession, args: Arguments) -> None:
    """Import yearly files and an optional minimums lookup as source tables for the queries."""
    records_df = yearly_files.scan_years(
        spark, args.input, args.years, _build_dialect(args)
    )
    output_tables = {"custody_records": records_df}
    if args.minimums:
        output_tables["offence_minimums"] = csv_files.read_minimums_csv(
            spark, args.minimums
        )
    with csv_files.refusing_broken_files():
        tables.write_new_tables(args.destination, **output_tables)


def _import_snapshots(spark: SparkSession, args: Arguments) -> None:
    """Import saved population files as the source table for the snapshot queries."""
    snapshots = saved_files.read_saved_populations(spark, args.input, args.prefix)
    tables.write_new_tables(args.destination, saved_populations=snapshots)


def _load_years(spark: SparkSession, args: Arguments) -> None:
    """Incrementally load new and changed yearly files into the stays table."""
    loaded_years = load_years.load_years(
        spark, args.input, args.destination, dialect=_build_dialect(args)
    )
    print("loaded:", *loaded_years)


def _reshape_admissions(spark: SparkSession, args: Arguments) -> None:
    """Convert saved monthly admission files to the outflows schema."""
    saved_exports.rewrite_saved_admissions(
        spark, args.input, args.prefix, args.destination
    )


def _load_deliveries(spark: SparkSession, args: Arguments) -> None:
    """Parse raw delivery lines into typed records and quarantine rejected lines."""
    lines = tables.read_table(spark, args.tables, "record_lines")
    intake.load_deliveries(lines, args.destination, args.years)


def _load_whole_files(spark: SparkSession, args: Arguments) -> None:
    """Load stays from delivered files that pass validation and list the rejected files."""
    lines = tables.read_table(spark, args.tables, "record_lines")
    intake.load_valid_files(lines, args.destination, args.years)["refused"].show(
        truncate=False
    )


def _quarantine(spark: SparkSession, args: Arguments) -> None:
    """Split records into valid stays and a quarantine table of dropped records."""
    intake.quarantine_records(tables.read_records(spark, args.tables), args.destination)


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge the change feed into the stored records."""
    inputs = tables.read_records(spark, args.tables), tables.read_updates(
        spark, args.tables
    )
    record_store.merge_record_updates(*inputs, args.destination)


def _consolidate(spark: SparkSession, args: Arguments) -> None:
    """Compact the changes written by earlier merges into a single records table."""
    record_store.RecordStore(spark, args.destination).consolidate()


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill the population for each month since the snapshot from the change feed."""
    inputs = tables.read_records(spark, args.tables), tables.read_updates(
        spark, args.tables
    )
    backfill.backfill_population_snapshots(*inputs, args.destination, args.month)


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Refresh the stored monthly admissions from the change feed."""
    inputs = tables.read_records(spark, args.tables), tables.read_updates(
        spark, args.tables
    )
    print(
        "revised counts:", refresh.refresh_admissions(*inputs, args.destination).count()
    )


def _restamp(spark: SparkSession, args: Arguments) -> None:
    """Copy the saved population snapshots with a new month index."""
    snapshots = tables.read_table(spark, args.tables, "saved_populations")
    saved_exports.restamp_snapshots(snapshots, args.destination, args.month)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job that updates a table as Parquet files arrive in a directory."""
    job, schema, static_table = STREAMS[args.job]
    inputs = [read_parquet_stream(spark, args.input, schema)]
    if static_table:
        if not args.tables:
            raise csv_files.BadInputError(
                f"{args.job} needs --tables, for {static_table}"
            )
        inputs.append(tables.read_table(spark, args.tables, static_table))
    job(*inputs, args.destination, args.interval).awaitTermination()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query and write the result as Parquet or show its first rows."""
    query = QUERIES[args.name]
    defaults = get_query_parameters(query)
    try:
        overrides = {name: type(defaults[name])(value) for name, value in args.set}
    except (KeyError, ValueError) as exc:
        raise csv_files.BadInputError(
            f"{args.name} takes {defaults or 'no parameters'}"
        ) from exc
    _write_or_show(query(spark, args.tables, **overrides), args.output)


def _format_query_help(name: str) -> str:
    defaults = (
        f" [{key}={value}]"
        for key, value in get_query_parameters(QUERIES[name]).items()
    )
    return f"{name}{''.join(defaults)}: {QUERIES[name].__doc__}"


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``handler`` to the function that runs it."""
    parser = argparse.ArgumentParser(prog="cohortflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    shared_options = {
        "input": {"required": True, "help": "the folder of input files"},
        "tables": {"required": True, "help": "the folder of <table>.parquet tables"},
        "destination": {"required": True, "help": "the folder to write to"},
        "years": {
            "type": year_range,
            "default": YEARS,
            "help": "such as 2000-2020, the default",
        },
        "rate": {"type": float, "default": RETURN_RATE, "help": "the share who return"},
        "month": {
            "type": int,
            "default": SNAPSHOT_STEP,
            "help": "the snapshot's month number",
        },
        "cap": {
            "type": int,
            "default": CAP_MONTHS,
            "help": "the longest stay, in months",
        },
        "drop-repeats": {
            "action": "store_true",
            "help": "count each record once, as last filed",
        },
        "date-format": {
            "action": "append",
            "help": "such as D.M.YYYY; repeat it to list several",
        },
        "strict-dates": {
            "action": "store_true",
            "help": "fail on a date in no listed format",
        },
        "published": {
            "required": True,
            "help": "the folder that runs were published to",
        },
        "output": {
            "help": "a new folder for the result; without it, the first rows are shown"
        },
    }
    file_options = ("input", "destination", "date-format", "strict-dates")
    model_options = (*file_options, "years", "rate", "month", "cap", "drop-repeats")
    key_value_kwargs = {
        "action": "append",
        "type": assignment,
        "default": [],
        "metavar": "KEY=VALUE",
    }

    def add_command(
        name: str, handler: Handler, *options: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(handler=handler)
        sub.add_argument("--conf", help="a Spark setting", **key_value_kwargs)
        for option in options:
            sub.add_argument(f"--{option}", **shared_options[option])
        return sub

    sub = add_command("publish", _publish, *model_options)
    sub.add_argument(
        "--tag", required=True, help="names the run; a rerun replaces its tables"
    )

    sub = add_command("check-run", _check_run, "published", "output")
    sub.add_argument("tag")

    sub = add_command("compare-runs", _compare_runs, "published", "output")
    sub.add_argument("before", help="the tag of the earlier run")
    sub.add_argument("after", help="the tag of the later run")

    sub = add_command("export", _export, *model_options)
    sub.add_argument(
        "--row-numbers", action="store_true", help="number the rows in a first column"
    )
    flag_kwargs = {"action": argparse.BooleanOptionalAction, "default": True}
    sub.add_argument(
        "--returns", help="whether released people return in the model", **flag_kwargs
    )
    sub.add_argument(
        "--save", help="whether to export, or only check and count", **flag_kwargs
    )

    sub = add_command("one-year", _export_year, *file_options)
    sub.add_argument(
        "--year", type=int, required=True, help="the year in the file's name"
    )
    sub.add_argument(
        "--rates-only", action="store_true", help="leave out the admissions"
    )

    sub = add_command("import-years", _import_years, *file_options, "years")
    sub.add_argument("--minimums", help="a CSV file with the header CRIME,MM")

    sub = add_command("import-snapshots", _import_snapshots, "input", "destination")
    sub.add_argument(
        "--prefix", default="total_population", help="as in <prefix><stamp>.csv"
    )

    sub = add_command("reshape-admissions", _reshape_admissions, "input", "destination")
    sub.add_argument(
        "--prefix", required=True, help="the files are named <prefix><stamp>.csv"
    )

    add_command("load-years", _load_years, *file_options)
    add_command("load-deliveries", _load_deliveries, "tables", "destination", "years")
    add_command("load-whole-files", _load_whole_files, "tables", "destination", "years")
    add_command("quarantine", _quarantine, "tables", "destination")
    add_command("merge", _merge, "tables", "destination")
    add_command("consolidate", _consolidate, "destination")
    add_command("backfill", _backfill, "tables", "destination", "month")
    add_command("refresh", _refresh, "tables", "destination")

    sub = add_command("restamp", _restamp, "tables", "destination")
    sub.add_argument(
        "--month", type=int, default=MODEL_START_STEP, help="the new month number"
    )

    sub = add_command("stream", _stream, "input", "destination")
    sub.add_argument("job", choices=STREAMS)
    sub.add_argument("--tables", help=shared_options["tables"]["help"])
    sub.add_argument(
        "--interval", help="such as '5 minutes'; without it, stop when caught up"
    )

    sub = add_command("query", _query, "tables", "output")
    sub.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    sub.add_argument(
        "--set", help="a parameter of the query, as listed below", **key_value_kwargs
    )
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "\n".join(map(_format_query_help, QUERIES))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected subcommand and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cohortflow").setLevel(logging.INFO)
    spark = build_session(dict(args.conf))
    try:
        args.handler(spark, args)
    except csv_files.BadInputError as exc:
        print(f"cohortflow: {exc}", file=sys.stderr)
        return 1
    return 0
