"""Command-line interface: `python -m regvault COMMAND ...`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from regvault.functions.metadata import DEFAULT_LANGUAGE
from regvault.plans.build import build_deliveries, read_outcomes
from regvault.plans.job_queue import QueueOptions, run_job_queue
from regvault.plans.mapping import Issuer
from regvault.plans.package_jobs import run_package_jobs
from regvault.plans.stores import StoreSnapshot
from regvault.plans.validation import ALL_KINDS, Scope
from regvault.queries import get_standalone_queries
from regvault.runtime.session import create_session
from regvault.sources.archives import list_packages, open_archive_files
from regvault.sources.output import Output
from regvault.sources.store_documents import find_unreadable_documents
from regvault.sources.store_folders import read_stores
from regvault.sources.tables import Tables
from regvault.sources.uploads import read_delivery_folder
from regvault.sources.vault import Vault
from regvault.streaming import inbox, ingest


def main(argv: Sequence[str] | None = None) -> None:
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("regvault").setLevel(logging.INFO)
    options.command(
        SparkSession.getActiveSession() or create_session(options.master), options
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="regvault")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable, source_help: str = "folder of input tables"
    ):
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("source", help=source_help)
        return subparser

    queue_parser = add_command("run-queue", _run_job_queue)
    build_parser = add_command("build", _build_deliveries)
    ingest_parser = add_command("ingest", _ingest_deliveries)
    for command_parser in (queue_parser, build_parser, ingest_parser):
        command_parser.add_argument("target", help="output folder")
        command_parser.add_argument(
            "--language", default=DEFAULT_LANGUAGE, help="of catalog entries"
        )
        mapping_group = command_parser.add_mutually_exclusive_group()
        mapping_group.add_argument(
            "--vault", help="keep the pseudonyms here, ready for the next run"
        )
        mapping_group.add_argument(
            "--issue",
            nargs=2,
            metavar=("SECRETS", "FOLDER"),
            help="give new identifiers pseudonyms from a Parquet table of secrets; keep them here",
        )
    queue_parser.add_argument(
        "--inbox", help="give imports without a delivery their tar package here"
    )
    upload_group = build_parser.add_mutually_exclusive_group()
    upload_group.add_argument(
        "--files", help="take deliveries from STORE/DATASET.json and .csv here"
    )
    upload_group.add_argument(
        "--archives",
        nargs=2,
        metavar=("FOLDER", "KEYS"),
        help="take deliveries from tar packages, given a Parquet table of the stores' private keys",
    )
    ingest_parser.add_argument(
        "--inbox", help="take deliveries from the tar packages that arrive here"
    )
    ingest_parser.add_argument(
        "--interval", help="keep running, with a batch every '5 seconds', say"
    )

    import_parser = add_command(
        "import-stores", _import_stores, "folder with one folder per store"
    )
    import_parser.add_argument("target", help="folder to write the tables to")

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=sorted(get_standalone_queries()), metavar="name"
    )
    query_parser.add_argument(
        "--state", help="an output folder of run-queue, to query the state in it"
    )
    query_parser.add_argument(
        "--output", help="output folder for a query that writes tables or files"
    )
    query_parser.add_argument(
        "--save", help="write the result to this new Parquet folder"
    )
    return parser


def _run_job_queue(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recover from the last stop and run all waiting jobs."""
    queue_options = QueueOptions(
        language=options.language, issuer=_load_issuer(spark, options)
    )
    if options.inbox:
        tables = Tables(spark, options.source)
        output = Output(spark, options.target)
        job_log_df = run_package_jobs(tables, output, queue_options, options.inbox)
    else:
        job_log_df = run_job_queue(spark, options.source, options.target, queue_options)
    _show_counts(job_log_df, "operation", "outcome")


def _build_deliveries(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate, pseudonymize and write deliveries, without staging them."""
    tables = Tables(spark, options.source)
    output = Output(spark, options.target)
    kinds = ALL_KINDS
    issuer = _load_issuer(spark, options)
    if options.archives:
        archive_dir, keys_path = options.archives
        tables = tables.having(store_keys=spark.read.parquet(keys_path))
        attempt = output.begin_afresh("build")
        intake = inbox.IntakeContext(tables, output, issuer, language=options.language)
        intake.build(open_archive_files(list_packages(spark, archive_dir)), attempt)
        attempt.commit()
        return _show_counts(inbox.packages(output), "outcome")
    if options.files:
        tables = tables.having(**read_delivery_folder(spark, options.files))
        kinds = ("plain", "metadata")
    build_deliveries(tables, output, Scope(kinds, language=options.language), issuer)
    _show_counts(read_outcomes(output), "kind", "status", "failed_step")


def _ingest_deliveries(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build deliveries as they arrive, resuming where the last run stopped."""
    tables = Tables(spark, options.source)
    output = Output(spark, options.target)
    scope = Scope(language=options.language)
    issuer = _load_issuer(spark, options)
    if options.inbox:
        intake = inbox.IntakeContext(tables, output, issuer, language=options.language)
        intake.watch_folder(options.inbox, options.interval).awaitTermination()
        return _show_counts(inbox.packages(output), "outcome")
    deliveries_df = tables.stream("deliveries")
    ingest.start(
        deliveries_df, tables, output, options.interval, scope, issuer
    ).awaitTermination()
    _show_counts(read_outcomes(output), "kind", "status", "failed_step")


def _import_stores(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn stores that are kept as files into tables, and count the unreadable documents."""
    tables = read_stores(spark, options.source)
    for name, df in tables.items():
        df.write.parquet(f"{options.target}/{name}.parquet")
    _show_counts(find_unreadable_documents(tables["store_files"], "true"), "store")


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the ready-made queries."""
    tables = Tables(spark, options.source)
    query = get_standalone_queries()[options.name]
    query_params = inspect.signature(query).parameters
    if options.output and "output_dir" not in query_params:
        raise SystemExit(
            f"{options.name} writes nothing; use --save to keep its result"
        )
    if options.state and "state_dir" not in query_params:
        tables = StoreSnapshot(tables, Output(spark, options.state)).as_tables()
    dir_args = {"output_dir": options.output, "state_dir": options.state}
    result_df = query(
        spark,
        tables,
        **{name: dir_args[name] for name in dir_args.keys() & query_params},
    )
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show()


def _load_issuer(spark: SparkSession, options: argparse.Namespace) -> Issuer | None:
    if not options.issue:
        return Issuer(Vault(Output(spark, options.vault))) if options.vault else None
    secrets_path, vault_dir = options.issue
    return Issuer.from_secrets(
        Output(spark, vault_dir), spark.read.parquet(secrets_path)
    )


def _show_counts(df: DataFrame, *columns: str) -> None:
    df.groupBy(*columns).count().orderBy(*columns).show(100, truncate=False)
