"""Back up, restore and analyse the libraries of a fleet of clusters."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetsnap.audit.log import AuditLog
from fleetsnap.backup.export import (
    COPY_FAILED,
    MANIFEST_FAILED,
    Export,
    backfill_clusters,
    export_clusters,
)
from fleetsnap.backup.incremental import FAILURES_SCHEMA, export_changes
from fleetsnap.backup.landed import export_landed
from fleetsnap.backup.repair import resume_exports
from fleetsnap.backup.storage import PrunedTree, prune
from fleetsnap.backup.verify import check_integrity
from fleetsnap.catalog import STREAMS, discover_queries
from fleetsnap.restore.jobs import submit_install_lists, restore_backups
from fleetsnap.restore.outbox import Outbox
from fleetsnap.restore.requests import build_install_request, build_restore_request
from fleetsnap.session import build_session
from fleetsnap.sources.file_stores import FileTree, MountedFileStore
from fleetsnap.sources.manifests import read_manifests, explode_manifest_entries
from fleetsnap.sources.reuse_index import ReuseIndex
from fleetsnap.sources.status_documents import read_landed_documents
from fleetsnap.sources.stored_tables import Table
from fleetsnap.sources.tables import Tables
from fleetsnap.streaming.jobs import StreamJob
from fleetsnap.streaming.progress_log import ProgressLog
from fleetsnap.workspace import checkpoint


def _open_audit_log(
    spark: SparkSession, args: Namespace, date_column: str
) -> AuditLog | None:
    return (
        AuditLog(spark, args.log_table, date_column, args.log_format)
        if args.log_table
        else None
    )


def _require_existing(tree: FileTree, description: str) -> FileTree:
    """Exit if the tree does not exist, so that a mistyped location is not treated as a valid empty folder."""
    if not tree.exists():
        raise SystemExit(f"found no {description} at {tree.location}")
    return tree


def _open_existing_tree(spark: SparkSession, args: Namespace) -> FileTree:
    return _require_existing(
        FileTree(spark, args.tree, args.root, link_copies=args.link_copies),
        "backup tree",
    )


def _open_reuse_index(spark: SparkSession, args: Namespace) -> ReuseIndex | None:
    return ReuseIndex(spark, args.index) if args.index else None


def _report_export_results(export: Export, args: Namespace) -> DataFrame:
    """Print an export summary, record the failed write count for the exit status, and return the unsaved items."""
    problems_df = checkpoint(export.problems())
    problem_counts = dict(problems_df.groupBy("problem").count().collect())
    n_manifests, n_files = (
        results_df.filter("error IS NULL").count()
        for results_df in (export.manifests, export.copies)
    )
    problem_summaries = (
        f"{count} {problem}" for problem, count in sorted(problem_counts.items())
    )
    print(
        f"saved {n_manifests} manifests and {n_files} files",
        *problem_summaries,
        sep="; ",
    )
    args.n_failed = problem_counts.get(COPY_FAILED, 0) + problem_counts.get(
        MANIFEST_FAILED, 0
    )
    return problems_df


def _cmd_export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save a day's library lists and files into the backup tree; prints what could not be saved."""
    tables = Tables(spark, args.tables)
    tree = FileTree(spark, args.tree, args.root, link_copies=args.link_copies)
    inputs = (
        tables.read("clusters"),
        tables.read("status_docs"),
        MountedFileStore(dict(args.mount)),
        tree,
    )
    run_export = (
        backfill_clusters
        if args.backfill
        else partial(export_clusters, run_date=args.date)
    )
    return _report_export_results(
        run_export(
            *inputs, names=args.cluster, log=_open_audit_log(spark, args, "export_date")
        ),
        args,
    )


def _cmd_export_landed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save a day's backup straight from landed JSON files, each document whole; prints what could not be saved."""
    export = export_landed(
        _require_existing(FileTree(spark, args.listings), "landed listings"),
        _require_existing(FileTree(spark, args.documents), "landed documents"),
        MountedFileStore(dict(args.mount)),
        FileTree(spark, args.tree, args.root, link_copies=args.link_copies),
        args.quarantine,
        args.date,
        _open_audit_log(spark, args, "export_date"),
        named_in_order=args.named_in_order,
    )
    return _report_export_results(export, args)


def _cmd_export_changes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save every cluster's latest list, copying only the files that changed since its previous backup."""
    tables = Tables(spark, args.tables)
    tree = FileTree(spark, args.tree, args.root, link_copies=args.link_copies)
    source_store = MountedFileStore(dict(args.mount))
    reuse_index = _open_reuse_index(spark, args)
    clusters_df = tables.read("clusters")
    documents_df = tables.read("status_docs")
    failures_table = Table(spark, args.failures, FAILURES_SCHEMA)
    n_prior_failures = failures_table.read().count()
    files_df = export_changes(
        clusters_df, documents_df, source_store, tree, tree, reuse_index, args.failures
    )
    args.n_failed = failures_table.read().count() - n_prior_failures
    return files_df


def _cmd_load_documents(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read landed JSON status documents into the schema of the status_docs table."""
    return read_landed_documents(
        spark, args.documents, args.quarantine, args.one_per_file
    )


def _cmd_list_saved(spark: SparkSession, args: Namespace) -> DataFrame:
    """List every library that the tree's manifests hold."""
    return explode_manifest_entries(read_manifests(_open_existing_tree(spark, args)))


def _cmd_prune(spark: SparkSession, args: Namespace) -> DataFrame:
    """Record which folders the retention rule deletes; prints their files, for the store's own tools to remove."""
    tree = PrunedTree(spark, _open_existing_tree(spark, args), args.journal)
    prune(
        tree,
        Tables(spark, args.tables).read("restore_requests"),
        args.recent_days,
        _open_reuse_index(spark, args),
    )
    return tree.expired_files()


def _cmd_check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Verify the backup tree against its manifests and the source files."""
    return check_integrity(
        _open_existing_tree(spark, args),
        MountedFileStore(dict(args.mount)),
        _open_reuse_index(spark, args),
    )


def _cmd_resume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the files that the tree's manifests promise but it lacks."""
    source_store = MountedFileStore(dict(args.mount))
    return resume_exports(
        _open_existing_tree(spark, args),
        source_store,
        args.quarantine,
        _open_reuse_index(spark, args),
    )


def _cmd_restore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Submit the restore_requests table, or one restore, to the outbox."""
    tables = Tables(spark, args.tables)
    requests_df = (
        build_restore_request(spark, int(args.one[0]), *args.one[1:])
        if args.one
        else tables.read("restore_requests")
    )
    return restore_backups(
        requests_df,
        tables.read("clusters"),
        _open_existing_tree(spark, args),
        Outbox(spark, args.outbox),
        _open_audit_log(spark, args, "import_date"),
        tables.read("install_polls") if args.log_progress else None,
        args.verify or bool(args.index),
        _open_reuse_index(spark, args),
    )


def _cmd_install(spark: SparkSession, args: Namespace) -> DataFrame:
    """Submit the library_specs table, or one hand-written list, to the outbox."""
    tables = Tables(spark, args.tables)
    if args.one:
        specs_df = build_install_request(
            spark, int(args.one[0]), args.one[1], args.spec
        )
    else:
        specs_df = tables.read("library_specs")
    polls_df = tables.read("install_polls") if args.log_progress else None
    audit_log = _open_audit_log(spark, args, "import_date")
    return submit_install_lists(
        specs_df,
        tables.read("clusters"),
        Outbox(spark, args.outbox),
        audit_log,
        polls_df,
    )


def _run_stream_job(job: StreamJob, args: Namespace) -> DataFrame:
    if not args.every:
        return job.catch_up()
    job.start(processingTime=args.every).awaitTermination()
    return job.read()


def _cmd_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job from where it last stopped."""
    return _run_stream_job(
        STREAMS[args.name](Tables(spark, args.tables), args.state), args
    )


def _cmd_follow(spark: SparkSession, args: Namespace) -> DataFrame:
    """Log the progress of the outbox's requests as their polls arrive, until each is done."""
    polls_df = Tables(spark, args.tables).stream("install_polls")
    audit_log = _open_audit_log(spark, args, "import_date")
    return _run_stream_job(
        ProgressLog(polls_df, Outbox(spark, args.outbox), audit_log, args.state), args
    )


def _cmd_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query."""
    return discover_queries()[args.name](spark, args.tables)


def _parse_mount(text: str) -> tuple[str, str]:
    prefix, location = text.split("=", 1)
    return prefix, location


def _build_parser() -> ArgumentParser:
    output, tables, tree, mounts, log, outbox, landed, state = (
        ArgumentParser(add_help=False) for _ in range(8)
    )
    output.add_argument(
        "--output",
        help="write the whole result here as Parquet instead of printing its first rows",
    )
    tables.add_argument("--tables", required=True, help="folder with the input tables")
    tree.add_argument("--tree", required=True, help="location of the backup tree")
    tree.add_argument(
        "--root", help="path under which the clusters see the tree, if not its location"
    )
    tree.add_argument(
        "--no-links",
        dest="link_copies",
        action="store_false",
        help="store every copy apart, without hard links",
    )
    mounts.add_argument(
        "--mount",
        type=_parse_mount,
        action="append",
        default=[],
        metavar="PREFIX=LOCATION",
        help="where such URIs are found",
    )
    log.add_argument(
        "--log-table",
        help="path or catalog name of the audit table; without it nothing is logged",
    )
    log.add_argument(
        "--log-format", default="parquet", help="table format of the audit table"
    )
    outbox.add_argument(
        "--outbox", required=True, help="folder that receives the install requests"
    )
    outbox.add_argument(
        "--log-progress",
        action="store_true",
        help="also log the counts found in install_polls",
    )
    landed.add_argument(
        "--documents", required=True, help="folder with the landed status documents"
    )
    landed.add_argument(
        "--quarantine", required=True, help="table that receives what cannot be parsed"
    )
    state.add_argument(
        "--state", required=True, help="folder for the job's checkpoint and tables"
    )
    state.add_argument(
        "--every", metavar="INTERVAL", help='keep running, e.g. every "10 seconds"'
    )

    parser = ArgumentParser(prog="fleetsnap", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=[*parents, output],
        )
        subparser.set_defaults(run=handler, n_failed=0)
        return subparser

    export_parser = add_command("export", _cmd_export, tables, tree, mounts, log)
    date_group = export_parser.add_mutually_exclusive_group()
    date_group.add_argument(
        "--date", type=date.fromisoformat, help="day to save; by default today in UTC"
    )
    date_group.add_argument(
        "--backfill", action="store_true", help="add what earlier days lack as well"
    )
    export_parser.add_argument(
        "--cluster",
        action="append",
        metavar="NAME",
        help="cluster to save; by default all",
    )

    export_landed_parser = add_command(
        "export-landed", _cmd_export_landed, landed, tree, mounts, log
    )
    export_landed_parser.add_argument(
        "--listings",
        required=True,
        help="folder with the landed pages of the cluster list",
    )
    export_landed_parser.add_argument(
        "--date", type=date.fromisoformat, help="day to save; by default today in UTC"
    )
    export_landed_parser.add_argument(
        "--named-in-order",
        action="store_true",
        help="order the files by path, not by time",
    )

    load_parser = add_command("load-documents", _cmd_load_documents, landed)
    load_parser.add_argument(
        "--one-per-file",
        action="store_true",
        help="each file is one document, not one per line",
    )

    add_command("list-saved", _cmd_list_saved, tree)

    prune_parser = add_command("prune", _cmd_prune, tables, tree)
    prune_parser.add_argument(
        "--journal", required=True, help="table that records the decisions"
    )
    prune_parser.add_argument(
        "--recent-days",
        type=int,
        default=7,
        help="keep folders this close to the newest",
    )
    prune_parser.add_argument(
        "--index", help="the index of the tree's incremental backups"
    )

    export_changes_parser = add_command(
        "export-changes", _cmd_export_changes, tables, tree, mounts
    )
    export_changes_parser.add_argument(
        "--index", required=True, help="table that records where unchanged files lie"
    )
    export_changes_parser.add_argument(
        "--failures",
        required=True,
        help="table that receives files that could not be saved",
    )

    check_parser = add_command("check", _cmd_check, tree, mounts)
    check_parser.add_argument(
        "--index", help="the index of the tree's incremental backups"
    )

    resume_parser = add_command("resume", _cmd_resume, tree, mounts)
    resume_parser.add_argument(
        "--quarantine", required=True, help="table that receives corrupt manifests"
    )
    resume_parser.add_argument(
        "--index", help="the index of the tree's incremental backups"
    )

    restore_parser = add_command("restore", _cmd_restore, tables, tree, outbox, log)
    restore_parser.add_argument(
        "--one",
        nargs=4,
        metavar=("ID", "SOURCE", "TARGET", "DATE"),
        help="submit just this restore",
    )
    restore_parser.add_argument(
        "--verify",
        action="store_true",
        help="leave out files that are not in the backup",
    )
    restore_parser.add_argument(
        "--index", help="the index of an incremental backup; implies --verify"
    )

    install_parser = add_command("install", _cmd_install, tables, outbox, log)
    install_parser.add_argument(
        "--one",
        nargs=2,
        metavar=("ID", "TARGET"),
        help="submit just the list given by --spec",
    )
    install_parser.add_argument(
        "--spec",
        action="append",
        default=[],
        metavar="JSON",
        help='such as {"pypi": "name==1.2"}',
    )

    add_command("stream", _cmd_stream, tables, state).add_argument(
        "name", choices=STREAMS
    )

    follow_parser = add_command("follow", _cmd_follow, tables, state, log)
    follow_parser.add_argument(
        "--outbox", required=True, help="folder with the submitted requests"
    )

    query_parser = add_command("query", _cmd_query, tables)
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.run is _cmd_install and bool(args.one) != bool(args.spec):
        parser.error("--one and --spec go together")
    if args.run is _cmd_follow and not args.log_table:
        parser.error("follow needs --log-table")
    result_df = args.run(SparkSession.getActiveSession() or build_session(), args)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=80)
    if args.n_failed:
        raise SystemExit(f"{args.n_failed} files could not be saved")
