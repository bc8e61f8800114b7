"""Turn captured job-board pages into clean tables of job postings."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from boardsift.board import DEFAULT_BOARD, Board
from boardsift.catalog import QUERIES
from boardsift.learning import criteria, early_close, roles, volume, walls
from boardsift.market import distinct_counts
from boardsift.operators.documents import current_records
from boardsift.plans import (
    backfill,
    daily,
    ingest,
    main_table,
    posting_index,
    reports,
    retirement,
    uploads,
    versions,
)
from boardsift.schemas import TABLE_SCHEMAS
from boardsift.session import build_session
from boardsift.sources.documents import scan_uploads
from boardsift.sources.stored import StoredTable, read_stored_table
from boardsift.sources.tables import Tables, filter_by_run_dates, scan_captures
from boardsift.streaming import alerts, link_loads, postings, sessions, wall_rates
from boardsift.streaming.feed import Feed
from boardsift.streaming.uploads import stream_main_table

_MODELS = {
    "level": criteria.predict_level,
    "job_function": criteria.predict_job_function,
    "early_close": early_close.predict_early_close,
    "roles": roles.role_clusters,
    "volume": volume.forecast_keyword_volume,
}


def _table_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in TABLE_SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=PATH, with one of {', '.join(TABLE_SCHEMAS)}"
        )
    return name, path


def _board_file(path: str) -> Board:
    return Board.from_json(Path(path).read_text(encoding="utf-8"))


_OPTIONS = {
    "--data": dict(help="folder that holds the input tables as <table>.parquet"),
    "--input": dict(
        type=_table_path,
        action="append",
        default=[],
        metavar="TABLE=PATH",
        help="take one input from a stored table, Parquet files or JSON lines instead",
    ),
    "--output": dict(required=True, help="folder for the results"),
    "--source": dict(required=True, help="folder of delivered files"),
    "--documents": dict(
        help="read a tree of JSON documents instead of the table run_files"
    ),
    "--installation": dict(
        help="the documents are the flat folder of a daily run, whose installation this names"
    ),
    "--escaped-names": dict(
        action="store_true", help="the tree of documents was written by boardsift"
    ),
    "--store": dict(
        required=True,
        help="address of a store that the session's Hadoop settings reach",
    ),
    "--prefix": dict(
        default="results/daily", help="where in the store the documents go"
    ),
    "--history": dict(required=True, help="path of the stored table of past records"),
    "--keep-days": dict(
        type=int,
        default=3,
        help="keep the pages of runs up to this much older than the newest",
    ),
    "--rows-per-sheet": dict(type=int, default=500),
    "--grace-days": dict(
        type=int, default=0, help="wait this much longer for late records"
    ),
    "--table": dict(required=True, help="path of a stored table"),
    "--format": dict(choices=["parquet", "json"], default="parquet"),
    "--dates": dict(type=date.fromisoformat, nargs="+", help="only these run dates"),
    "--keywords": dict(nargs="+", help="only these keywords"),
    "--board": dict(
        type=_board_file, default=DEFAULT_BOARD, help="JSON profile of the job board"
    ),
    "--widen": dict(
        action="store_true", help="ask only for each selector's leading class"
    ),
    "--keep-empty": dict(action="store_true", help="do not drop empty rows"),
    "--keep-reposts": dict(action="store_true", help="do not drop reposts"),
    "--batch": dict(
        default="", help="a name for this batch; it is skipped if already merged"
    ),
    "--checkpoint": dict(required=True, help="folder that keeps the stream's progress"),
    "--max-files": dict(type=int, help="the most files in one micro-batch"),
    "--every": dict(
        help="keep running, and look for files at this interval, such as '1 minute'"
    ),
    "--save": dict(
        help="write the rows as plain files to this new folder instead of showing some"
    ),
    "--save-as": dict(choices=["parquet", "json", "csv"], default="parquet"),
    "model": dict(choices=[*_MODELS, "walls"]),
    "name": dict(choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)),
    "folder": dict(help="folder that holds the input tables as <table>.parquet"),
}
_JOB_OPTIONS = "--data --input --output"
_DATE_OPTIONS = f"{_JOB_OPTIONS} --dates --board"
_RUN_OPTIONS = f"{_DATE_OPTIONS} --keywords"
_NAMING_OPTIONS = "--installation --escaped-names"
_DOCUMENT_OPTIONS = f"--documents {_NAMING_OPTIONS}"
_MERGE_OPTIONS = f"{_JOB_OPTIONS} --dates --batch"
_STREAM_OPTIONS = "--source --format --checkpoint --max-files --every --output"

Command = Callable[[Tables, Namespace], None]
_COMMANDS: dict[str, tuple[Command, str]] = {}


def _register_command(options: str) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand named after it, using its docstring as help text."""

    def register(handler: Command) -> Command:
        _COMMANDS[handler.__name__.strip("_").replace("_", "-")] = handler, options
        return handler

    return register


def _build_collection(tables: Tables, args: Namespace) -> daily.Collection:
    return daily.Collection(
        tables.searches, tables.captures, args.dates, args.keywords, args.board
    )


def _read_uploads(tables: Tables, args: Namespace) -> DataFrame:
    if not args.documents:
        return tables.run_files
    return scan_uploads(
        tables.spark, args.documents, args.escaped_names, args.installation
    )


def _read_records(tables: Tables, args: Namespace) -> DataFrame:
    return filter_by_run_dates(tables.past_postings, args.dates)


def _run_streaming_job(
    job: Callable[..., list[StreamingQuery]], tables: Tables, args: Namespace, **kwargs
) -> None:
    feed = Feed(
        tables.spark,
        args.source,
        args.checkpoint,
        args.format,
        args.max_files,
        args.every,
    )
    active_queries = job(feed, output=args.output, **kwargs)
    # Poll the queries round-robin so that a failure in any of them terminates the command.
    while active_queries := [
        query for query in active_queries if not query.awaitTermination(5)
    ]:
        pass


def _show_or_save(df: DataFrame, args: Namespace) -> None:
    if args.save:
        csv_options = {
            "escape": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        df.write.save(args.save, args.save_as, header=True, **csv_options)
    else:
        df.show(truncate=40)


@_register_command("--source --format --output")
def _ingest(tables: Tables, args: Namespace) -> None:
    """Ingest capture files into the capture table and quarantine invalid records."""
    ingest.ingest_captures(
        scan_captures(tables.spark, args.source, args.format), args.output
    )


@_register_command(_DATE_OPTIONS)
def _daily_run(tables: Tables, args: Namespace) -> None:
    """Publish one JSON document per run, along with failures and a summary message."""
    daily.publish_documents(
        _build_collection(tables, args), tables.run_log, args.output
    )


@_register_command(f"{_RUN_OPTIONS} --format")
def _store_postings(tables: Tables, args: Namespace) -> None:
    """Store the raw postings of each run in a table."""
    daily.store_postings(_build_collection(tables, args), args.output, args.format)


@_register_command(_DATE_OPTIONS)
def _summarize(tables: Tables, args: Namespace) -> None:
    """Write only the summary message for each date."""
    daily.summarize(_build_collection(tables, args), tables.run_log, args.output)


@_register_command(f"{_RUN_OPTIONS} --keep-empty --keep-reposts")
def _report_captures(tables: Tables, args: Namespace) -> None:
    """Build a cleaned, sorted report for each run from captured pages."""
    collection = _build_collection(tables, args)
    reports.write_run_reports(
        collection, args.output, not args.keep_empty, not args.keep_reposts
    )


@_register_command(f"{_RUN_OPTIONS} {_DOCUMENT_OPTIONS}")
def _new_postings(tables: Tables, args: Namespace) -> None:
    """List the previously unseen postings in each run."""
    history = [tables.past_postings, current_records(_read_uploads(tables, args))]
    daily.store_new_postings(_build_collection(tables, args), history, args.output)


@_register_command(_RUN_OPTIONS)
def _fetch_queue(tables: Tables, args: Namespace) -> None:
    """List the links that the collector still needs to fetch."""
    daily.queue_missing_pages(_build_collection(tables, args), args.output)


@_register_command("--data --input --table --dates --board --widen")
def _backfill(tables: Tables, args: Namespace) -> None:
    """Backfill stored postings by reparsing their pages with different selectors."""
    board = args.board.widened() if args.widen else args.board
    updated_df = backfill.backfill_postings(
        filter_by_run_dates(tables.captures, args.dates), args.table, board
    )
    print(f"Updated {updated_df.count()} postings.")


@_register_command(f"{_JOB_OPTIONS} {_DOCUMENT_OPTIONS}")
def _audit_documents(tables: Tables, args: Namespace) -> None:
    """Validate every uploaded result document."""
    audit_df = uploads.audit_documents(_read_uploads(tables, args), args.output)
    StoredTable(tables.spark, f"{args.output}/upload_audit").overwrite(audit_df)


@_register_command(f"--source {_NAMING_OPTIONS} --output")
def _load_documents(tables: Tables, args: Namespace) -> None:
    """Load a directory tree of JSON result documents into a table of records."""
    naming_options = {"escaped": args.escaped_names, "installation": args.installation}
    uploads.load_documents(tables.spark, args.source, args.output, **naming_options)


@_register_command(f"{_JOB_OPTIONS} {_DOCUMENT_OPTIONS} --keep-empty --keep-reposts")
def _report_documents(tables: Tables, args: Namespace) -> None:
    """Build a cleaned, sorted report for each result document."""
    documents_df = _read_uploads(tables, args)
    reports.write_document_reports(
        documents_df, args.output, not args.keep_empty, not args.keep_reposts
    )


@_register_command(f"{_JOB_OPTIONS} {_DOCUMENT_OPTIONS}")
def _apply_uploads(tables: Tables, args: Namespace) -> None:
    """Apply each valid upload to the run results table, overwriting the corresponding run."""
    uploads.apply_uploads(_read_uploads(tables, args), args.output)


@_register_command(f"{_JOB_OPTIONS} --dates")
def _export_documents(tables: Tables, args: Namespace) -> None:
    """Export stored records as one JSON document per run."""
    print(
        f"Wrote {uploads.export_documents(_read_records(tables, args), args.output)} documents."
    )


@_register_command(f"{_JOB_OPTIONS} {_DOCUMENT_OPTIONS} --store --prefix")
def _upload_documents(tables: Tables, args: Namespace) -> None:
    """Upload valid result documents to a store under the given prefix."""
    print(
        f"Put {uploads.put_documents(_read_uploads(tables, args), args.store, args.prefix, args.output)} documents."
    )


@_register_command("--table --output --rows-per-sheet")
def _export_sheets(tables: Tables, args: Namespace) -> None:
    """Export a main table as sorted CSV sheets and print the output directory."""
    print(
        main_table.export_sheets(
            read_stored_table(tables.spark, args.table),
            args.output,
            args.rows_per_sheet,
        )
    )


@_register_command("--data --input --table --history --keep-days --board")
def _retire_captures(tables: Tables, args: Namespace) -> None:
    """Archive old runs from a capture table to the history table and print the unused directories."""
    capture_table, history_table = (
        StoredTable.open(tables.spark, path) for path in (args.table, args.history)
    )
    retirement.retire_captures(
        capture_table, history_table, tables.searches, args.keep_days, args.board
    )
    print(*capture_table.unused_folders(), sep="\n")


@_register_command(_MERGE_OPTIONS)
def _merge_runs(tables: Tables, args: Namespace) -> None:
    """Merge stored records into the main table of advertisements."""
    main_table.merge_batch(_read_records(tables, args), args.output, args.batch)


@_register_command(_MERGE_OPTIONS)
def _upsert_index(tables: Tables, args: Namespace) -> None:
    """Upsert stored records into the job ID index."""
    posting_index.upsert_batch(_read_records(tables, args), args.output, args.batch)


@_register_command(_MERGE_OPTIONS)
def _merge_versions(tables: Tables, args: Namespace) -> None:
    """Merge stored records into the posting version history."""
    versions.merge_versions(_read_records(tables, args), args.output, args.batch)


@_register_command(_JOB_OPTIONS)
def _merge_sheets(tables: Tables, args: Namespace) -> None:
    """Merge all spreadsheets into one sorted table."""
    main_table.merge_sheets(tables.sheet_rows, args.output)


@_register_command(f"{_JOB_OPTIONS} {_DOCUMENT_OPTIONS} --board")
def _rebuild_main_table(tables: Tables, args: Namespace) -> None:
    """Rebuild the main table from spreadsheets, past postings, uploaded documents and captures."""
    collection = daily.Collection(tables.searches, tables.captures, board=args.board)
    main_table.rebuild_main_table(
        tables.sheet_rows,
        tables.past_postings,
        _read_uploads(tables, args),
        collection,
        args.output,
    )


@_register_command(f"{_JOB_OPTIONS} --dates")
def _sketch_runs(tables: Tables, args: Namespace) -> None:
    """Store a sketch of each run's job IDs, for counting distinct postings over any period."""
    distinct_counts.store_sketches(_read_records(tables, args), args.output)


@_register_command(f"model {_JOB_OPTIONS} --board")
def _train(tables: Tables, args: Namespace) -> None:
    """Train a model and save it along with its metrics and predictions."""
    if args.model == "walls":
        predictions_df = walls.detect_unknown_walls(
            tables.captures, args.output, args.board
        )
    else:
        predictions_df = _MODELS[args.model](tables.past_postings, args.output)
    StoredTable(tables.spark, f"{args.output}/{args.model}_answers").overwrite(
        predictions_df
    )


@_register_command(f"{_STREAM_OPTIONS} --data --input --board")
def _stream_postings(tables: Tables, args: Namespace) -> None:
    """Update the raw postings as captures arrive."""
    _run_streaming_job(
        postings.stream_postings,
        tables,
        args,
        searches=tables.searches,
        board=args.board,
    )


@_register_command(_STREAM_OPTIONS)
def _stream_main_table(tables: Tables, args: Namespace) -> None:
    """Update the main table as result documents are uploaded."""
    _run_streaming_job(stream_main_table, tables, args)


@_register_command(f"{_STREAM_OPTIONS} --data --input --board")
def _stream_alerts(tables: Tables, args: Namespace) -> None:
    """Emit one alert per keyword for each job ID not in that keyword's history."""
    history_df = tables.past_postings
    _run_streaming_job(
        alerts.stream_new_posting_alerts,
        tables,
        args,
        history=history_df,
        board=args.board,
    )


@_register_command(f"{_STREAM_OPTIONS} --grace-days")
def _stream_closings(tables: Tables, args: Namespace) -> None:
    """Report a posting as closed once it has been absent from all search results for three days."""
    _run_streaming_job(
        alerts.stream_closed_postings, tables, args, grace_days=args.grace_days
    )


@_register_command(f"{_STREAM_OPTIONS} --board")
def _stream_wall_rates(tables: Tables, args: Namespace) -> None:
    """Monitor the fraction of page loads that hit a sign-in wall."""
    _run_streaming_job(wall_rates.stream_wall_rates, tables, args, board=args.board)


@_register_command(f"{_STREAM_OPTIONS} --board")
def _stream_link_loads(tables: Tables, args: Namespace) -> None:
    """Join links from incoming search pages to their detail page loads."""
    _run_streaming_job(link_loads.stream_link_loads, tables, args, board=args.board)


@_register_command(_STREAM_OPTIONS)
def _stream_sessions(tables: Tables, args: Namespace) -> None:
    """Sessionize page loads to track each run's progress."""
    _run_streaming_job(sessions.stream_load_sessions, tables, args)


@_register_command("name folder --save --save-as")
def _query(tables: Tables, args: Namespace) -> None:
    """Run a built-in query on a directory of input tables."""
    _show_or_save(QUERIES[args.name](tables.spark, args.folder), args)


@_register_command("--table --save --save-as")
def _show(tables: Tables, args: Namespace) -> None:
    """Show or export the current rows of a stored table."""
    _show_or_save(read_stored_table(tables.spark, args.table), args)


@_register_command("--table")
def _compact(tables: Tables, args: Namespace) -> None:
    """Compact a stored table and print its unused directories."""
    print(*StoredTable.open(tables.spark, args.table).compact(), sep="\n")


@_register_command("--table")
def _unused(tables: Tables, args: Namespace) -> None:
    """Print a stored table's unused directories. Run only when no job is writing to the table."""
    print(*StoredTable.open(tables.spark, args.table).unused_folders(), sep="\n")


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run a subcommand, creating a SparkSession if none is provided."""
    parser = argparse.ArgumentParser(prog="boardsift", description=__doc__)
    parser.set_defaults(data=None, input=[], keywords=None)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(arguments)
    args.run(Tables(spark or build_session(), args.data, **dict(args.input)), args)
