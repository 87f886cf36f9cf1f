"""Command-line interface: ``python -m rollbook COMMAND --help``.

Each command's options are generated from its function's signature, so the two stay in sync.
"""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook import plans, schemas
from rollbook.jobs import (
    dedup,
    deliveries,
    details,
    exports,
    index,
    ingest,
    maintenance,
    publication,
    registry,
    review,
)
from rollbook.jobs.result import JobResult, finish_job
from rollbook.runtime import build_session
from rollbook.site import Site
from rollbook.sources.store import publish_tables
from rollbook.streaming import changes, health, licenses, profiles
from rollbook.streaming import index as index_stream
from rollbook.streaming.batches import FILES_PER_BATCH, read_file_stream


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in ``rollbook.plans`` that take ``(spark, data_dir)`` and optionally ``site``."""
    modules = (
        importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(plans.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and {*inspect.signature(function).parameters} - {"site"}
        == {"spark", "data_dir"}
    }


def query(
    spark: SparkSession, name: str, data_dir: str, output: str, site: Site | None = None
) -> JobResult:
    """Run a named query on a directory of tables and write the result as Parquet under that name."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(
            f"Unknown query {name}; choose from {', '.join(sorted(queries))}"
        )
    site_queries = sorted(
        query_name
        for query_name in queries
        if "site" in inspect.signature(queries[query_name]).parameters
    )
    if site and name not in site_queries:
        raise ValueError(
            f"{name} takes no site; the queries that do are {', '.join(site_queries)}"
        )
    result = queries[name](spark, data_dir, **({"site": site} if site else {}))
    return finish_job(name, *publish_tables(output, **{name: result}))


JOBS = (
    registry.build_registry,
    publication.publish_exports,
    review.audit_registry,
    review.plan_detail_pass,
    ingest.load_responses,
    ingest.ingest_stored_responses,
    index.index_one_letter,
    index.index_all_letters,
    index.index_with_repair,
    index.monthly_update,
    index.update_shared_snapshot,
    dedup.validate_index,
    dedup.merge_and_dedupe,
    dedup.dedup_keep_first,
    dedup.duplicate_review,
    deliveries.check_feed_headers,
    deliveries.merge_feed_files,
    deliveries.rejected_feed_records,
    details.enrich_with_details,
    details.route_dead_letters,
    details.retry_dead_letters,
    details.map_profile_columns,
    maintenance.upsert_snapshot,
    maintenance.upsert_sightings,
    maintenance.track_profile_changes,
    maintenance.refresh_profiles,
    maintenance.profile_versions,
    maintenance.affiliation_history,
    maintenance.run_summary,
    exports.export_details_csv,
    exports.append_index_csv,
    exports.append_details_jsonl,
    query,
)

# Maps each streaming job to the schema of its input files.
STREAMS = {
    index_stream.stream_index_snapshot: schemas.LISTING_CAPTURES,
    index_stream.stream_crawl_exports: schemas.LISTING_CAPTURES,
    profiles.stream_profiles_once: schemas.DETAIL_CAPTURES,
    licenses.stream_new_licenses: schemas.INDEX_AZ,
    health.stream_failure_rates: schemas.DETAIL_CAPTURES,
    health.stream_crawl_sessions: schemas.LISTING_CAPTURES,
    changes.stream_profile_changes: schemas.DETAIL_RECORDS,
}

OPTION_HELP = {
    "output": "folder that holds the job's tables and, for a later run, its progress",
    "captures": "table of captured pages",
    "listing_captures": "table of captured listing pages",
    "detail_captures": "table of captured profile pages",
    "index": "raw index",
    "index_a": "raw index of the letter-A crawl",
    "index_az": "raw index of the A-Z crawl",
    "feed_files": "table of delivered CSV files",
    "worklist": "records that need a profile",
    "details": "detail records",
    "done_keys": "keys that were handled elsewhere",
    "listing_responses": "folder of stored listing responses, as JSON Lines",
    "detail_responses": "folder of stored profile responses, as JSON Lines",
    "retry": "also look failed keys up again, and take an earlier success that has come late",
    "snapshot": "snapshot to update in place, which several index jobs may share",
    "stored_snapshot": "what a snapshot that does not exist yet starts from; it is only read",
    "stop_at": "LETTER or LETTER:PAGE at which to stop, leaving the rest for a later run",
    "compress": "write the CSV files gzipped",
    "every": 'keep running and look for new files at this interval, such as "1 minute"',
    "name": "a function of rollbook.plans",
    "data_dir": "folder of NAME.parquet tables",
    "site": "JSON file of settings for another register",
}


def _site(path: str) -> Site:
    try:
        return Site.from_json(path)
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(error) from error


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    if job in STREAMS:
        subparser.add_argument(
            "--arrivals", required=True, help="folder in which Parquet files arrive"
        )
        subparser.add_argument(
            "--files-per-batch",
            type=int,
            default=FILES_PER_BATCH,
            help="most files in one batch",
        )
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        # Keyword-only parameters take objects that can only be passed in by another job.
        if parameter.kind is parameter.KEYWORD_ONLY:
            continue
        kwargs = (
            {"action": "store_true"}
            if parameter.default is False
            else {"type": _site if name == "site" else str}
        )
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            **kwargs,
            required=parameter.default is parameter.empty,
            default=parameter.default,
            help=OPTION_HELP[name],
        )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rollbook", description="Turn captured register pages into clean tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in (*JOBS, *STREAMS):
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def _run_job(job: Callable, **options) -> dict:
    spark = SparkSession.getActiveSession() or build_session()
    if job in STREAMS:
        stream = read_file_stream(
            spark, options.pop("arrivals"), STREAMS[job], options.pop("files_per_batch")
        )
        return {"rows": job(stream, **options).count()}
    return job(spark, **options).report


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its report as a line of JSON."""
    options = vars(_parser().parse_args(argv))
    logging.basicConfig()
    logging.getLogger("rollbook").setLevel(logging.INFO)
    try:
        print(json.dumps(_run_job(**options)))
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"rollbook: error: {error}") from error
