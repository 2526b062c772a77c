"""The command line: one subcommand per job."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from typing import Any

from pyspark.sql import DataFrame

from playloom.config import DatasetParams, Run
from playloom.plans import features as feature_tables
from playloom.plans import history, metadata, monitoring, training, validation
from playloom.plans.dataset import DatasetVersion, build_dataset
from playloom.plans.entities import entity_catalog, ingest_entities, refresh_catalog
from playloom.plans.exports import export_vocabularies
from playloom.plans.feedback_batches import compact_batches
from playloom.plans.ingest import run_ingest
from playloom.plans.raw_files import load_session_chunks
from playloom.plans.serving import VocabularyStore
from playloom.plans.stages import STAGES, StageFailed, run_stages
from playloom.queries.index import discover_queries
from playloom.session import build_session
from playloom.sources.archives import safe_name
from playloom.sources.catalog_tables import read_catalog_table
from playloom.sources.location import Location
from playloom.sources.objects import read_objects
from playloom.sources.tables import OBJECT_STORES, SCHEMAS, read_table
from playloom.streaming.feedback_log import EVENTS_PER_FILE, FeedbackLogJob
from playloom.streaming.intake import SessionIntakeJob
from playloom.streaming.model_inputs import ModelInputsJob
from playloom.streaming.monitoring import FeedbackStatsJob, HourlyDriftJob
from playloom.streaming.runtime import read_parquet_stream
from playloom.streaming.session_state import OnlineFeaturesJob, SessionStateJob
from playloom.streaming.visits import IdleSessionsJob

logger = logging.getLogger(__name__)

EXIT_ALERT, EXIT_FAILED = 1, 2

CliOptions = argparse.Namespace
JobSummary = dict[str, Any]

# Per streaming job: the table whose columns its input files have, and how to make the job.
_STREAMING_JOBS: dict[str, tuple[str, Callable[[CliOptions, Location], Any]]] = {
    "feedback-log": (
        "feedback_posts",
        lambda options, root: FeedbackLogJob(root, options.events_per_file),
    ),
    "online-features": (
        "feedback_posts",
        lambda options, root: OnlineFeaturesJob(root),
    ),
    "session-state": ("feedback_log", lambda options, root: SessionStateJob(root)),
    "feedback-stats": ("feedback_log", lambda options, root: FeedbackStatsJob(root)),
    "idle-sessions": ("feedback_log", lambda options, root: IdleSessionsJob(root)),
    "hourly-drift": (
        "feedback_log",
        lambda options, root: HourlyDriftJob(
            root, _open_dataset_version(options, root).baseline
        ),
    ),
    "model-inputs": (
        "rec_requests",
        lambda options, root: ModelInputsJob(root, SessionStateJob(root).sessions),
    ),
    "session-intake": ("raw_sessions", lambda options, root: SessionIntakeJob(root)),
}
_FEATURE_SETS = {
    "keyword": feature_tables.KEYWORD_FEATURES,
    "named": feature_tables.NAMED_FEATURES,
}
_MODEL_PUBLISHERS = {
    "factors": training.publish_factors,
    "next_track": training.publish_next_track,
}


def _build_dataset_params(options: CliOptions) -> DatasetParams:
    values = {
        field.name: getattr(options, field.name) for field in fields(DatasetParams)
    }
    return DatasetParams(
        **{**values, "max_passes": None if options.until_stable else options.max_passes}
    )


def _open_dataset_version(options: CliOptions, root: Location) -> DatasetVersion:
    return (
        DatasetVersion.open(root, options.version)
        if options.version
        else DatasetVersion.newest(root)
    )


def _read_input_objects(options: CliOptions, root: Location) -> DataFrame:
    return read_objects(root.spark, options.input, options.store)


def run(options: CliOptions, root: Location) -> JobSummary:
    """Run ingest, validation and the dataset build, or only the named stages."""
    return run_stages(options.input, root, Run(), options.stage or tuple(STAGES))


def ingest(options: CliOptions, root: Location) -> JobSummary:
    """Do the metadata, audio and feature steps that no earlier run finished."""
    return {
        outcome.step: vars(outcome)
        for outcome in run_ingest(options.input, root, Run())
    }


def features(options: CliOptions, root: Location) -> JobSummary:
    """Publish the day's keyword or named song features."""
    songs = read_catalog_table(root.spark, options.input, "songs")
    return {"version": _FEATURE_SETS[options.kind].publish(songs, root, Run())}


def sheets(options: CliOptions, root: Location) -> JobSummary:
    """Add the new sheet archives to one table per sheet name."""
    header_rows = metadata.HEADER_ROWS | {
        sheet: int(count) for sheet, count in options.header_rows
    }
    metadata.ingest_metadata(
        _read_input_objects(options, root), root, Run(), header_rows
    )
    return dict(metadata.read_manifest(root).groupBy("status").count().collect())


def sheet_features(options: CliOptions, root: Location) -> JobSummary:
    """Publish the keyword features of an ingested sheet, or publish and validate its named features."""
    if options.kind == "keyword":
        songs = feature_tables.read_songs_from_sheet(root, options.sheet)
        return {
            "version": feature_tables.SHEET_KEYWORD_FEATURES.publish(songs, root, Run())
        }
    table = feature_tables.SHEET_NAMED_FEATURES
    this_run = Run()
    version = table.publish(
        feature_tables.read_audio_from_sheet(root, options.sheet), root, this_run
    )
    checked = validation.validate_published_features(table, version, root, this_run)
    return {"version": version, "accepted": checked.filter("accepted").count()}


def sheet_tracks(options: CliOptions, root: Location) -> JobSummary:
    """Validate an ingested track sheet by the song rules."""
    checked = validation.validate_track_sheet(root, Run(), options.sheet)
    return (
        checked.selectExpr(
            "count_if(accepted) AS accepted", "count_if(NOT accepted) AS rejected"
        )
        .first()
        .asDict()
    )


def typed_sheet(options: CliOptions, root: Location) -> JobSummary:
    """Store a copy of an ingested sheet, or of one archive's part of it, with inferred column types."""
    sheet = metadata.read_typed_sheet(root, options.sheet, options.archive)
    target = root / "reports/typed" / safe_name(options.sheet, options.archive or "")
    types = dict(sheet.records.dtypes)
    columns = {name: types[stored] for name, stored in sheet.columns.items()}
    return {"path": target.path, "rows": target.write(sheet.records), "types": columns}


def entities(options: CliOptions, root: Location) -> JobSummary:
    """Ingest the new entity archives and validate the tracks, users and playlists of all so far."""
    this_run = Run()
    ingest_entities(_read_input_objects(options, root), root, this_run)
    return validation.validate_entities(root, this_run)


def catalog(options: CliOptions, root: Location) -> JobSummary:
    """Bring the current line of every track, user, playlist and session up to date with the new archives."""
    refresh_catalog(_read_input_objects(options, root), root)
    return entity_catalog(root).notes()


def compact(options: CliOptions, root: Location) -> JobSummary:
    """Add the feedback service's new batch files to the log by day."""
    return {
        "new_events": compact_batches(_read_input_objects(options, root), root, Run())
    }


def dataset(options: CliOptions, root: Location) -> JobSummary:
    """Build a dataset version from raw sessions."""
    this_run = Run()
    if options.from_chunks:
        raw_sessions = load_session_chunks(
            _read_input_objects(options, root), root, this_run
        )
    else:
        raw_sessions = read_table(root.spark, options.input, "raw_sessions")
    return dict(
        build_dataset(
            raw_sessions,
            root,
            this_run,
            _build_dataset_params(options),
            options.version,
        ).manifest
    )


def rebuild(options: CliOptions, root: Location) -> JobSummary:
    """Merge the feedback log into the stored history and build the next dataset version from it."""
    plays, log = (
        read_table(root.spark, options.input, name)
        for name in ("plays", "feedback_log")
    )
    return dict(
        history.rebuild_with_feedback(
            plays, log, root, Run(), _build_dataset_params(options)
        ).manifest
    )


def train(options: CliOptions, root: Location) -> JobSummary:
    """Train a model on a published dataset version."""
    source = _open_dataset_version(options, root)
    _MODEL_PUBLISHERS[options.model](
        source.split_sessions(), root, source.version, Run()
    )
    return {"model": training.model_folder(root, source.version, options.model).path}


def baselines(options: CliOptions, root: Location) -> JobSummary:
    """Measure the popularity and neighbour recommenders on a dataset version's test sessions and the feedback log."""
    source = _open_dataset_version(options, root)
    log = read_table(root.spark, options.input, "feedback_log")
    scores = training.publish_baselines(
        source.split_sessions(), log, root, source.version, Run()
    )
    return {"scores": [row.asDict() for row in scores.collect()]}


def export_vocabs(options: CliOptions, root: Location) -> JobSummary:
    """Write a dataset version's vocabularies as item2idx.json and user2idx.json, one JSON object each."""
    target = Location(root.spark, options.to) if options.to else root
    return export_vocabularies(
        root, _open_dataset_version(options, root).version, target
    )


def reload_vocab(options: CliOptions, root: Location) -> JobSummary:
    """Serve the newest vocabulary, or that of a training run."""
    vocabs = read_table(root.spark, options.input, "model_vocabs")
    return {
        "version": VocabularyStore(root).reload(
            vocabs, Run(), options.run_id, options.date
        )
    }


def serve_dataset(options: CliOptions, root: Location) -> JobSummary:
    """Serve a dataset version's own vocabulary, so that serving and training use the same indexes."""
    return {
        "version": VocabularyStore(root).serve_dataset(
            _open_dataset_version(options, root).version, Run()
        )
    }


def monitor(options: CliOptions, root: Location) -> JobSummary:
    """Check the latest files of a feedback log folder for drift; exits with 1 on an alert."""
    check = monitoring.check_drift(
        Location(root.spark, options.input),
        root,
        _open_dataset_version(options, root).version,
        Run(),
    )
    return {
        "alert": check.alert,
        "metrics": [row.asDict() for row in check.metrics.take(1)],
    }


def stream(options: CliOptions, root: Location) -> JobSummary:
    """Run a streaming job on the Parquet files that arrive in the input folder."""
    table, make_job = _STREAMING_JOBS[options.job]
    arrivals = read_parquet_stream(Location(root.spark, options.input), SCHEMAS[table])
    make_job(options, root).start(arrivals, options.every).awaitTermination()
    return {"job": options.job, "status": "caught up"}


def query(options: CliOptions, root: Location) -> JobSummary:
    """Store the result of any query as Parquet."""
    target = root / "reports" / options.name
    return {
        "path": target.path,
        "rows": target.write(
            discover_queries()[options.name](root.spark, options.input)
        ),
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playloom", description="Data jobs of a session-based music recommender."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        handler: Callable[[CliOptions, Location], JobSummary], reads: bool = True
    ) -> argparse.ArgumentParser:
        name = handler.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler)
        if reads:
            command.add_argument("--input", required=True, help="folder to read from")
        command.add_argument(
            "--output", required=True, help="root folder of all outputs"
        )
        return command

    def add_dataset_params(command: argparse.ArgumentParser) -> None:
        for field in fields(DatasetParams):
            command.add_argument(
                f"--{field.name.replace('_', '-')}",
                type=type(field.default),
                default=field.default,
            )
        command.add_argument(
            "--until-stable", action="store_true", help="filter until nothing changes"
        )

    def add_version(command: argparse.ArgumentParser) -> None:
        command.add_argument("--version", help="dataset version; by default the newest")

    def add_for_raw_files(
        handler: Callable[[CliOptions, Location], JobSummary],
    ) -> argparse.ArgumentParser:
        command = add(handler)
        command.add_argument(
            "--store",
            choices=OBJECT_STORES,
            default=OBJECT_STORES[0],
            help="table of the raw files",
        )
        return command

    add(run).add_argument("--stage", action="append", choices=list(STAGES))
    add(ingest)
    for handler in (entities, catalog, compact):
        add_for_raw_files(handler)
    add(features).add_argument("kind", choices=list(_FEATURE_SETS))

    command = add_for_raw_files(sheets)
    command.add_argument(
        "--header-rows",
        nargs=2,
        action="append",
        default=[],
        metavar=("SHEET", "COUNT"),
    )

    command = add(sheet_features, reads=False)
    command.add_argument("kind", choices=list(_FEATURE_SETS))
    command.add_argument("--sheet", default=feature_tables.MEASUREMENT_SHEET)

    add(sheet_tracks, reads=False).add_argument(
        "--sheet", default=validation.TRACK_SHEET
    )

    command = add(typed_sheet, reads=False)
    command.add_argument("sheet")
    command.add_argument(
        "--archive", help="key of the one archive to take; by default all"
    )

    command = add_for_raw_files(dataset)
    command.add_argument(
        "--version", help="name of the version; by default made from the UTC date"
    )
    command.add_argument(
        "--from-chunks",
        action="store_true",
        help="read the session chunks among the raw files",
    )
    add_dataset_params(command)
    add_dataset_params(add(rebuild))

    command = add(train, reads=False)
    command.add_argument("model", choices=list(_MODEL_PUBLISHERS))
    add_version(command)

    add_version(add(baselines))

    command = add(export_vocabs, reads=False)
    command.add_argument(
        "--to", help="folder below which the files go; by default the output"
    )
    add_version(command)

    command = add(reload_vocab)
    command.add_argument("--run-id", help="training run to pin")
    command.add_argument("--date", help="its date as YYYY-MM-DD; by default today")

    add_version(add(serve_dataset, reads=False))
    add_version(add(monitor))

    command = add(stream)
    command.add_argument("job", choices=list(_STREAMING_JOBS))
    command.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute', instead of catching up",
    )
    command.add_argument("--events-per-file", type=int, default=EVENTS_PER_FILE)
    add_version(command)

    command = add(query)
    command.add_argument(
        "name",
        choices=list(discover_queries()),
        metavar="name",
        help="one of the queries below",
    )
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name}\n    {job.__doc__.splitlines()[0]}"
        for name, job in discover_queries().items()
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one job, print its summary as JSON, and return an exit code that tells a drift alert from a failure."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    options = _build_parser().parse_args(arguments)
    try:
        summary = options.handler(options, Location(build_session(), options.output))
    except (StageFailed, FileNotFoundError) as failure:
        logger.error("%s", failure)
        return EXIT_FAILED
    except Exception:
        logger.exception("the job failed")
        return EXIT_FAILED
    print(json.dumps(summary, indent=2))
    return EXIT_ALERT if summary.get("alert") else 0
