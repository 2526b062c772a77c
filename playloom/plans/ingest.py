"""Resumable ingest pipeline that runs the metadata, audio and feature steps in order."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from playloom.config import Run
from playloom.operators.provenance import AUDIO_PREFIX
from playloom.plans import metadata, raw_files
from playloom.plans.features import KEYWORD_FEATURES
from playloom.sources.catalog_tables import read_catalog_table
from playloom.sources.location import Location
from playloom.sources.objects import read_objects


@dataclass(frozen=True)
class Step:
    """An ingest step. ``work`` writes its output; ``output`` reads it back, given the run that wrote it."""

    name: str
    work: Callable[[], object]
    output: Callable[[Run], DataFrame]


@dataclass(frozen=True)
class StepOutcome:
    step: str
    action: str
    output_rows: int


def _build_steps(data_dir: str, root: Location, run: Run) -> list[Step]:
    spark = root.spark
    return [
        Step(
            "metadata",
            lambda: metadata.ingest_metadata(read_objects(spark, data_dir), root, run),
            lambda _: metadata.read_records(root),
        ),
        Step(
            "audio",
            lambda: raw_files.record_downloads(
                read_objects(spark, data_dir, below=AUDIO_PREFIX), root, run
            ),
            lambda _: raw_files.read_downloads(root),
        ),
        Step(
            "features",
            lambda: KEYWORD_FEATURES.publish(
                read_catalog_table(spark, data_dir, "songs"), root, run
            ),
            lambda producer_run: KEYWORD_FEATURES.read(root, producer_run.day),
        ),
    ]


def run_ingest(
    data_dir: str, root: Location, run: Run, stop_after: str | None = None
) -> list[StepOutcome]:
    """Run the pending steps through ``stop_after``, and write a run manifest if the run covers every step.

    A step's completion marker is written only after all its output, so a partially written step is rerun.
    """
    steps = _build_steps(data_dir, root, run)
    step_names = [step.name for step in steps]
    outcomes = []
    for step in steps[: step_names.index(stop_after) + 1] if stop_after else steps:
        marker_location = root / "raw/steps" / f"{step.name}.json"
        marker = marker_location.read_json()
        if not marker:
            step.work()
            marker_location.write_json(run.stamp())
        producer_run = (
            Run(datetime.fromisoformat(marker["created_at"])) if marker else run
        )
        outcomes.append(
            StepOutcome(
                step.name,
                "skipped" if marker else "done",
                step.output(producer_run).count(),
            )
        )
    if len(outcomes) == len(steps):
        manifest = {
            **run.stamp(),
            "status": "success",
            "steps": [vars(outcome) for outcome in outcomes],
        }
        (root / "raw" / f"run_manifest_{run.id}.json").write_json(manifest)
    return outcomes
