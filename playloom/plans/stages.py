"""Single entry point for the ingest, validation and dataset build stages."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from playloom.config import Run
from playloom.operators.entities import ENTITIES
from playloom.plans import entities, metadata
from playloom.plans.dataset import TABLE_COUNT_KEYS, build_dataset
from playloom.plans.features import KEYWORD_FEATURES
from playloom.plans.validation import read_validated, validate_catalog
from playloom.session import run_in_parallel
from playloom.sources.catalog_tables import read_catalog_table
from playloom.sources.location import Location
from playloom.sources.objects import read_objects
from playloom.sources.tables import read_table


class StageFailed(RuntimeError):
    """Raised when a stage fails. Downstream stages are not run."""


def _run_ingest_stage(data_dir: str, root: Location, run: Run) -> dict[str, DataFrame]:
    objects = read_objects(root.spark, data_dir)
    *_, feature_version = run_in_parallel(
        root.spark,
        [
            lambda: metadata.ingest_metadata(objects, root, run),
            lambda: entities.ingest_entities(objects, root, run),
            lambda: KEYWORD_FEATURES.publish(
                read_catalog_table(root.spark, data_dir, "songs"), root, run
            ),
        ],
    )
    return {
        "metadata": metadata.read_records(root),
        "features": KEYWORD_FEATURES.read(root, feature_version),
        **{entity: entities.read_entity(root, entity) for entity in ENTITIES},
    }


def _run_validate_stage(
    data_dir: str, root: Location, run: Run
) -> dict[str, DataFrame]:
    return {
        name: read_validated(root, name)
        for name in validate_catalog(data_dir, root, run)["datasets"]
    }


def _run_dataset_stage(data_dir: str, root: Location, run: Run) -> dict[str, DataFrame]:
    dataset = build_dataset(read_table(root.spark, data_dir, "raw_sessions"), root, run)
    return {name: dataset.table(name) for name in TABLE_COUNT_KEYS}


STAGES: dict[str, Callable[[str, Location, Run], dict[str, DataFrame]]] = {
    "ingest": _run_ingest_stage,
    "validate": _run_validate_stage,
    "dataset": _run_dataset_stage,
}


def run_stages(
    data_dir: str, root: Location, run: Run, stages: Sequence[str] = tuple(STAGES)
) -> dict[str, dict[str, int]]:
    """Run the stages in order and return the row count of each output table. The first failure stops the run.

    A run report is written to ``runs/<run id>.json`` on both success and failure.
    """
    if unknown := set(stages) - STAGES.keys():
        raise ValueError(
            f"unknown stages {sorted(unknown)}; choose from {list(STAGES)}"
        )
    report_location = root / "runs" / f"{run.id}.json"
    row_counts: dict[str, dict[str, int]] = {}
    for name in stages:
        try:
            outputs = STAGES[name](data_dir, root, run)
            row_counts[name] = dict(
                zip(
                    outputs,
                    run_in_parallel(root.spark, (df.count for df in outputs.values())),
                )
            )
        except Exception as error:
            failure = {"status": "failed", "stage": name, "error": str(error)}
            report_location.write_json(
                {**run.stamp(), **failure, "outputs": row_counts}
            )
            raise StageFailed(
                f"stage {name!r} failed; see {report_location}"
            ) from error
    report_location.write_json(
        {**run.stamp(), "status": "success", "outputs": row_counts}
    )
    return row_counts
