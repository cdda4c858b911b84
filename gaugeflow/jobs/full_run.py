"""Resumable end-to-end pipeline from stored pages to the published dataset."""

import hashlib
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession

from gaugeflow.config import DEFAULT_CONFIG, DatasetConfig
from gaugeflow.jobs.crawl import build_catalog, build_discharge
from gaugeflow.jobs.dataset import load_lookups, publish_from_archive
from gaugeflow.schemas import PORTAL_PAGES_SCHEMA
from gaugeflow.sources import filesystem
from gaugeflow.sources.releases import Release, open_release
from gaugeflow.sources.tables import read_validated_table

_log = logging.getLogger(__name__)


def build_dataset_from_pages(
    spark: SparkSession,
    pages_path: str,
    denied_path: str,
    regions_path: str,
    template_path: str,
    folder: str,
    config: DatasetConfig = DEFAULT_CONFIG,
) -> Release:
    """Build the catalog, series and dataset in order, each stage reading the previous stage's output.

    The first two stages write to `<folder>/archive` and the last publishes `<folder>/dataset`. All inputs
    are validated up front. A restart skips completed stages, and completed files within a stage.
    """

    def run_once(
        stage: str, inputs: list[object], stage_fn: Callable[[], object]
    ) -> None:
        """Run a stage unless a completion marker exists for the same inputs."""
        marker = f"{folder}/stages/{stage}-{hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]}.done"
        if filesystem.exists(spark, marker):
            _log.info("Stage %s is already done", stage)
            return
        _log.info("Running stage %s", stage)
        stage_fn()
        filesystem.create_small_file(spark, marker, repr(inputs))

    read_validated_table(spark, pages_path, PORTAL_PAGES_SCHEMA)
    lookups = load_lookups(spark, denied_path, regions_path, template_path, config)
    archive_folder = f"{folder}/archive"
    dataset_folder = f"{folder}/dataset"
    paths = pages_path, denied_path, regions_path, template_path
    pages_signature, *lookup_signatures = (
        filesystem.signature(spark, path) for path in paths
    )
    run_once(
        "catalog",
        [pages_signature],
        partial(build_catalog, spark, pages_path, archive_folder),
    )
    run_once(
        "series",
        [pages_signature],
        partial(build_discharge, spark, archive_folder, pages_path, archive_folder),
    )
    publish_dataset = partial(
        publish_from_archive, spark, archive_folder, lookups, dataset_folder, config
    )
    run_once("dataset", [pages_signature, *lookup_signatures, config], publish_dataset)
    return open_release(spark, dataset_folder)
