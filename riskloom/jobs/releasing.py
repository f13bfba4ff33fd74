"""Publish trained models to the registry as releases for the scoring jobs to load."""

import logging
from datetime import UTC, datetime

from pyspark.ml.feature import StandardScalerModel, StringIndexerModel

from riskloom.jobs.cleaning import CleanFolder
from riskloom.jobs.training import TrainedModel
from riskloom.models.forest import Forest
from riskloom.models.preprocessing import Preprocessing
from riskloom.models.release import Registry, Release

log = logging.getLogger(__name__)


def release_model(clean_folder: str, model_folder: str, registry: Registry) -> Release:
    """Publish the cleaning job's preprocessing and the training job's forest as one release, effective immediately."""
    preprocessing = Preprocessing.load(
        registry.spark, CleanFolder(clean_folder).preprocessing
    )
    return _publish_release(
        preprocessing, TrainedModel.load(registry.spark, model_folder).forest, registry
    )


def import_spark_ml_models(
    smoking_indexer_path: str,
    gender_indexer_path: str,
    scaler_path: str,
    forest_path: str,
    registry: Registry,
) -> Release:
    """Publish fitted stages saved by another Spark ML application as a release, without retraining.

    The forest must expect features in this library's order, with one slot per indexer label.
    """
    indexers = StringIndexerModel.load(smoking_indexer_path), StringIndexerModel.load(
        gender_indexer_path
    )
    preprocessing = Preprocessing.from_stages(
        *indexers, StandardScalerModel.load(scaler_path)
    )
    return _publish_release(
        preprocessing, Forest.load(registry.spark, forest_path), registry
    )


def _publish_release(
    preprocessing: Preprocessing, forest: Forest, registry: Registry
) -> Release:
    release = registry.publish(preprocessing, forest, datetime.now(UTC))
    log.info("Release %d is live in %s", release.release_id, registry.path)
    return release
