"""Resumable end-to-end pipeline: load, export, train and score."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from foldgrade.functions.grades import Bands, Splits
from foldgrade.jobs.export import export_images
from foldgrade.jobs.grade import score_test_images
from foldgrade.jobs.load import load_from_extractor
from foldgrade.jobs.train import train_classifier
from foldgrade.operators.featurizers import ImageFeaturizer
from foldgrade.sources import storage
from foldgrade.sources.inputs import LoadSources
from foldgrade.sources.tables import Table

log = logging.getLogger(__name__)


def run_all(
    spark: SparkSession,
    sources: LoadSources,
    featurizer: ImageFeaturizer,
    output: str,
    splits: Splits = Splits(),
    bands: Bands = Bands(),
) -> DataFrame:
    """Run the pipeline on raw manifests and reports, and return the predictions table.

    Each job writes to a subdirectory of ``output`` named after it and reads the previous job's output.
    Completed jobs leave a success marker under ``output``, so rerunning an interrupted call resumes from
    the first incomplete job. Use a new ``output`` for new input.
    """
    table_path = f"{output}/load/candidates"
    images_path = f"{output}/export/images"
    model_path = f"{output}/train"
    jobs = {
        "load": lambda: load_from_extractor(spark, sources, f"{output}/load"),
        "export": lambda: export_images(
            spark, table_path, f"{output}/export", splits, bands
        ),
        "train": lambda: train_classifier(spark, images_path, featurizer, model_path),
        "score": lambda: score_test_images(
            spark, images_path, model_path, f"{output}/score"
        ),
    }
    for name, job in jobs.items():
        marker_path = f"{output}/_finished/{name}"
        if storage.exists(spark, marker_path):
            log.info("skipping the finished job %s", name)
        else:
            job()
            storage.create_text_file(spark, marker_path, "")
    return Table(spark, f"{output}/score/predictions").read()
