"""Versioned storage for fitted models and their evaluation metrics."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyard.session import run_concurrently
from tallyard.sources.storage import list_paths
from tallyard.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FittedModel:
    """A fitted Spark ML pipeline and any learned tables too large to embed in it."""

    pipeline: PipelineModel
    tables: Mapping[str, DataFrame] = field(default_factory=dict)


class ModelStore:
    """Stores model versions in a folder. The ``metrics`` table identifies the current version."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.metrics = Table(spark, f"{folder}/metrics")

    def save(self, model: FittedModel, metrics: DataFrame) -> None:
        """Save a model with its single row of holdout metrics and make it the current version."""
        version = f"model-{uuid.uuid4().hex[:12]}"
        folder = f"{self.folder}/{version}"
        table_writes = [
            partial(df.write.parquet, f"{folder}/tables/{name}")
            for name, df in model.tables.items()
        ]
        run_concurrently(
            self.spark,
            partial(model.pipeline.save, f"{folder}/pipeline"),
            *table_writes,
        )
        saved_metrics = self.metrics.replace(
            metrics.withColumn("version", lit(version))
        )
        log.info("saved %s: %s", self.folder, saved_metrics.first().asDict())

    def load(self) -> FittedModel:
        """Load the current model version."""
        folder = f"{self.folder}/{self.metrics.read().first().version}"
        paths = list_paths(self.spark, folder, "tables/*")
        tables = {
            path.rpartition("/")[2]: self.spark.read.parquet(path) for path in paths
        }
        return FittedModel(PipelineModel.load(f"{folder}/pipeline"), tables)
