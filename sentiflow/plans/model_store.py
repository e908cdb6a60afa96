"""Published models: whole versions side by side, and a table that says which one holds.

A version is saved to a folder of its own and listed only when it is complete.  So a save
that fails, or one that is still going on, leaves readers with the model before it.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sentiflow.plans import training
from sentiflow.session import path_exists


def publish_model(spark: SparkSession, model: PipelineModel, store: str) -> str:
    """Save ``model`` as the newest version in the folder ``store``; returns the version's path."""
    path = f"{store}/{uuid.uuid4().hex}"
    training.save_model(model, path)
    version = spark.range(1).select(F.current_timestamp().alias("published_at"), F.lit(path).alias("path"))
    version.coalesce(1).write.mode("append").parquet(f"{store}/versions")
    return path


def published_path(spark: SparkSession, store: str) -> str | None:
    """Path of the newest complete version, or None before the first one."""
    if not path_exists(spark, f"{store}/versions"):
        return None
    versions = spark.read.schema("published_at TIMESTAMP, path STRING").parquet(f"{store}/versions")
    newest = versions.orderBy(F.desc("published_at"), "path").first()
    return newest.path if newest else None
