"""Model persistence in the format that ``PipelineModel.load`` reads."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from cinderwind.sources.folders import Folder

_MODEL_SUBDIRS = {"metadata", "stages"}


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save ``model`` with its imputation values, overwriting any existing model. Raise if ``path`` holds other data."""
    if not _MODEL_SUBDIRS.issuperset(Folder(spark, path).glob("*")):
        raise FileExistsError(f"{path} holds something other than a model.")
    model.write().session(spark).overwrite().save(path)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    if not Folder(spark, path).exists("metadata"):
        raise FileNotFoundError(f"There is no model at {path}.")
    return PipelineModel.read().session(spark).load(path)
