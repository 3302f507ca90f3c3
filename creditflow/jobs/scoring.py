"""Scoring jobs: batch and streaming scoring of raw requests, and the CSV
export of application features."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from creditflow.jobs.models import MODEL_VERSION, REQUEST_DICTIONARY, REQUEST_MODEL
from creditflow.plans import features as fp
from creditflow.plans import modeling as md
from creditflow.plans import requests as rq
from creditflow.plans.scoring import score_requests as score_parsed
from creditflow.sources.files import scan_csv, write_csv
from creditflow.sources.tables import read_table
from creditflow.sources.workspace import run_folder
from creditflow.streaming.scoring import scored_requests, start_scoring


def export_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application features written as CSV with a header to a new folder and
    read back with the same schema."""
    features = fp.application_features(read_table(spark, data_dir, "application"))
    path = f"{run_folder(spark, 'export')}/application_features"
    write_csv(features, path)
    return scan_csv(spark, path, schema=features.schema)


def score_requests(spark: SparkSession, data_dir: str, models_dir: str, version: str = MODEL_VERSION) -> DataFrame:
    """Score every raw request with the stored model of that version: accepted
    requests get a default probability and 0/1 prediction, rejected ones
    their reason."""
    dictionary = spark.read.parquet(md.model_path(models_dir, REQUEST_DICTIONARY, version))
    model = PipelineModel.load(md.model_path(models_dir, REQUEST_MODEL, version))
    return score_parsed(rq.parse_requests(read_table(spark, data_dir, "scoring_requests")), dictionary, model)


def score_stream(spark: SparkSession, data_dir: str, models_dir: str, version: str = MODEL_VERSION) -> DataFrame:
    """Score the request table as a stream (all files available now) with the
    stored model of that version, checkpointed, and return what the stream wrote."""
    folder = run_folder(spark, "request-stream")
    dictionary = spark.read.parquet(md.model_path(models_dir, REQUEST_DICTIONARY, version))
    # The request table is one file; a glob lets the file stream source
    # watch the folder for it (and for more files named like it).
    source = f"{data_dir.rstrip('/')}/scoring_requests*.parquet"
    model = md.model_path(models_dir, REQUEST_MODEL, version)
    query = start_scoring(spark, source, dictionary, model, f"{folder}/scored", f"{folder}/checkpoint")
    query.awaitTermination()
    return scored_requests(spark, f"{folder}/scored")
