"""Score scoring requests continuously as files arrive.

The stream reads request files (Parquet with the raw request schema) from a
folder, types and validates each payload, scores the accepted ones with a
saved no-bureau model and appends every delivery with its outcome to a
Parquet sink.  The query is checkpointed, so a restarted or failed run
resumes where it stopped and writes each delivery exactly once.

The stream is row-wise and keeps no state, so a delivery is scored however
late it comes.  A request delivered again has several rows in the sink;
``scored_requests`` reads one row per request.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creditflow.plans import requests as rq
from creditflow.plans.requests import earliest_deliveries
from creditflow.plans.scoring import score_requests
from creditflow.schemas import SCORING_REQUESTS


def read_request_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCORING_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def scored_stream(requests: DataFrame, dictionary: DataFrame, model: PipelineModel) -> DataFrame:
    """Streaming plan: parse and score each delivery on its own."""
    parsed = rq.parse_payloads(requests, keep=("request_id", "received_at", "channel"))
    return score_requests(parsed, dictionary, model, keep=("request_id", "received_at", "channel"))


def scored_requests(spark: SparkSession, sink: str) -> DataFrame:
    """What the stream has scored so far: one row per request, from its
    earliest delivery, in whatever order deliveries arrived."""
    deliveries = spark.read.parquet(sink)
    outcome = [c for c in deliveries.columns if c not in ("request_id", "channel")]
    return earliest_deliveries(deliveries, outcome)


def start_scoring(
    spark: SparkSession, source: str, dictionary: DataFrame, model_path: str, sink: str, checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the scoring stream.  ``available_now`` processes what is there
    and stops; otherwise it keeps polling every 10 seconds."""
    model = PipelineModel.load(model_path)
    plan = scored_stream(read_request_stream(spark, source), dictionary, model)
    writer = plan.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(sink)
