"""Scoring typed samples continuously as they are loaded.

The typed store's new Parquet files are read as a stream; every row with all
features present is scored by the forest (a stateless, narrow map, so late
rows are scored whenever they arrive and no window or state is kept) and
appended to a Parquet table by the file sink, whose own log makes the output
exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tabforest.operators.forest import predict
from tabforest.spec import LABEL

PREDICTION_COLUMNS = ("sample_id", LABEL, "raw_prediction", "probability", "prediction")


def sample_arrivals(spark: SparkSession, inbox: str, schema: T.StructType,
                    files_per_batch: int | None = None) -> DataFrame:
    """A stream of typed sample rows landing as Parquet files under ``inbox``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(inbox)


def score_sample_stream(arrivals: DataFrame, model, out_uri: str, checkpoint_uri: str,
                        available_now: bool = True):
    """Append the forest's predictions for arriving samples to ``out_uri``."""
    scored = predict(model, arrivals, keep=("sample_id", LABEL)).select(*PREDICTION_COLUMNS)
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_uri))
    if available_now:
        query = writer.trigger(availableNow=True).start(out_uri)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return query
    return writer.start(out_uri)
