"""Streaming inference with a saved model."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from cinderwind.feeds import Feed
from cinderwind.ml.forests import FORESTS
from cinderwind.ml.store import load_model
from cinderwind.operators.layers import build_silver_rows
from cinderwind.operators.messages import decode_messages
from cinderwind.sources.tables import Table
from cinderwind.sources.topics import Topic
from cinderwind.streaming.runner import CATCH_UP_TRIGGER, Pace, start_append


def start_scoring(
    feed: Feed,
    topic: Topic,
    model_path: str,
    predictions: Table,
    checkpoint: str,
    pace: Pace = CATCH_UP_TRIGGER,
) -> StreamingQuery:
    """Append a prediction for every valid message.

    The model is loaded once, before the query starts, so every batch in a run uses the same model.
    Restart from the same checkpoint to pick up a newer model.
    """
    model = load_model(predictions.spark, model_path)
    silver_df = build_silver_rows(
        decode_messages(topic.stream(checkpoint, max_messages=pace.max_messages), feed),
        feed,
    )
    return start_append(
        predictions,
        FORESTS[feed.name].score(model, silver_df).drop("features"),
        checkpoint,
        pace,
    )
