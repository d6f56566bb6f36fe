"""Helpers for starting streaming queries and validating restarts."""

import json
import uuid

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyfold.sources.folders import Folder

_PARAMETERS_FILE = "_parameters.json"
_STREAM_ID_FILE = "_stream_id"


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a query checkpointed under `folder`, with an `interval` or `availableNow` trigger."""
    _pair_with_checkpoint(Folder(spark, folder))
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def pin_parameters(spark: SparkSession, folder: str, **parameters: object) -> None:
    """Record a new stream's parameters, and raise if it is resumed with different ones."""
    output = Folder(spark, folder)
    requested = json.dumps(parameters, sort_keys=True, default=str)
    if not output.has("checkpoint"):
        output.write_note(_PARAMETERS_FILE, requested)
    elif (pinned := output.read_note(_PARAMETERS_FILE)) != requested:
        raise ValueError(
            f"{folder} was started with {pinned} and cannot go on with {requested}"
        )


def _pair_with_checkpoint(output: Folder) -> None:
    """Assign a shared stream ID to a new output and its checkpoint, and validate it on restart.

    A reset or unrelated checkpoint assigns batch IDs differently. The tables would treat a batch
    with an already committed ID as a replay and skip its rows.
    """
    checkpoint = output.child("checkpoint")
    output_id, checkpoint_id = (
        f.has(_STREAM_ID_FILE) and f.read_note(_STREAM_ID_FILE)
        for f in (output, checkpoint)
    )
    if output_id != checkpoint_id and (output_id or checkpoint.has("offsets")):
        raise ValueError(
            f"{output.path} was not written with the checkpoint that it now holds"
        )
    if not output_id:
        stream_id = uuid.uuid4().hex
        checkpoint.write_note(_STREAM_ID_FILE, stream_id)
        output.write_note(_STREAM_ID_FILE, stream_id)
