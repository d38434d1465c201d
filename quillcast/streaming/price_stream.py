"""Keeping the daily close history current from an append-only stream of price bars.

The stream is stateless: each micro-batch of raw bars is validated and merged into the history
table of :mod:`quillcast.sources.history` under the ids of the query and the micro-batch. Structured Streaming
replays an interrupted micro-batch with the same id after a restart from its checkpoint, and
the history skips ids it has already committed, so every micro-batch lands exactly once.
There is no watermark: a bar loaded weeks after its day still updates that day, and repeated
bars change nothing because the newest ``loaded_at`` (then the larger close) wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quillcast.sources import history


def start_price_stream(
    spark: SparkSession, path: str, root: str, checkpoint: str, pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Starts a stream of Parquet bar files into the history at ``root``.

    ``path`` is one file, or a folder whose files matching ``pattern`` are read.

    ``available_now`` processes everything present and stops; otherwise the query keeps
    running and picks up new files as they land.
    """
    schema = spark.read.option("pathGlobFilter", pattern).parquet(path).schema
    stream = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # A file stream takes a plain path for a folder; a pattern may also match a single file.
    path = path.rstrip("/")
    bars = stream.parquet(f"{path[:-1]}[{path[-1]}]")

    def apply(batch: DataFrame, batch_id: int) -> None:
        # The query's id is kept in its checkpoint, so another stream's batches have other names.
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        history.merge_bars(batch.sparkSession, root, f"stream-{query}-{batch_id}", batch)

    writer = bars.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
