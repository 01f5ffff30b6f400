"""Helpers for micro-batch stream processing."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def for_each_batch(
    stream: DataFrame, handler: Callable[[str, DataFrame], None]
) -> DataStreamWriter:
    """Call ``handler(load_id, df)`` for each micro-batch.

    A batch replayed after a restart has the same ID and rows, which lets stored tables apply it idempotently.
    A table is therefore tied to one checkpoint location and must be rebuilt if that checkpoint is replaced.
    """
    return stream.writeStream.foreachBatch(
        lambda df, batch_id: handler(f"batch-{batch_id}", df)
    )


def for_each_feed_batch(
    book: DataFrame,
    bars: DataFrame,
    handler: Callable[[str, DataFrame, DataFrame], None],
) -> DataStreamWriter:
    """Call ``handler(load_id, book, bars)`` for each micro-batch. Both feeds share one query and one checkpoint."""

    def split_feeds(load_id: str, df: DataFrame) -> None:
        handler(
            load_id,
            df.filter("NOT is_bar").select(book.columns),
            df.filter("is_bar").select(bars.columns),
        )

    tagged_feeds = book.withColumn("is_bar", F.lit(False)), bars.withColumn(
        "is_bar", F.lit(True)
    )
    return for_each_batch(
        DataFrame.unionByName(*tagged_feeds, allowMissingColumns=True), split_feeds
    )


def catch_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    writer.option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start().awaitTermination()
