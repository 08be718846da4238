"""Base class for streaming jobs, with support for replaying stored feeds."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creaseline.functions.dates import period_conditions
from creaseline.session import COMPACT_PARQUET_OPTIONS, scratch_scope
from creaseline.sources.folders import Folder


class StreamJob(ABC):
    """A streaming query that keeps its checkpoint and tables in one directory on shared storage.

    Each micro-batch is published to stored tables, which hold all of the job's state. This avoids
    both a watermark, which would drop late rows, and unbounded state store growth.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder).uri

    def prepare(self, deliveries_df: DataFrame) -> DataFrame:
        """Apply stateless row-level transformations to the stream before ``publish``."""
        return deliveries_df

    @abstractmethod
    def publish(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch. ``label`` is an idempotency key that is stable across retries."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.publish(batch_df, f"batch{batch_id}")

        writer = self.prepare(*streams).writeStream.foreachBatch(publish_batch)
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def query_id(self) -> str:
        """Return the started query's ID, which survives restarts but changes with a new checkpoint."""
        metadata_df = self.spark.read.schema("id STRING").json(
            f"{self.folder}/progress/metadata"
        )
        return metadata_df.first().id

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data and then stop, as in a scheduled run."""
        self.start(*streams, availableNow=True).awaitTermination()

    def deliver(self, *batches: DataFrame) -> None:
        """Append one batch per feed to the job's landing directories and process the new data."""
        streams = []
        for feed_index, batch_df in enumerate(batches):
            landing_path = f"{self.folder}/landing/{feed_index}"
            batch_df.write.mode("append").options(**COMPACT_PARQUET_OPTIONS).parquet(
                landing_path
            )
            streams.append(
                self.spark.readStream.schema(batch_df.schema).parquet(landing_path)
            )
        self.catch_up(*streams)

    def replay(self, cutoff_dates: Sequence[date], *feeds: DataFrame) -> DataFrame:
        """Backfill from stored feeds in ``load_date`` order, with one batch and restart per period."""
        for period_filter in period_conditions("load_date", cutoff_dates):
            self.deliver(*(feed.filter(period_filter) for feed in feeds))
        return self.result()
