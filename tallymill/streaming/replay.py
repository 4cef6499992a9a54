"""Replay a stored table as a stream to backfill a streaming job's output table."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.scratch import scratch_path
from tallymill.session import choose_partition_count, sql_settings


def replay_table(
    spark: SparkSession,
    path: str,
    schema: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    n_batches: int = 3,
) -> None:
    """Stream the Parquet table at ``path`` through ``start_query`` in about ``n_batches`` micro-batches.

    Blocks until all rows are processed. The table's files are read in place unless there are too few, in which case
    the table is first copied to a scratch directory as smaller files.
    """
    source_df = spark.read.schema(schema).parquet(path)
    n_rows = source_df.count()
    n_files = len(source_df.inputFiles())
    if n_files < n_batches:
        path = scratch_path(spark, "deliveries")
        source_df.write.option("maxRecordsPerFile", ceil(n_rows / n_batches)).parquet(
            path
        )
        n_files = len(spark.read.schema(schema).parquet(path).inputFiles())
    files_per_batch = max(1, round(n_files / n_batches))
    stream_df = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
    # The number of state partitions is fixed when a query first starts.
    with sql_settings(
        spark, {"spark.sql.shuffle.partitions": choose_partition_count(spark, n_rows)}
    ):
        query = start_query(stream_df)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
