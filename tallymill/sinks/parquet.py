"""Writers for Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallymill import files
from tallymill.scratch import save_and_measure
from tallymill.session import sql_settings


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a new Parquet directory and return the written table."""
    files.require_paths_absent(df.sparkSession, path)
    df.write.parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_and_count(df: DataFrame, path: str) -> int:
    """Write ``df`` to a new Parquet directory and return the row count."""
    return save_and_measure(
        df, lambda observed_df: write_table(observed_df, path), rows="count(*)"
    )[1]["rows"]


def write_parts(
    df: DataFrame, path: str, partitions: Sequence[str]
) -> tuple[DataFrame, dict]:
    """Write ``df`` to ``<path>/part=<name>``, partitioned by its ``part`` column, in a single pass.

    Return the written table and a ``<name>_rows`` count for each of ``partitions``. Empty partitions get no directory.
    """
    count_exprs = {
        f"{partition}_rows": f"count_if(part = '{partition}')"
        for partition in partitions
    }
    # Allow one open writer per partition so that tasks do not have to sort their rows first.
    with sql_settings(
        df.sparkSession,
        {"spark.sql.maxConcurrentOutputFileWriters": len(partitions) + 1},
    ):
        return save_and_measure(
            df,
            lambda observed_df: write_table(observed_df, path, ["part"]),
            **count_exprs,
        )
