"""Writers for tab-separated, unquoted UTF-8 text."""

import re
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill import files
from tallymill.functions.fields import null_to_empty
from tallymill.operators.ranking import sort_by_key

# Zero-padding width for renamed part files. Spark pads to five digits, which sorts incorrectly beyond 100,000 files.
PART_DIGITS = 10


def tab_separated(columns: Sequence[str]) -> Column:
    """Concatenate the columns with tabs, rendering nulls as empty fields."""
    return F.concat_ws(
        "\t", *(null_to_empty(F.col(name).cast("string")) for name in columns)
    )


def _list_part_files(spark: SparkSession, directory: str) -> list[str]:
    """List the part files of a directory in partition order."""

    def sort_key(name: str) -> tuple[int, int, str]:
        return int(re.match(r"part-(\d+)", name)[1]), len(name), name

    return [
        files.join(directory, name)
        for name in sorted(files.names(spark, directory, "part-*"), key=sort_key)
    ]


def _part_path(directory: str, index: int) -> str:
    return files.join(directory, f"part-{index:0{PART_DIGITS}d}.txt")


def renumber_part_files(spark: SparkSession, directory: str) -> None:
    """Renumber the part files of a directory unless their names already sort in partition order."""
    part_files = _list_part_files(spark, directory)
    if part_files != sorted(part_files):
        for index, part_file in enumerate(part_files):
            files.rename(spark, part_file, _part_path(directory, index))


def write_results(
    df: DataFrame,
    path: str,
    columns: Sequence[str] | None = None,
    *,
    order: Sequence[Column | str] = (),
    single_file: bool = False,
    replace: bool = False,
) -> None:
    """Write ``columns`` (all by default) to a directory of text files, one line per row.

    Read in file name order, the output is sorted by ``order`` if given, and otherwise keeps the order of ``df``.
    Sorting and writing always run in parallel; ``single_file`` concatenates the part files afterwards, which
    requires one extra copy except on HDFS.

    An existing directory is an error unless ``replace`` is set. Even then nothing is deleted: the new report is
    fully written to a staging directory first, and the old one is then renamed to ``<path>.replaced-<time>``.
    """
    spark = df.sparkSession
    timestamp = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    replace_existing = replace and files.exists(spark, path)
    if not replace_existing:
        files.require_paths_absent(spark, path)
    write_dir = (
        files.sibling_path(path, f"draft-{timestamp}")
        if replace_existing or single_file
        else path
    )
    (sort_by_key(df, order) if order else df).select(
        tab_separated(columns or df.columns)
    ).write.text(write_dir)
    if single_file:
        files.concat_files(
            spark, _list_part_files(spark, write_dir), _part_path(write_dir, 0)
        )
    else:
        renumber_part_files(spark, write_dir)
    if replace_existing:
        files.rename(spark, path, files.sibling_path(path, f"replaced-{timestamp}"))
    if write_dir != path:
        files.rename(spark, write_dir, path)


def write_kv_text(
    df: DataFrame, path: str, key_col: str, value_col: str, *, replace: bool = False
) -> None:
    """Write ``key<TAB>value`` lines. Line breaks in a value become spaces; a null value writes only the key."""
    line = F.concat_ws(
        "\t", F.col(key_col).cast("string"), F.regexp_replace(value_col, "[\r\n]", " ")
    )
    write_results(df.select(line.alias("line")), path, replace=replace)
