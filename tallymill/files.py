"""File utilities for any Hadoop-compatible file system (HDFS, object stores, local disk)."""

from collections.abc import Callable, Sequence
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

from tallymill.errors import OutputExistsError


def join(folder: str, name: str) -> str:
    """Return the path of ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}"


def sibling_path(path: str, suffix: str) -> str:
    """Return the sibling path ``<path>.<suffix>``."""
    return f"{path.rstrip('/')}.{suffix}"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_paths_absent(spark: SparkSession, *paths: str) -> None:
    """Raise ``OutputExistsError`` if any path exists. Jobs call this to fail fast, before processing their input."""
    for path in paths:
        if exists(spark, path):
            raise OutputExistsError(f"{path} already exists")


def last_name(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the lexicographically last name in ``folder`` that matches a glob, or ``None`` if nothing matches."""
    fs, hadoop_path = _get_fs_and_path(spark, join(folder, pattern))
    # globStatus returns sorted results, so only one entry of a long listing has to be fetched from the JVM.
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().getName() if matches else None


def names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names in ``folder`` that match a glob."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return [
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    ]


def concat_files(spark: SparkSession, parts: Sequence[str], target: str) -> None:
    """Concatenate part files just written by this library into a new ``target`` file, removing the parts.

    HDFS does this by relinking blocks. Other file systems fall back to a streaming copy.
    """
    fs, target_path = _get_fs_and_path(spark, target)
    sources = [_get_fs_and_path(spark, part)[1] for part in parts]
    if len(parts) == 1 or fs.hasPathCapability(
        target_path, "fs.capability.paths.concat"
    ):
        for source in sources[1:]:
            path_array = spark.sparkContext._gateway.new_array(
                getattr(spark._jvm, "org.apache.hadoop.fs.Path"), 1
            )
            path_array[0] = source
            fs.concat(sources[0], path_array)
        rename(spark, parts[0], target)
        return
    with closing(fs.create(target_path, False)) as output_stream:
        for source in sources:
            with closing(fs.open(source)) as input_stream:
                input_stream.transferTo(output_stream)
            fs.delete(source, False)


def make_cleanup_callback(spark: SparkSession, path: str) -> Callable[[], object]:
    """Return a callback that deletes a directory created by this library, even after the session has stopped."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return lambda: fs.delete(hadoop_path, True)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. ``target`` must not exist."""
    require_paths_absent(spark, target)
    fs, source_path = _get_fs_and_path(spark, source)
    if not fs.rename(source_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically, so readers never see a partial write."""
    temp_path = sibling_path(path, f"draft-{uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    rename(spark, temp_path, path)
