"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.columns import unique_column_name

# A key with more rows than this is hot, and is salted into slices of about this size.
ROWS_PER_SLICE = 250_000
# Only the largest keys are salted, which bounds the broadcast size. Any other key has under 1/100,000 of the rows.
MAX_HOT_KEYS = 100_000


def is_hot_key(n_rows: int | None) -> bool:
    """Return whether a key with ``n_rows`` rows needs salting."""
    return (n_rows or 0) > ROWS_PER_SLICE


def find_hot_keys(sizes: DataFrame) -> DataFrame:
    """Return the hot keys and their slice counts, given a two-column DataFrame of keys and row counts."""
    largest_keys = (
        sizes.toDF("_hot", "_size")
        .filter(f"_size > {ROWS_PER_SLICE}")
        .orderBy(F.desc("_size"), "_hot")
    )
    return largest_keys.limit(MAX_HOT_KEYS).selectExpr(
        "_hot", f"int(ceil(_size / {ROWS_PER_SLICE})) AS _slices"
    )


def _with_salt(
    df: DataFrame,
    key: str,
    hot: DataFrame,
    salt_col: str,
    salt_fn: Callable[[Column], Column],
) -> DataFrame:
    hot_key_col, n_slices_col = (
        unique_column_name(column, df) for column in hot.columns
    )
    joined = df.join(
        F.broadcast(hot.toDF(hot_key_col, n_slices_col)),
        F.expr(f"`{key}` <=> {hot_key_col}"),
        "left",
    )
    return joined.withColumn(
        salt_col, salt_fn(F.coalesce(n_slices_col, F.lit(1)))
    ).drop(hot_key_col, n_slices_col)


def add_salt(
    rows: DataFrame, key: str, hot: DataFrame, salt: str, salt_col: str = "_slice"
) -> DataFrame:
    """Add a salt column: ``salt`` modulo the slice count for ``hot`` keys (see ``find_hot_keys``), otherwise 0."""
    return _with_salt(
        rows,
        key,
        hot,
        salt_col,
        lambda n_slices: F.pmod(F.expr(salt), n_slices).cast("int"),
    )


def replicate_for_salts(
    lookup: DataFrame, key: str, hot: DataFrame, salt_col: str = "_slice"
) -> DataFrame:
    """Add a salt column, replicating the rows of ``hot`` keys (see ``find_hot_keys``) once per salt value."""
    return _with_salt(
        lookup,
        key,
        hot,
        salt_col,
        lambda n_slices: F.explode(F.sequence(F.lit(0), n_slices - 1)),
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
    salt: str = "spark_partition_id()",
) -> DataFrame:
    """Return ``rows.join(lookup, key, how)``, salting the hot keys of ``rows`` to spread them across tasks.

    The lookup rows of a hot key are replicated once per slice; all other keys join as usual. Adaptive query execution
    cannot handle this skew when the lookup is an aggregate that is already partitioned by the join key.

    ``sizes`` has two columns: the key and its row count or estimated cost. Pass it if available to avoid counting
    ``rows``. It only affects how work is distributed, never the result.

    ``salt`` is a SQL expression that selects a row's slice. Unlike a row hash, the default spreads exact duplicates,
    and unlike a random number, it is deterministic across task retries.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a salted join cannot be {how!r}: it would repeat unmatched lookup rows"
        )
    hot = find_hot_keys(rows.groupBy(key).count() if sizes is None else sizes)
    salt_col = unique_column_name("_slice", rows, lookup)
    salted = add_salt(rows, key, hot, salt, salt_col)
    return salted.join(
        replicate_for_salts(lookup, key, hot, salt_col), [key, salt_col], how
    ).drop(salt_col)


def salted_join_if_large(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    n_rows: int | None,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Use ``salted_join`` if ``n_rows``, an upper bound on rows per key, allows hot keys; otherwise a plain join."""
    return (
        salted_join(rows, lookup, key, how, sizes)
        if is_hot_key(n_rows)
        else rows.join(lookup, key, how)
    )


def join_endpoint_attributes(
    links: DataFrame, pages: DataFrame, sizes: DataFrame | None = None
) -> DataFrame:
    """Return the links between ``pages``, adding each page attribute as ``src_<name>`` and ``dst_<name>``."""
    links = joined = links.filter("dst IS NOT NULL")
    for endpoint in ("src", "dst"):
        prefixed_pages = pages.toDF(
            *(
                endpoint if name == "page" else f"{endpoint}_{name}"
                for name in pages.columns
            )
        )
        joined = salted_join(
            joined,
            prefixed_pages,
            endpoint,
            sizes=links.groupBy(endpoint).count() if sizes is None else sizes,
        )
    return joined


def null_safe_semi_join(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs in ``keys``, treating nulls as equal."""
    return rows.join(
        keys.selectExpr(f"`{key}` AS _wanted"),
        F.expr(f"`{key}` <=> _wanted"),
        "left_semi",
    )


def numbered_copies(counts: DataFrame, n: str = "n") -> DataFrame:
    """Replicate each row by its count in column ``n``, numbering ``copy`` from 1. Large counts span multiple tasks."""
    small_counts = counts.filter(F.col(n).between(1, ROWS_PER_SLICE)).withColumn(
        "_first", F.lit(1).cast("bigint")
    )
    slice_starts = F.expr(f"explode(sequence(1L, `{n}`, {ROWS_PER_SLICE}))")
    large_counts = counts.filter(F.col(n) > ROWS_PER_SLICE).withColumn(
        "_first", slice_starts
    )
    slices = small_counts.union(
        large_counts.repartition(
            counts.sparkSession.sparkContext.defaultParallelism, "_first"
        )
    )
    copy_numbers = F.expr(
        f"explode(sequence(_first, least(`{n}`, _first + {ROWS_PER_SLICE - 1})))"
    )
    return slices.withColumn("copy", copy_numbers).drop("_first", n)
