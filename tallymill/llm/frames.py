"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallymill.columns import unique_column_name
from tallymill.llm.arrays import SLICE_BYTES, release_memory, row_slices

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Maximum number of classes a model can be fitted on.
MAX_LABELS = 1_000
# Maximum number of 64-bit words in a join's bitmap filter.
MAX_BITMAP_WORDS = 1 << 20


def with_computed_columns(
    df: DataFrame,
    schema: str,
    compute: Callable[..., Columns],
    text: str = "text",
    others: Sequence[str] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to size-bounded slices of ``text`` and ``others``.

    Only those input columns are sent to Python, and there is no shuffle. Invalid UTF-8 bytes in ``text`` are replaced
    with U+FFFD. Existing columns with the same names as those in ``schema`` are replaced.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_schema))

    def compute_batch(*inputs: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(arrow_fields))]
        for row_slice in row_slices(inputs[0], slice_bytes):
            computed = compute(*(column[row_slice] for column in inputs))
            columns = [
                pa.array(computed[field.name], field.type) for field in arrow_fields
            ]
            chunks.append(pa.StructArray.from_arrays(columns, fields=arrow_fields))
            release_memory()
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so that the optimiser does not duplicate the call in downstream filters.
    compute_udf = F.arrow_udf(compute_batch, output_schema).asNondeterministic()
    struct_col = unique_column_name("_computed", df)
    computed_df = df.withColumn(struct_col, compute_udf(to_valid_utf8(text), *others))
    return computed_df.withColumns(
        {name: F.col(struct_col)[name] for name in output_schema.names}
    ).drop(struct_col)


def to_valid_utf8(text: str = "text") -> Column:
    """Convert the column to valid UTF-8, as required by Arrow."""
    return F.make_valid_utf8(F.col(text).cast("string")).alias(text)


def row_key() -> Column:
    """Return a key that identifies a document row even if ``doc_id`` is null or duplicated.

    Rows share a key only if both their id and text match.
    """
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def split_by_bitmap_filter(
    df: DataFrame, small_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` may be in ``small_df`` and rows whose key is not.

    Uses a broadcast bitmap of at most ``MAX_BITMAP_WORDS`` rows. With too many keys the bitmap saturates and every row
    is treated as a possible match.
    """
    word_idx = F.pmod(F.xxhash64(key), F.lit(MAX_BITMAP_WORDS))
    bit_mask = F.expr(f"shiftleft(1L, hash(`{key}`))")
    word_col = unique_column_name("_word", df)
    bits_col = unique_column_name("_bits", df)
    bitmap = F.broadcast(
        small_df.groupBy(word_idx.alias(word_col)).agg(
            F.bit_or(bit_mask).alias(bits_col)
        )
    )
    might_match = (word_idx == F.col(word_col)) & (
        bit_mask.bitwiseAND(F.col(bits_col)) != 0
    )
    return df.join(bitmap, might_match, "left_semi"), df.join(
        bitmap, might_match, "left_anti"
    )


def prefiltered_join(
    df: DataFrame, small_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an ``inner`` or ``left`` join, using ``split_by_bitmap_filter`` to avoid shuffling most unmatched rows."""
    candidates_df, unmatched_df = split_by_bitmap_filter(df, small_df, key)
    joined_df = candidates_df.join(small_df, key, how)
    return (
        joined_df
        if how == "inner"
        else unmatched_df.unionByName(joined_df, allowMissingColumns=True)
    )


def join_on_row_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join ``results`` to ``docs``, matching ``_row`` to ``row_key()``. Unmatched rows get null result columns."""
    join_key = unique_column_name("_row", docs)
    keyed_df = docs.drop(*results.drop("_row").columns).withColumn(join_key, row_key())
    return prefiltered_join(
        keyed_df, results.withColumnRenamed("_row", join_key), join_key, "left"
    ).drop(join_key)


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in ``[0, 1)`` that is stable across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / (1 << 52)


def training_sample(
    df: DataFrame, id_column: str, label: str, per_label: int
) -> DataFrame:
    """Return a stratified sample of about ``per_label`` rows per label, selected by hashing the id.

    Labels with fewer rows are kept in full, and rows with a null label are dropped. The added ``_share`` column is
    ``per_label`` divided by the label's row count.
    """
    labelled_df = df.where(F.col(label).isNotNull())
    counts = labelled_df.groupBy(label).count().orderBy(label).take(MAX_LABELS + 1)
    if len(counts) > MAX_LABELS:
        raise ValueError(f"{label} has more than {MAX_LABELS} values")
    fractions = F.map_from_arrays(
        F.lit([value for value, _ in counts]), F.lit([per_label / n for _, n in counts])
    )
    fraction = fractions[F.col(label)] if counts else F.lit(1.0)
    return labelled_df.withColumn("_share", fraction).where(
        uniform(id_column, F.lit("sample")) < F.col("_share")
    )
