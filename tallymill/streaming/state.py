"""Per-key stateful processing for updates that need a key's previous value, which built-in aggregations do not expose.

State is kept in Spark's state store, so a micro-batch reads and writes only the keys it contains.
"""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import islice
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

# Number of Arrow batches a task aggregates at a time (500,000 rows at the default batch size).
BATCHES_PER_REDUCTION = 50

# Maps (previous state or None, new rows) to (new state, output rows) for one key. None of these include the key.
StateUpdateFn = Callable[[Any, list[tuple]], tuple[Any, Iterable[tuple]]]


def preaggregate_by_key(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Apply a map-side ``min``, ``max`` or ``sum`` to each measure by key, so that hot keys shuffle few rows."""
    selected_df = df.select(*keys, *measures)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_REDUCTION)):
            groups = (
                pa.Table.from_batches(chunk)
                .group_by(keys, use_threads=False)
                .aggregate(list(measures.items()))
            )
            reordered = groups.select(
                [*keys, *(f"{name}_{function}" for name, function in measures.items())]
            )
            yield from reordered.rename_columns([*keys, *measures]).to_batches()

    return selected_df.mapInArrow(aggregate_partition, selected_df.schema)


def update_state_by_key(
    df: DataFrame, update_fn: StateUpdateFn, schema: str, n_slots: int
) -> DataFrame:
    """Call ``update_fn`` for each key in a micro-batch, using the first column as the key.

    ``schema`` describes the output: the key followed by the emitted columns. Keys are hashed into ``n_slots`` state
    store entries. Numeric columns must not be null.
    """
    columns = df.columns
    output_schema = StructType.fromDDL(schema)

    def update_slot(
        _: tuple, pdfs: Iterator[pd.DataFrame], slot: GroupState
    ) -> Iterator[pd.DataFrame]:
        states = pickle.loads(slot.get[0]) if slot.exists else {}
        rows_by_key = defaultdict(list)
        output_rows = []
        for pdf in pdfs:
            for key, *row in zip(*(pdf[name].tolist() for name in columns)):
                rows_by_key[key].append(tuple(row))
        for key, new_rows in rows_by_key.items():
            states[key], results = update_fn(states.get(key), new_rows)
            output_rows += ((key, *result) for result in results)
        slot.update((pickle.dumps(states),))
        if output_rows:
            yield pd.DataFrame(output_rows, columns=output_schema.names, dtype=object)

    grouped = df.withColumn(
        "_slot", F.pmod(F.xxhash64(columns[0]), F.lit(n_slots))
    ).groupBy("_slot")
    return grouped.applyInPandasWithState(
        update_slot, schema, "states binary", "append", GroupStateTimeout.NoTimeout
    )
