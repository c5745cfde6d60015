"""Apply a Python generator to the sorted rows of each group in a DataFrame."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_OUTPUT_BATCH_ROWS = 10_000


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    result_ddl: str,
    num_partitions: int | None = None,
    partition_id: Column | None = None,
) -> DataFrame:
    """Stream each group's non-key columns through ``func`` and prefix its output with the keys.

    Unlike ``applyInPandas``, this never loads a whole group into memory: Spark sorts, spilling if
    needed, and Python processes one Arrow batch at a time. Integer columns must not contain nulls.
    If ``num_partitions`` is omitted, adaptive query execution chooses the partition count. If it is
    set, ``partition_id`` can compute a group's partition from its keys, which spreads large groups
    more evenly than hash partitioning.
    """
    value_columns = [name for name in df.columns if name not in keys]
    key_fields = StructType([df.schema[key] for key in keys]).toNullable()
    schema = StructType([*key_fields, *StructType.fromDDL(result_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def to_tuples(batch: pa.RecordBatch, columns: Sequence[str]) -> Iterator[tuple]:
        return zip(
            *(batch[name].to_numpy(zero_copy_only=False).tolist() for name in columns)
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = chain.from_iterable(
            zip(to_tuples(batch, keys), to_tuples(batch, value_columns))
            for batch in batches
        )
        results = (
            key + result
            for key, group in groupby(pairs, itemgetter(0))
            for result in func(map(itemgetter(1), group))
        )
        while chunk := list(islice(results, _OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    if num_partitions is None:
        partitioned = df.repartition(*keys)
    elif partition_id is None:
        partitioned = df.repartition(num_partitions, *keys)
    else:
        partitioned = df.repartitionById(num_partitions, partition_id)
    return partitioned.sortWithinPartitions(*keys, *order_by).mapInArrow(
        process_partition, schema
    )
