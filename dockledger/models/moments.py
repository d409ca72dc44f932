"""Aggregate any number of rows into fixed-size matrix statistics."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sparse_vector(index: Column, value: Column) -> Column:
    """Aggregate rows into a map from index to value, skipping rows with a negative index."""
    entry = F.when(index >= 0, F.struct(index.cast("int"), value))
    return F.map_from_entries(F.collect_list(entry))


def dense_vector(sparse_column: str, size: int) -> Column:
    """Convert a ``sparse_vector`` column to an array, filling missing indices with 0."""
    indices = F.sequence(F.lit(0), F.lit(size - 1))
    return F.transform(
        indices, lambda index: F.zeroifnull(F.try_element_at(sparse_column, index))
    )


def sum_batch_matrices(
    vectors: DataFrame,
    statistic: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum a matrix statistic over all batches of a single-column DataFrame of equal-length arrays.

    ``statistic`` runs on the executors and receives each batch as a matrix with one row per array.
    Spark sums the results, and only the final matrix of the given ``shape`` is collected.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in filter(len, batches):
            total += statistic(
                batch.column(0).flatten().to_numpy().reshape(len(batch), -1)
            )
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partial_sums = vectors.mapInArrow(sum_partition, "cell bigint, value double")
    total = np.zeros(shape)
    for index, value in partial_sums.groupBy("cell").sum("value").collect():
        total.flat[index] = value
    return total
