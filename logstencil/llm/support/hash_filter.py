"""A size-bounded bitmap filter for approximate membership tests on hashes."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

MAX_WORDS = 1 << 22


def build_hash_filter(
    df: DataFrame, hash_col: str
) -> Callable[[np.ndarray], np.ndarray]:
    """Build an executor-side membership test for the 64-bit hashes in a materialized DataFrame.

    There are no false negatives. The broadcast bitmap has one 64-bit word per row, for a false
    positive rate of about 1/64. It is capped at ``MAX_WORDS``, so larger inputs raise that rate.
    """
    num_words = min(df.count() + 1, MAX_WORDS)
    nonzero_words = df.groupBy(
        expr(f"shiftrightunsigned({hash_col}, 6) % {num_words}")
    ).agg(expr(f"bit_or(shiftleft(1L, int({hash_col} & 63)))"))
    word_indices, bits = (
        values.to_numpy() for values in nonzero_words.toArrow().columns
    )
    words = np.zeros(num_words, np.int64)
    words[word_indices] = bits
    bitmap = df.sparkSession.sparkContext.broadcast(words.view(np.uint64))
    return (
        lambda hashes: bitmap.value[(hashes >> 6) % num_words] >> (hashes & 63) & 1 == 1
    )
