"""Collect the most frequent words in a corpus."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LEVELS_PER_DOUBLING = 8


def collect_most_frequent(counts_df: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` rows with the highest ``occurrences``. Scans the input twice.

    A sort with a limit would send ``limit`` rows from every partition to a single task. Instead, a
    small histogram finds the frequency bin at which the limit is exceeded, and only rows in higher
    bins are collected.
    """
    frequency_bin = F.floor(_LEVELS_PER_DOUBLING * F.log2("occurrences"))
    predicate = F.lit(True)
    for bin_id, row_count in sorted(
        counts_df.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        limit -= row_count
        if limit < 0:
            predicate = frequency_bin > bin_id
            break
    return counts_df.where(predicate).toArrow().combine_chunks()
