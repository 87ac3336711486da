"""Deterministic, size-bounded sampling of labelled texts for classifier training."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.llm.runtime import materialize

# Maximum fraction of the byte budget that a single text may use.
MAX_SAMPLE_FRACTION = 0.25

_LEVELS_PER_DOUBLING = 8


def prefilter_lowest_ranked(df: DataFrame, rows_needed: int) -> DataFrame:
    """Return at least the ``rows_needed`` rows with the lowest ``place``, or all rows if fewer.

    ``place`` is a non-negative random sort key. A global sort with a limit would send that many
    rows from every partition to one task, so a small histogram narrows down the candidates first.
    """
    df = materialize(df)
    bucket = F.floor(_LEVELS_PER_DOUBLING * F.log2(F.col("place") + 1))
    for bucket_id, row_count in sorted(df.groupBy(bucket).count().collect()):
        rows_needed -= row_count
        if rows_needed <= 0:
            return df.where(bucket <= bucket_id)
    return df


def collect_training_sample(
    examples: DataFrame, max_texts: int, max_bytes: int, handicap: Column | None = None
) -> pa.Table:
    """Collect distinct, untruncated ``(text, label)`` rows in hash order up to either limit.

    A row's sampling probability is inversely proportional to its ``handicap``. The sample depends
    only on the texts and labels, not on ids or partitioning.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64("text", "label"), 11).cast("double")
    ranked = examples.select(
        "text",
        "label",
        F.octet_length("text").alias("size"),
        (row_hash if handicap is None else row_hash * handicap).alias("place"),
    ).where(F.col("size") <= max_bytes * MAX_SAMPLE_FRACTION)
    candidates = prefilter_lowest_ranked(
        ranked.select("place", "size").distinct(), max_texts
    )
    lowest = candidates.orderBy("place").limit(max_texts).toArrow()
    selected_keys = lowest["place"].to_numpy()[
        np.cumsum(lowest["size"].to_numpy()) <= max_bytes
    ]
    sample = ranked.where(
        F.col("place") <= float(selected_keys.max(initial=-1))
    ).distinct()
    return sample.toArrow().sort_by("place").select(["text", "label"])
