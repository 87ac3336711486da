"""Test bounded, deterministic sampling of training data without a global sort."""

from pyspark.sql import functions as F

from kinfold.llm.sampling import prefilter_lowest_ranked, collect_training_sample


def test_prefilter_returns_lowest_ranks_with_few_extra_rows(spark):
    ranks_df = spark.range(0, 50_000, 1, 16).select(
        F.abs(F.xxhash64("id") / 2).alias("place")
    )
    selected_ranks = sorted(
        row.place for row in prefilter_lowest_ranked(ranks_df, 2000).collect()
    )
    assert 2000 <= len(selected_ranks) < 2400
    assert (
        selected_ranks
        == sorted(ranks_df.toArrow()["place"].to_pylist())[: len(selected_ranks)]
    )
    assert prefilter_lowest_ranked(ranks_df.limit(5), 2000).count() == 5
    assert prefilter_lowest_ranked(ranks_df.limit(0), 2000).isEmpty()


def test_sample_respects_limits_regardless_of_duplicates_and_partitioning(spark):
    examples = spark.range(1000, 4000).selectExpr(
        "'text ' || id AS text", "id % 2 AS label"
    )
    sample = collect_training_sample(examples, max_texts=100, max_bytes=10_000)
    assert len(sample) == 100

    first_row_literals = [F.lit(value) for value in sample.to_pylist()[0].values()]
    with_duplicates = examples.union(
        spark.range(5000).select(*first_row_literals)
    ).repartition(7)
    assert (
        collect_training_sample(with_duplicates, max_texts=100, max_bytes=10_000)
        == sample
    )
    assert collect_training_sample(examples, max_texts=100, max_bytes=90) == sample[:10]
