import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from starweave.operators import nearest
from starweave.operators.histories import paginate_histories, merge_history_pages
from starweave.operators.joins import skew_safe_join
from starweave.operators.ordering import top_n_per_group, with_row_numbers
from starweave.operators.splits import (
    exact_sample_condition,
    rated_rows,
    resplit_holdout,
    assign_shuffled_batches,
)
from starweave.plans.preparation.jobs import epoch_minibatches
from starweave.plans.profiling.jobs import (
    approx_audience_by_bin,
    movie_bin_drift,
    split_previews,
)
from tests.support import assert_same_rows


def capture_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_filters_are_pushed_down_and_columns_are_pruned(
    spark, sample_dir, configure, capsys
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = capture_plan(movie_bin_drift(spark, sample_dir), capsys)
    assert "In(idx, [1,2,3])" in plan and "LessThanOrEqual(day_no,2243)" in plan
    assert "user_id" not in plan


def test_preview_limit_is_applied_before_the_shuffle(spark, sample_dir, capsys):
    assert (
        capture_plan(split_previews(spark, sample_dir), capsys).count("10, Partial")
        == 2
    )


@pytest.fixture
def skewed(spark):
    facts_df = spark.range(3000).selectExpr(
        "id AS row_id", "IF(id % 3 < 2, 7, NULLIF(id, 2)) AS key"
    )
    return facts_df, spark.range(1500).selectExpr("id AS key", "array(id, 1) AS value")


def test_skew_safe_join_broadcasts_only_small_tables(spark, skewed, configure, capsys):
    facts_df, lookup_df = skewed
    assert "SortMergeJoin" not in capture_plan(
        skew_safe_join(facts_df, lookup_df, "key"), capsys
    )
    configure({"spark.starweave.broadcastBytes": 50_000})
    assert "SortMergeJoin" in capture_plan(
        skew_safe_join(facts_df, lookup_df, "key"), capsys
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_safe_join_distributes_hot_key_without_losing_rows(
    skewed, as_if_large, how
):
    facts_df, lookup_df = skewed
    joined_df = skew_safe_join(facts_df, lookup_df, "key", how)
    assert_same_rows(
        joined_df.collect(), facts_df.join(lookup_df, "key", how).collect()
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.35 * sum(partition_sizes)


@pytest.mark.parametrize("large", [False, True])
def test_numbered_rows_are_ordered_across_partitions(spark, request, configure, large):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    if large:
        request.getfixturevalue("as_if_large")
    df = spark.range(1000).selectExpr(
        "IF(id % 10 = 0, id % 7, 3) AS file", "hash(id) AS key"
    )
    numbered_df = with_row_numbers(df, ["file"], ["key"])
    assert numbered_df.rdd.getNumPartitions() > 1
    expected_pdf = df.toPandas().sort_values(["file", "key"])
    expected_pdf["seq_no"] = expected_pdf.groupby("file").cumcount() + 1
    assert numbered_df.collect() == list(expected_pdf.itertuples(index=False))


@pytest.mark.parametrize("count", [2, 1500])
def test_top_n_per_group_with_small_and_large_n(spark, count):
    df = spark.range(4000).selectExpr("id % 2 AS side", "id")
    expected = [(n % 2, n, (3999 - n) // 2 + 1) for n in range(4000 - 2 * count, 4000)]
    assert_same_rows(
        top_n_per_group(df, ["side"], [desc("id")], count).collect(), expected
    )


@pytest.mark.parametrize("size", [0, 1, 777, 5000])
def test_sample_has_exact_size_regardless_of_partitioning(spark, size):
    df = spark.range(2**40, 2**40 + 5000).toDF("row_id")
    sample, repartitioned_sample = (
        set(source_df.filter(exact_sample_condition(source_df, size, seed=3)).collect())
        for source_df in (df, df.repartition(3))
    )
    assert len(sample) == size and sample == repartitioned_sample


def test_sample_has_exact_size_when_input_exceeds_histogram_resolution(spark):
    df = spark.range(20_000_000).toDF("row_id")
    assert df.filter(exact_sample_condition(df, 4_000_001, seed=0)).count() == 4_000_001


def test_sample_size_cannot_exceed_row_count(spark):
    with pytest.raises(ValueError, match="cannot draw"):
        exact_sample_condition(spark.range(5).toDF("row_id"), 6, seed=0)


def test_holdout_is_a_uniform_ten_percent_sample_of_probe(planted):
    pdf, other_seed_pdf = (resplit_holdout(planted, seed).toPandas() for seed in (0, 1))
    probe_pdf = pdf[pdf.idx == 4]
    holdout_pdf = pdf[pdf.set_name == "real_probe"]
    assert len(pdf) == planted.filter("idx < 5").count()
    assert len(holdout_pdf) == len(probe_pdf) // 10 and set(holdout_pdf.idx) == {4}
    assert (
        abs(
            (holdout_pdf.row_id < probe_pdf.row_id.median()).sum()
            - len(holdout_pdf) / 2
        )
        < 3 * len(holdout_pdf) ** 0.5
    )
    assert set(holdout_pdf.row_id) != set(
        other_seed_pdf[other_seed_pdf.set_name == "real_probe"].row_id
    )


def test_each_epoch_is_an_independent_permutation(spark, sample_dir):
    pdf = epoch_minibatches(spark, sample_dir).toPandas()
    positions = pdf.pivot(index="row_id", columns="epoch", values="seq_no").sort_index()
    assert list(positions) == [1, 2, 3] and (pdf.batch_no == pdf.seq_no // 1000).all()
    assert all(
        sorted(positions[epoch]) == list(range(len(positions))) for epoch in positions
    )
    correlations = np.corrcoef([*positions.T.to_numpy(), range(len(positions))])
    np.testing.assert_allclose(correlations, np.eye(4), atol=5 / len(positions) ** 0.5)


def test_shuffled_batches_do_not_depend_on_partitioning(odd_ratings):
    single_partition_df, multi_partition_df = (
        assign_shuffled_batches(odd_ratings.repartition(n), 2, 50, seed=1)
        for n in (1, 7)
    )
    assert_same_rows(single_partition_df.collect(), multi_partition_df.collect())


def test_merged_histories_do_not_depend_on_page_size(odd_ratings):
    small_pages_df, large_pages_df = (
        paginate_histories(rated_rows(odd_ratings), page_size)
        for page_size in (4, 1000)
    )
    assert small_pages_df.agg(F.max(F.size("movie_ids"))).first()[0] == 4
    assert_same_rows(
        *(
            merge_history_pages(df, odd_ratings).collect()
            for df in (small_pages_df, large_pages_df)
        )
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_audience_estimates_are_close_to_exact_distinct_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    pdf = spark.read.parquet(f"{data_dir}/ratings.parquet").toPandas()
    pdf = pdf.query("idx <= 3 and 1 <= rating <= 5 and 1 <= day_no <= 2243")
    bins = {-1: pdf, **dict(list(pdf.groupby((pdf.day_no - 1) * 30 // 2243)))}
    estimates = approx_audience_by_bin(spark, data_dir).collect()
    assert {row.time_bin for row in estimates} == set(bins)
    for time_bin, n_ratings, *approx_counts in estimates:
        keys = (["user_id"], ["movie_id"], ["user_id", "day_no"])
        exact_counts = [len(bins[time_bin].drop_duplicates(key)) for key in keys]
        assert n_ratings == len(bins[time_bin])
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=3)


def test_seen_pairs_per_tile_are_bounded_when_scoring_few_users(spark, monkeypatch):
    original_best_in_tile = nearest._best_in_tile

    def best_in_tile_with_limit(factors, excluded, *args):
        if excluded.num_rows > 1500:
            raise MemoryError(f"{excluded.num_rows} seen pairs in one tile")
        return original_best_in_tile(factors, excluded, *args)

    monkeypatch.setattr(nearest, "TILE_SEEN", 1000)
    monkeypatch.setattr(nearest, "_best_in_tile", best_in_tile_with_limit)
    users_df = spark.range(2).selectExpr("id AS user_id", "array(1D) AS factors")
    movies_df = spark.range(3).selectExpr(
        "id AS movie_id", "array(double(id)) AS factors"
    )
    seen_df = spark.range(30_000).selectExpr("id AS user_id", "2 - id % 2 AS movie_id")
    recommendations_df = nearest.recommend_top_movies(
        users_df, movies_df, seen_df, rank=1, count=1
    )
    assert sorted(recommendations_df.collect()) == [(0, 1, 1, 1.0), (1, 1, 2, 2.0)]
