"""Tests for the utilities that keep jobs safe on large and skewed data."""

import itertools
from collections import Counter
from types import SimpleNamespace

import pytest

from flowloom.operators import sizing
from flowloom.operators.ordering import add_row_index_by_group, add_running_totals
from flowloom.operators.reshaping import with_totals
from flowloom.operators.sizing import collect_bounded, materialize
from flowloom.queries import addresses, enrichment, profiles
from flowloom.session import get_shared_folder
from flowloom.sources.tables import read_requested_days
from tests.support import assert_same_rows, get_executed_plan, write_tables


def test_row_index_is_contiguous_across_partitions(spark, as_if_large):
    df = spark.range(5000).selectExpr(
        "IF(id % 10 = 0, 'a', 'b') AS kind", "string(id) AS text"
    )
    groups = add_row_index_by_group(df, "kind", ["a", "b", "c"], "text", "number")
    assert [group.rows for group in groups.values()] == [500, 4500, 0]
    for group in groups.values():
        assert [index for _, index in sorted(group.table.collect())] == list(
            range(group.rows)
        )


def test_running_totals_accumulate_across_partitions(spark, as_if_large):
    df = spark.range(3000).selectExpr(
        "id < 100 AS small", "-id AS place", "id % 7 AS n"
    )
    rows = sorted(add_running_totals(df, ["small"], "place", ["n"]).collect())
    for _, group in itertools.groupby(rows, lambda row: row.small):
        group = list(group)
        expected = list(itertools.accumulate(row.n for row in group))
        assert [row.n_so_far for row in group] == expected
        assert {row.n_total for row in group} == {expected[-1]}


def test_broadcast_depends_on_byte_size_not_row_count(spark, configure):
    configure({"spark.flowloom.broadcastLimitBytes": "10000"})

    def get_join_plan(width):
        lookup_df = spark.range(10).selectExpr(
            "id", f"array(repeat('x', {width})) AS texts"
        )
        return get_executed_plan(
            spark.range(10**7).join(materialize(lookup_df).for_join(), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(
        10
    ) and "Broadcast" not in get_join_plan(2000)


def test_hot_key_is_salted_when_lookup_is_large(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_SALT", 200)
    df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key", "1 AS n")
    totals_df = with_totals(df, ["key"], {"total": "n"})
    rows = totals_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert sorted(row.id for row in rows) == list(range(30_000))
    assert all(row.total == (1 if row.key else 10_000) for row in rows)
    assert max(Counter(row.task for row in rows).values()) < 6000


@pytest.mark.parametrize(
    "job", [enrichment.replace_lab_addresses, addresses.address_components]
)
def test_results_survive_loss_of_all_shuffle_output(spark, awkward_dir, job):
    result_df = job(spark, awkward_dir)
    expected = result_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    host = spark_env.blockManager().blockManagerId().host()
    spark_env.mapOutputTracker().removeOutputsOnHost(host)
    assert spark._jsc.getPersistentRDDs().isEmpty()
    assert_same_rows(result_df.collect(), expected)


def test_duplicate_requests_do_not_count_toward_collect_limit(spark, tmp_path):
    requests = enumerate(["b", *["a", "b"] * (sizing.COLLECT_ROW_LIMIT // 2)])
    data_dir = write_tables(tmp_path, {"day_requests": requests})
    assert read_requested_days(spark, data_dir) == ["b", "a"]


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), "days", limit=5)) == 5
    with pytest.raises(ValueError, match="more than 5 days"):
        collect_bounded(spark.range(6), "days", limit=5)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = get_executed_plan(profiles.label_distribution(spark, sample_dir))
    assert "ReadSchema: struct<label:string>" in plan and "[IsNotNull(label)]" in plan


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
