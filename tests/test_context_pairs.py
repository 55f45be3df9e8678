"""Tests for token-context pair counts. All flows and addresses are synthetic."""

from collections import Counter

import pytest

from flowloom.learning import embeddings
from flowloom.learning.embeddings import count_context_pairs
from flowloom.operators.reshaping import with_totals
from tests.support import get_executed_plan


def make_flows(spark, src_expr, dst_expr="id"):
    return spark.range(30_000).selectExpr(
        f"string({src_expr}) AS src_ip",
        f"string({dst_expr}) AS dst_ip",
        "id % 7 AS dst_port",
        "6 AS protocol",
    )


@pytest.fixture
def joined_sources(monkeypatch):
    """Spy on `with_totals` to record the source IP tokens whose totals are joined to their pairs."""
    source_tokens = set()

    def spy_with_totals(df, *args):
        source_tokens.update(
            row.token for row in df.filter("token LIKE 'ip:%'").collect()
        )
        return with_totals(df, *args)

    monkeypatch.setattr(embeddings, "with_totals", spy_with_totals)
    return source_tokens


def test_unskewed_sources_use_one_shuffle_and_no_join(spark, joined_sources):
    plan = get_executed_plan(count_context_pairs(make_flows(spark, "id % 10000")))
    assert not joined_sources and "REPARTITION" in plan
    assert plan.count("ShuffleQueryStage") == plan.count("Sort [") == 1


def test_skewed_tokens_are_distributed_across_partitions(
    spark, as_if_large, joined_sources, monkeypatch
):
    monkeypatch.setattr(embeddings, "FLOWS_PER_TASK", 200)
    monkeypatch.setattr("flowloom.operators.sizing.ROWS_PER_SALT", 200)
    pairs_df = count_context_pairs(make_flows(spark, "IF(id % 5 = 0, 0, id)"))
    rows = pairs_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert "ip:0" in joined_sources and len(joined_sources) < 2000
    for token, total in [("ip:0", 18_000), ("proto:6", 30_000)]:
        token_rows = [row for row in rows if row.token == token]
        assert sum(row.pair_count for row in token_rows) == total
        assert all(row.token_share == row.pair_count / total for row in token_rows)
        assert (
            max(Counter(row.task for row in token_rows).values()) < len(token_rows) / 2
        )


def test_duplicate_flows_are_aggregated_before_shuffle(spark):
    pairs_df = count_context_pairs(make_flows(spark, "id % 200", "id % 3"))
    assert "REPARTITION" not in get_executed_plan(pairs_df)
    assert sum(row.pair_count for row in pairs_df.collect()) == 5 * 30_000


@pytest.mark.parametrize(
    ("flows_per_task", "tasks"), [(50_000, 1), (7000, 5), (200, 24)]
)
def test_partition_count_scales_with_flow_count(
    spark, monkeypatch, flows_per_task, tasks
):
    monkeypatch.setattr(embeddings, "FLOWS_PER_TASK", flows_per_task)
    pairs_df = count_context_pairs(make_flows(spark, "id"))
    rows = pairs_df.selectExpr("token", "spark_partition_id() AS task").collect()
    assert len({row.task for row in rows if row.token.startswith("ip:")}) == tasks
