"""Tests for sampling and feature preprocessing."""

import math
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from flowloom.operators import sampling
from flowloom.operators.features import fit_transform, fit_features, preprocess
from flowloom.operators.profiles import (
    count_distinct_values,
    drop_constants,
    summarise_measures,
)
from flowloom.operators.sampling import sample_exact
from flowloom.operators.sizing import local_table
from flowloom.queries import features as jobs
from flowloom.queries.features_sql import build_features_sql
from flowloom.sources import feature_files
from flowloom.sources.feature_files import load_fit, save_fit, write_features
from flowloom.sources.versions import SnapshotTable
from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    run_sql,
)


@pytest.fixture(scope="module")
def day(spark):
    rows = [
        (1, 80, 2, 4.0, 0, 0, "Benign"),
        (2, 443, 4, INF, 0, None, "BENIGN"),
        (3, 80, 4, NAN, 0, 0, "Benign"),
        (4, 443, 4, 4.0, 0, None, "Flood"),
        (5, 80, 5, -INF, 0, 0, "Sweep"),
        (6, 443, 5, None, 0, None, None),
        (7, 80, 7, 4.0, 0, 0, " Benign"),
        (8, 443, 9, 4.0, 0, None, "Benign"),
    ]
    schema = "id int, port int, duration int, `Byts/s.` double, psh int, urg int, label string"
    return local_table(spark, rows, schema)


def test_preprocess_matches_hand_computed_values(day):
    features = preprocess(day, keys=["id"])
    assert features.columns == ["id", "port", "duration", "Byts/s.", "urg", "label"]
    expected = [
        (1, -1.0, -1.5, 1.0, 0.0, 3),
        (2, 1.0, -0.5, -1.0, 0.0, 2),
        (3, -1.0, -0.5, -1.0, 0.0, 3),
        (4, 1.0, -0.5, 1.0, 0.0, 4),
        (5, -1.0, 0.0, -1.0, 0.0, 5),
        (6, 1.0, 0.0, -1.0, 0.0, 1),
        (7, -1.0, 1.0, 1.0, 0.0, 0),
        (8, 1.0, 2.0, 1.0, 0.0, 3),
    ]
    assert_same_rows(features.collect(), expected)


def test_constant_columns_are_dropped_unless_explicitly_kept(day):
    assert preprocess(day.where("label = 'Benign'")).columns[-1] == "urg"
    assert preprocess(day.where("id = 1")).columns == []
    assert preprocess(day.where("id = 1"), keep=["id"]).collect() == [(1,)]
    empty_df = day.where("id < 0")
    assert preprocess(empty_df) is empty_df


def test_preprocess_handles_mixed_column_types(spark):
    schema = "price decimal(5, 1), ratio float, flag boolean, tags map<string, int>, day date, label int"
    rows = [
        (Decimal("1.0"), NAN, True, [("a", 1)], date(2025, 1, 1), 10),
        (Decimal("3.0"), 2.0, None, [("a", 1)], None, 2),
    ]
    features = preprocess(local_table(spark, rows, schema))
    assert features.columns == ["price", "ratio", "flag", "day", "label"]
    expected = [(-1.0, -1.0, True, date(2025, 1, 1), 0), (1.0, 1.0, False, None, 1)]
    assert_same_rows(features.collect(), expected)


def test_input_columns_do_not_collide_with_temporary_columns(spark):
    names = [
        "value",
        "position",
        "integers",
        "finite",
        "rank",
        "count",
        "label_text",
        "label_code",
    ]
    df = spark.range(4).selectExpr(
        *[f"id AS {name}" for name in names], "string(id) AS label"
    )
    features = preprocess(df, sample_size=2)
    assert features.columns == df.columns
    assert sorted(features.collect()) == [(*[-1.0] * 8, 0), (*[1.0] * 8, 1)]


def test_distinct_value_edge_cases(spark):
    schema = (
        "zeros double, gaps double, far double, huge bigint, text string, none string"
    )
    rows = [(0.0, NAN, INF, 2**62, "", None), (-0.0, None, -INF, 2**62 + 1, None, None)]
    df = local_table(spark, rows, schema)
    assert drop_constants(df).columns == ["far", "huge", "text"]
    counts = dict(count_distinct_values(df, df.columns).collect())
    assert counts == {"zeros": 1, "gaps": 1, "far": 2, "huge": 2, "text": 2, "none": 1}


def test_drop_constants_keeps_columns_that_vary_only_in_last_row(spark):
    df = spark.range(50_000).selectExpr(
        "id = 49999 AS a", "int(id = 49999) AS b", "1 AS c"
    )
    assert drop_constants(df).columns == ["a", "b"]


def test_mean_and_std_are_numerically_stable(spark):
    df = spark.range(0, 999, 1, 7).selectExpr("0.1d AS same", "1e12 + id % 3 AS offset")
    summary = {
        row.measure_name: row for row in summarise_measures(df, df.columns).collect()
    }
    assert (summary["same"].filled_mean, summary["same"].filled_std) == (0.1, 0.0)
    assert summary["offset"].filled_std == pytest.approx(math.sqrt(2 / 3), rel=1e-4)


def test_saved_fit_applies_to_new_flows(spark, day, tmp_path):
    save_fit(spark, fit_features(day, keep=["id"]), str(tmp_path / "fit"))
    new_flows = local_table(
        spark, [(9, 80, 11, 8.0, 5, 3, "Unheard of")], day.schema.toDDL()
    )
    features = load_fit(spark, str(tmp_path / "fit")).apply(new_flows)
    assert_same_rows(features.collect(), [(9, -1.0, 3.0, 3.0, 3.0, None)])


def test_high_cardinality_labels_are_encoded_without_broadcast(spark, as_if_large):
    flows = spark.range(6000).selectExpr(
        "id", "IF(id % 3 = 0, 'Benign', string(id)) AS label"
    )
    labels = dict(flows.collect())
    codes = {label: code for code, label in enumerate(sorted(set(labels.values())))}
    features = preprocess(flows, keys=["id"])
    assert "Broadcast" not in get_executed_plan(features)
    assert dict(features.collect()) == {
        key: codes[label] for key, label in labels.items()
    }


def test_rerun_replaces_entire_snapshot(spark, tmp_path):
    snapshots = SnapshotTable(spark, str(tmp_path))
    features = spark.range(6).selectExpr("concat('day', id % 3) AS source_day", "id")
    first_path = write_features(features, snapshots)
    assert len(list(tmp_path.glob("*/source_day=*"))) == 3
    write_features(features.where("id < 2"), snapshots)
    assert sorted(snapshots.read().collect()) == [("day0", 0), ("day1", 1)]
    assert snapshots.unused_folders() == [first_path]
    write_features(features.drop("source_day"), snapshots)
    assert sorted(snapshots.read().collect()) == list(zip(range(6)))


@pytest.mark.parametrize(
    "size, kept", [(None, 8), (0, 8), (1, 1), (7, 7), (8, 8), (9, 8)]
)
def test_sample_sizes(day, size, kept):
    assert sample_exact(day, size, ["id"]).count() == kept


def test_sample_rejects_invalid_arguments(day):
    with pytest.raises(ValueError, match="negative"):
        sample_exact(day, -1, ["id"])
    with pytest.raises(ValueError, match="8 rows"):
        sample_exact(day, 20, ["id"], row_count=100)


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(100_000).selectExpr(
        "string(id % 7) AS day", "id DIV 7 AS line", "id"
    )
    sample = sample_exact(df, 20_000, ["day", "line"])
    assert "Exchange" not in get_executed_plan(sample)
    rows = set(sample.collect())
    assert len(rows) == 20_000
    decile_counts = Counter(row.id // 10_000 for row in rows)
    assert all(
        abs(decile_counts[decile] - 2000) < 5 * math.sqrt(2000) for decile in range(10)
    )
    assert (
        set(sample_exact(df.repartition(3), 20_000, ["day", "line"]).collect()) == rows
    )
    assert set(sample_exact(df, 20_000, ["day", "line"], seed=1).collect()) != rows


def test_sampling_widens_hash_range_that_misses_cutoff(spark, monkeypatch):
    expected = sample_exact(spark.range(50_000), 9000, ["id"]).collect()
    monkeypatch.setattr(sampling, "BAND_DEVIATIONS", 0.001)
    assert sample_exact(spark.range(50_000), 9000, ["id"]).collect() == expected


def test_sample_size_is_exact_despite_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(sampling, "keyed_hash", lambda *_: col("id") % 2)
    assert sample_exact(spark.range(1000), 123, ["id"]).count() == 123


def test_duplicate_rows_without_keys_are_sampled_independently(spark):
    rows = sample_exact(spark.range(2000).selectExpr("id % 2 AS x"), 1000).collect()
    assert len(rows) == 1000 and 400 < Counter(rows)[(0,)] < 600


def test_sampled_flows_and_features_match_sql(spark, rows_of, any_dir):
    rows = rows_of(jobs.sample_flows_exact)
    assert len(rows) == math.ceil(
        run_sql("SELECT count(*) FROM flows", any_dir)[0][0] / 2
    )
    sample_sql = (
        f"(SELECT * FROM flows WHERE flow_id IN {[row.flow_id for row in rows]})"
    )
    assert_same_rows(rows, run_sql(sample_sql, any_dir))
    expected_sql = build_features_sql(sample_sql, sample_sql, "flow_id, source_day")
    assert_matches_sql(
        jobs.preprocess_sampled_flows(spark, any_dir), expected_sql, any_dir
    )


def test_extreme_values_scale_to_zero_mean_and_unit_variance(spark):
    rows = [
        (1e200, 1.7e308, 2**60),
        (1.0, -1.7e308, 2**60 + 1),
        (None, 1.7e308, 2**60 + 5),
    ]
    flows = local_table(spark, rows, "outlier double, widest double, close bigint")
    features = preprocess(flows).toPandas()
    assert list(features.mean()) == pytest.approx([0, 0, 0], abs=1e-12)
    assert list(features.std(ddof=0)) == pytest.approx([1, 1, 1])


def test_features_and_fit_are_published_atomically(spark, tmp_path, monkeypatch):
    flows = spark.range(4).selectExpr(
        "id", "repeat('long', 80 * int(id % 2)) AS source_day"
    )
    features, fit = fit_transform(flows)
    table = SnapshotTable(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(feature_files, "save_fit", lambda *_: 1 / 0)
        write_features(features, table, fit)
    assert not table.exists()
    write_features(features, table, fit)
    assert sorted(table.read().collect()) == sorted(features.collect())
