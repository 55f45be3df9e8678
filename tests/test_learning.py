"""Tests for the ML models, evaluated on held-out flows or against brute-force results."""

from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from flowloom.functions import kernels
from flowloom.learning import neighbours
from flowloom.learning.clustering import cluster_by_behaviour
from flowloom.learning.embeddings import learn_embeddings
from flowloom.operators.sizing import local_table
from flowloom.queries.features_sql import FEATURES
from flowloom.sources.tables import read_table


def compute_roc_auc(is_attack, scores):
    attack_scores = scores[is_attack][:, None]
    benign_scores = scores[~is_attack]
    return float(
        np.mean((attack_scores > benign_scores) + (attack_scores == benign_scores) / 2)
    )


def test_identical_flows_form_one_cluster(spark):
    flows = spark.range(5).selectExpr("id", "7 AS x")
    rows = cluster_by_behaviour(flows, ["id"], measures=["x"]).collect()
    assert sorted(rows) == [(i, 0, 0.0) for i in range(5)]


def test_large_partition_is_fully_clustered_with_bounded_task_size(spark, monkeypatch):
    original_fit, partition_sizes = KMeans.fit, []

    def spy_fit(kmeans, points):
        partition_sizes.extend(
            row[1] for row in points.groupBy(spark_partition_id()).count().collect()
        )
        return original_fit(kmeans, points)

    monkeypatch.setattr(KMeans, "fit", spy_fit)
    flows = spark.range(0, 300_000, 1, 1).selectExpr(
        "0 AS key", "IF(id % 10 = 0, 5, NULL) AS x"
    )
    clustered = cluster_by_behaviour(flows, ["key"], 2, ["x"])
    cluster_stats = (
        clustered.groupBy("cluster_id")
        .agg(F.count("*"), F.max("squared_distance"))
        .collect()
    )
    assert sorted(row[1] for row in cluster_stats) == [30_000, 270_000]
    assert all(row[2] < 1e-12 for row in cluster_stats)
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) <= 250_000


def test_clients_of_same_service_have_similar_embeddings(spark):
    rows = [
        (f"client{n}", f"server{n // 2}", [22, 53, 80, 443, n + 1024][n % 5], 6)
        for n in range(3000)
    ]
    rows.append(("hermit", None, None, None))
    flows = local_table(
        spark, rows, "src_ip string, dst_ip string, dst_port int, protocol int"
    )
    vectors = {row.ip: row.embedding for row in learn_embeddings(flows).collect()}
    assert np.linalg.norm(vectors["hermit"]) == 1
    groups = [
        np.array([vectors[f"client{n}"] for n in range(port_idx, 3000, 5)])
        for port_idx in range(4)
    ]
    centroids = np.array([group[:300].mean(axis=0) for group in groups])
    for group_idx, group in enumerate(groups):
        assert np.mean((group[300:] @ centroids.T).argmax(axis=1) == group_idx) > 0.99
        # Each client in the group uses a different server, so their embeddings must be distinct.
        assert np.triu(group @ group.T, 1).max() < 1 - 1e-6


def test_sample_source_ips_with_same_dst_port_have_similar_embeddings(
    spark, sample_dir
):
    flows = read_table(spark, str(Path(sample_dir).with_name("sf0.1")), "stored_flows")
    vectors = {row.ip: row.embedding for row in learn_embeddings(flows).collect()}
    flows_pdf = flows.select("src_ip", "dst_ip", "dst_port").toPandas()
    ports_by_ip = (
        flows_pdf[~flows_pdf.src_ip.isin([*flows_pdf.dst_ip, ""])]
        .groupby("src_ip")
        .dst_port
    )
    single_port = ports_by_ip.first()[ports_by_ip.nunique(dropna=False) == 1].dropna()
    top_port_ips = [
        single_port[single_port == port].index
        for port in single_port.value_counts().index[:4]
    ]
    groups = [np.array([vectors[ip] for ip in ips]) for ips in top_port_ips]
    centroids = np.array([group.mean(axis=0) for group in groups])
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    for group_idx, group in enumerate(groups):
        assert np.mean((group @ centroids.T).argmax(axis=1) == group_idx) > 0.9


def assert_nearest_neighbors(rows, vectors, k):
    rows_by_ip = defaultdict(list)
    for row in sorted(rows):
        rows_by_ip[row.ip].append(row)
    matrix = np.array(list(vectors.values()))
    for index, (ip, vector) in enumerate(vectors.items()):
        expected_top_k = -np.sort(-np.delete(matrix @ vector, index))[:k]
        assert [row.rank for row in rows_by_ip[ip]] == list(
            range(1, len(expected_top_k) + 1)
        )
        assert (
            len({ip, *(row.neighbour for row in rows_by_ip[ip])})
            == len(expected_top_k) + 1
        )
        similarities = [
            np.dot(vector, vectors[row.neighbour]) for row in rows_by_ip[ip]
        ]
        assert np.allclose(
            [row.similarity for row in rows_by_ip[ip]], similarities, rtol=0, atol=1e-9
        )
        assert np.all(expected_top_k - similarities <= 1e-9)


def search_clustered_vectors(spark, monkeypatch, count, **search_options):
    """Run a k-NN search over dense and sparse clusters spanning several index partitions.

    One third of the vectors are identical.
    """
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 20)
    monkeypatch.setattr(neighbours, "DISTRICT_ROWS", 25)
    monkeypatch.setattr(kernels, "_CELL_ROWS", 4)
    monkeypatch.setattr(neighbours, "LANE_ROWS", 100)
    rng = np.random.default_rng(3)
    points = rng.normal(size=(12, 6))[rng.integers(12, size=count)]
    points += rng.normal(size=points.shape) * rng.choice(
        [1e-7, 0.1, 1], size=(count, 1)
    )
    points[: count // 3] = points[0]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = {f"host{i}": point for i, point in enumerate(points)}
    embeddings = local_table(
        spark, vectors.items(), "ip string, embedding array<double>"
    )
    return (
        neighbours.find_nearest_addresses(embeddings, 5, **search_options).collect(),
        vectors,
    )


@pytest.mark.parametrize("count", [1, 4, 900])
def test_exact_search_matches_brute_force(spark, monkeypatch, count):
    assert_nearest_neighbors(*search_clustered_vectors(spark, monkeypatch, count), 5)


def test_approximate_search_stays_within_approximation_factor(spark, monkeypatch):
    rows, vectors = search_clustered_vectors(spark, monkeypatch, 900, stretch=3)
    assert len(rows) == 5 * 900
    matrix = np.array(list(vectors.values()))
    for row in rows:
        true_distance = np.sort(np.linalg.norm(matrix - vectors[row.ip], axis=1))[
            row.rank
        ]
        assert (
            np.linalg.norm(vectors[row.neighbour] - vectors[row.ip])
            <= 3 * true_distance + 1e-6
        )


def test_search_probes_few_partitions_for_multi_service_hosts(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "DISTRICT_ROWS", 400)
    rng = np.random.default_rng(7)
    services = np.eye(26)[rng.integers(26, size=(6000, 2))].sum(axis=1)
    points = np.hstack([services, rng.uniform(-0.05, 0.05, size=(6000, 6))])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = {f"host{i}": point for i, point in enumerate(points)}
    embeddings = local_table(
        spark, vectors.items(), "ip string, embedding array<double>"
    )
    original_visit = neighbours._visit
    probe_counts = []

    def spy_visit(probes, *args):
        probe_counts.append(probes.count())
        return original_visit(probes, *args)

    monkeypatch.setattr(neighbours, "_visit", spy_visit)
    assert_nearest_neighbors(
        neighbours.find_nearest_addresses(embeddings, 5).collect(), vectors, 5
    )
    assert sum(probe_counts) < len(vectors) / 2


def test_vectors_too_close_for_single_precision_are_ranked_exactly(spark, monkeypatch):
    monkeypatch.setattr(kernels, "_CELL_ROWS", 8)
    points = 1 + np.random.default_rng(9).normal(size=(300, 8)) * 3e-4
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = {f"host{i}": point for i, point in enumerate(points)}
    embeddings = local_table(
        spark, vectors.items(), "ip string, embedding array<double>"
    )
    assert_nearest_neighbors(
        neighbours.find_nearest_addresses(embeddings, 5).collect(), vectors, 5
    )
