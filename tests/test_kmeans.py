"""Tests for the k-means update step against hand-computed examples and MLlib."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.mllib.clustering import StreamingKMeansModel
from pyspark.mllib.feature import IDF
from pyspark.mllib.linalg import Vectors

from chatterscope.functions.vectors import DenseSpace, TermSpace
from chatterscope.models import MLLIB_RULE, ClusterModel, UpdateRule
from chatterscope.operators import cluster_quality, kmeans
from chatterscope.operators.tfidf import fit_idf
from tests import brute_force
from tests.support import collect_sorted_tuples


def make_model(centers, weights):
    return ClusterModel(
        np.arange(len(centers)), np.array(weights, float), np.array(centers, float)
    )


def dense(spark, points):
    return spark.createDataFrame(
        [(list(map(float, point)),) for point in points], "features array<double>"
    )


def documents(spark, bucket_lists):
    return spark.createDataFrame(
        list(enumerate(bucket_lists)), "row_id bigint, buckets array<int>"
    )


def random_documents(count, num_buckets):
    rng = np.random.default_rng(1)
    return [
        rng.integers(num_buckets, size=rng.integers(1, 9)).tolist()
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "unit, centers, weights",
    [
        ("points", [[1.6, 0.8], [28 / 3, 28 / 3]], [2.5, 1.5]),
        ("batches", [[1, 0.5], [29 / 3, 29 / 3]], [4, 3]),
    ],
)
def test_single_update_matches_hand_computed_values(spark, unit, centers, weights):
    initial_model = make_model([[0, 0], [10, 10]], [4, 4])
    model = kmeans.train(
        dense(spark, [[1, 1], [3, 1], [9, 9]]),
        DenseSpace(),
        initial_model,
        1,
        UpdateRule(0.5, unit),
    )
    assert np.allclose(model.centers, centers) and np.allclose(model.weights, weights)


def test_dying_cluster_is_replaced_by_splitting_largest_cluster():
    initial_model = make_model([[0, 0], [100, 100], [200, 200]], [0, 0, 0])
    update = initial_model.update(
        np.array([2, 0, 0]), np.array([[4, 0], [0, 0], [0, 0]]), UpdateRule()
    )
    assert update.split_from == {1: 0}
    assert update.after.weights.tolist() == [1, 1, 0]
    assert np.allclose(
        update.after.centers, [[2.002, 0.001], [1.998, -0.001], [200, 200]]
    )


@pytest.mark.parametrize("weight", [0.0, 3.0])
def test_update_and_assignment_match_mllib(spark, weight):
    rng = np.random.default_rng(7)
    points = rng.normal(size=(12, 4))
    initial_model = make_model([*rng.normal(size=(2, 4)), [50] * 4], [weight] * 3)
    mllib_model = StreamingKMeansModel(
        initial_model.centers, initial_model.weights.tolist()
    )
    mllib_model.update(spark.sparkContext.parallelize(points, 1), 0.5, "points")

    model = kmeans.train(
        dense(spark, points), DenseSpace(), initial_model, 1, MLLIB_RULE
    )
    assert np.allclose(model.centers, mllib_model.clusterCenters, rtol=0, atol=2e-15)
    assert np.allclose(model.weights, mllib_model.clusterWeights)
    if weight:
        assignments = kmeans.assign_clusters(
            dense(spark, points), DenseSpace(), model, MLLIB_RULE
        ).collect()
        assert [row.cluster_id for row in assignments] == [
            mllib_model.predict(point) for point in points
        ]


def test_random_centers_match_mllib(spark):
    mllib_kmeans = (
        spark._jvm.org.apache.spark.mllib.clustering.StreamingKMeans()
        .setK(3)
        .setRandomCenters(6, 2.0, 11)
    )
    model = kmeans.init_random_model(spark, 3, 6, weight=2.0, seed=11)
    assert model.centers.tolist() == [
        list(center.toArray()) for center in mllib_kmeans.latestModel().clusterCenters()
    ]
    assert model.weights.tolist() == [2.0] * 3


def test_idf_matches_mllib(spark):
    bucket_lists = random_documents(30, 10)
    vectors = [
        Vectors.dense(np.bincount(buckets, minlength=12)) for buckets in bucket_lists
    ]
    mllib_idf = IDF().fit(spark.sparkContext.parallelize(vectors, 1)).idf().toArray()
    assert np.allclose(fit_idf(documents(spark, bucket_lists), 12).weights, mllib_idf)


def test_model_is_bitwise_identical_across_partition_counts(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "FAN_IN", 2)
    documents_df = documents(spark, random_documents(200, 20))
    space = TermSpace(np.linspace(0.1, 3, 20))
    initial_model = kmeans.init_random_model(spark, 4, 20)
    single_partition_model, multi_partition_model = (
        kmeans.update_models(
            kmeans.VectorSet(documents_df.repartition(num_partitions), num_partitions),
            space,
            [initial_model],
            [UpdateRule()],
        )[0].after
        for num_partitions in (1, 7)
    )
    assert np.array_equal(single_partition_model.centers, multi_partition_model.centers)
    assert (
        single_partition_model.weights.sum()
        == multi_partition_model.weights.sum()
        == 200
    )


def test_sparse_distances_match_dense_for_long_and_empty_rows():
    bucket_lists = [[9], [], [0, 0, 3], list(range(10)) * 3_000]
    idf = np.linspace(0, 2, 10)
    vectors = np.array(
        [np.bincount(buckets, minlength=10) * idf for buckets in bucket_lists[1:]]
    )
    centers = vectors + 0.001
    actual = TermSpace(idf).rows(pa.array(bucket_lists)[1:]).sq_distances(centers)
    assert np.allclose(
        actual, brute_force.sq_distances(vectors, centers), rtol=1e-14, atol=1e-12
    )


def test_near_ties_resolve_to_lowest_cluster_id(spark):
    model = make_model([[1 + 1e-10], [-1]], [0, 0])
    assert collect_sorted_tuples(
        kmeans.assign_clusters(dense(spark, [[0]]), DenseSpace(), model), "cluster_id"
    ) == [(0,)]


def test_cluster_count_sweep_reseeds_empty_clusters(spark, monkeypatch):
    monkeypatch.setattr(
        cluster_quality,
        "_spread_seeds",
        lambda candidates, sizes, count, _: candidates[[0] * count],
    )
    documents_df = documents(spark, [[0]] * 300 + [[1], [2], [2, 2, 2]])
    sweep_df = cluster_quality.sweep_cluster_counts(
        documents_df, "row_id", TermSpace(np.ones(3)), [4, 6]
    )
    assert collect_sorted_tuples(
        sweep_df.select("k", "cluster_id").distinct().groupBy("k").count()
    ) == [(4, 4), (6, 4)]
    assert collect_sorted_tuples(sweep_df.select("sq_dist").distinct()) == [(0.0,)]


def test_silhouette_is_zero_with_single_non_empty_cluster(spark):
    model = make_model([[1, 1], [90, 90]], [0, 0])
    silhouettes_df = cluster_quality.compute_silhouettes(
        documents(spark, [[0], [1], [0, 1]]), TermSpace(np.ones(2)), model
    )
    assert collect_sorted_tuples(silhouettes_df) == [(0, 3, 0.0)]


@pytest.mark.parametrize(
    "settings", [{"decay": 1.5}, {"decay": -0.1}, {"decay_unit": "hours"}]
)
def test_update_rule_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        UpdateRule(**settings)
