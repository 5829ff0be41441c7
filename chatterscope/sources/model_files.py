"""Convert models to and from DataFrames, and persist them as Parquet."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from chatterscope import files
from chatterscope.models import (
    MAX_CLUSTERS,
    ClusterModel,
    IdfModel,
    TopicModel,
    check_model_size,
)
from chatterscope.sources import schemas

_IDF_SCHEMA = "n bigint, df array<bigint>, idf array<double>, loads array<string>"


def clusters_from_table(centers: DataFrame) -> ClusterModel:
    """Build a cluster model from rows of ``cluster_id``, ``weight`` and ``center``."""
    rows = (
        centers.select("cluster_id", "weight", "center")
        .orderBy("cluster_id")
        .take(MAX_CLUSTERS + 1)
    )
    check_model_size(len(rows), max((len(row.center) for row in rows), default=0))
    ids, weights, vectors = zip(*rows)
    if len(set(ids)) < len(ids) or len(set(map(len, vectors))) > 1:
        raise ValueError(
            "cluster ids must be unique, and all centres must have the same length"
        )
    return ClusterModel(
        np.array(ids, np.int64), np.array(weights, float), np.array(vectors, float)
    )


def explode_centers(centers: DataFrame, *keys: str) -> DataFrame:
    """Explode centroids to long format for inspection: one row per cluster and bucket, rounded to nine decimals."""
    exploded = centers.select(
        *keys, "cluster_id", "weight", posexplode("center").alias("bucket", "value")
    )
    return exploded.select(
        *keys, "cluster_id", "bucket", "weight", F.round("value", 9).alias("coordinate")
    )


def save_clusters(spark: SparkSession, model: ClusterModel, path: str) -> None:
    """Write a model as a single Parquet file. Raise ``FileExistsError`` if the path already holds a complete model."""
    if files.is_complete(spark, path):
        raise FileExistsError(f"{path} already holds a model")
    table = pa.table(
        {
            "cluster_id": model.ids,
            "weight": model.weights,
            "center": list(model.centers),
        }
    )
    spark.createDataFrame(table).coalesce(1).write.parquet(path, mode="append")


def read_clusters(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.CENTERS).parquet(path)


def load_clusters(spark: SparkSession, path: str) -> ClusterModel:
    return clusters_from_table(read_clusters(spark, path))


@dataclass(frozen=True)
class IdfStore:
    """Versioned storage for an IDF model. A version becomes visible only after its write completes."""

    spark: SparkSession
    folder: str

    def save(self, model: IdfModel) -> None:
        """Save the model as a new version, retaining earlier versions."""
        version = (
            max(
                files.list_partition_values(self.spark, self.folder, "version"),
                default=0,
            )
            + 1
        )
        load_ids = pa.array([model.loads], pa.list_(pa.string()))
        table = pa.table(
            {
                "n": [model.n],
                "df": [model.df],
                "idf": [model.weights],
                "loads": load_ids,
            }
        )
        self.spark.createDataFrame(table).write.parquet(
            f"{self.folder}/version={version}"
        )

    def _newest(self) -> DataFrame:
        for version in reversed(
            files.list_partition_values(self.spark, self.folder, "version")
        ):
            path = f"{self.folder}/version={version}"
            if files.is_complete(self.spark, path):
                return self.spark.read.schema(_IDF_SCHEMA).parquet(path)
        raise FileNotFoundError(f"no IDF model is saved in {self.folder}")

    def load(self) -> IdfModel:
        row = self._newest().first()
        return IdfModel(row.n, np.array(row.df, np.int64), tuple(row.loads))

    def table(self) -> DataFrame:
        """Return the latest version as rows of ``bucket``, ``n``, ``df`` and ``idf``."""
        doc_frequencies = self._newest().select(
            "n", "idf", posexplode("df").alias("bucket", "df")
        )
        return doc_frequencies.select(
            "bucket", "n", "df", col("idf")[col("bucket")].alias("idf")
        )


def save_topics(spark: SparkSession, model: TopicModel, model_dir: str) -> None:
    save_clusters(spark, model.clusters, f"{model_dir}/clusters")
    IdfStore(spark, f"{model_dir}/idf").save(model.idf)


def read_topic_centers(spark: SparkSession, model_dir: str) -> DataFrame:
    return read_clusters(spark, f"{model_dir}/clusters")


def load_topics(spark: SparkSession, model_dir: str) -> TopicModel:
    """Load a saved topic model. Raise if its IDF and its clusters have different bucket counts."""
    return TopicModel(
        IdfStore(spark, f"{model_dir}/idf").load(),
        clusters_from_table(read_topic_centers(spark, model_dir)),
    )
