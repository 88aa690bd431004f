"""K-means segmentation with optional principal components, and centroid reporting.

Features are imputed with their mean and standardized (mean 0, sample deviation 1) by
MLlib stages, clustered by ``KMeans`` (k-means||), and centroids are mapped back to
input units. Cluster numbers start at 1.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.ml.categories import CategoryTable
from visitlens.ml.models import SEED, cast_numeric, feature_stages, fill_empty, slot_features
from visitlens.session import materialize


class Segmentation:
    """Fitted k-means over standardized numeric features, directly or on principal components."""

    def __init__(self, df: DataFrame, features: list[str], k: int = 5, components: int | None = None,
                 seed: int = SEED):
        self.features = list(features)
        imp = [f"{c}__imp" for c in self.features]
        stages = [Imputer(inputCols=self.features, outputCols=imp, strategy="mean"),
                  VectorAssembler(inputCols=imp, outputCol="_raw"),
                  StandardScaler(inputCol="_raw", outputCol="_z", withMean=True, withStd=True)]
        space = "_z"
        if components:
            stages.append(PCA(k=components, inputCol="_z", outputCol="_pc"))
            space = "_pc"
        self.space = space
        data = cast_numeric(df, self.features)
        self.prep = Pipeline(stages=stages).fit(fill_empty(data, self.features))
        prepared = materialize(self.prep.transform(data))
        self.kmeans = KMeans(k=k, seed=seed, featuresCol=space, predictionCol="_cluster").fit(prepared)
        self.prepared = prepared
        scaler = self.prep.stages[2]
        self.mean = scaler.mean.toArray()
        self.std = scaler.std.toArray()
        self.pc = self.prep.stages[3].pc.toArray() if components else None

    def assign(self, df: DataFrame | None = None, name: str = "cluster") -> DataFrame:
        data = self.prepared if df is None else self.prep.transform(cast_numeric(df, self.features))
        out = self.kmeans.transform(data)
        return out.withColumn(name, (F.col("_cluster") + 1).cast("bigint"))

    def centers_in_space(self) -> list[np.ndarray]:
        return [np.asarray(c) for c in self.kmeans.clusterCenters()]

    def centers_in_input_units(self) -> list[np.ndarray]:
        out = []
        for c in self.centers_in_space():
            z = self.pc @ c if self.pc is not None else c
            out.append(z * self.std + self.mean)
        return out

    def centroid_rows(self, variant: str | None = None) -> list[tuple]:
        rows = []
        for i, c in enumerate(self.centers_in_input_units(), start=1):
            for f, v in zip(self.features, c):
                rows.append(((variant,) if variant is not None else ()) + (i, f, float(v)))
        return rows

    def space_points(self) -> DataFrame:
        """Points in the clustered space as an array column ``_x``."""
        return self.prepared.select(vector_to_array(self.space).alias("_x"))


def kmeans_on_prepared(df: DataFrame, categorical: list[str], numeric: list[str], k: int = 5, seed: int = SEED):
    """K-means on one-hot categories and mean-imputed numbers; returns (model, prepared, table of centroids)."""
    data = cast_numeric(df, numeric)
    categories = CategoryTable(data, categorical)
    prepared = materialize(Pipeline(stages=feature_stages(categories, numeric)).fit(fill_empty(data, numeric)).transform(data))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="_cluster").fit(prepared)
    return model, prepared, named_centroids(model.clusterCenters(), slot_features(prepared), categories)


def named_centroids(centers: list[np.ndarray], slots: list[str], categories: CategoryTable) -> DataFrame:
    """``centroid_id, feature, numerical_value``; a category has an entry ``<column>=<value>`` for each value.

    NULL and values that training didn't see are the value ``__unknown``.
    """
    first = {f: slots.index(f) for f in set(slots)}
    places = [(f, j - first[f] if f in categories.sizes else None, j) for j, f in enumerate(slots)]
    rows = [(i, f, number, float(center[j])) for i, center in enumerate(centers, start=1) for f, number, j in places
            if number is None or number <= categories.sizes[f]]
    found = categories.rows.sparkSession.createDataFrame(rows, "centroid_id long, feature string, number long, numerical_value double")
    value = F.coalesce("value", F.lit("__unknown"))
    name = F.when(F.col("number").isNull(), F.col("feature")).otherwise(F.concat("feature", F.lit("="), value))
    return found.join(categories.rows, ["feature", "number"], "left").select("centroid_id", name.alias("feature"), "numerical_value")
