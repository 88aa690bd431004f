"""Implicit-feedback matrix factorization (ALS, Hu, Koren and Volinsky 2008) on string ids.

ALS needs integer ids, so users and items get dense codes from a distributed sort with
per-partition offsets (no collision, no driver-side dictionary); the id tables are stored
next to the model. Recommendations score users against items block by block on the executors
and keep only each user's best, where equal scores are settled by item id.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.ml.evaluation import RankingEvaluator
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from visitlens.ml.models import SEED
from visitlens.operators.cleaning import dense_codes
from visitlens.session import materialize


#: Users and items that are scored at once.
USERS, ITEMS = 1 << 11, 1 << 13


def best_items(users: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``_u``, ``_i``, ``score`` and ``place``: each user's ``k`` best items, equal scores by the smaller item.

    Both tables have ``id``, numbered from 0, and ``features``. Every pair of blocks is a group of its own and
    returns ``k`` rows a user, so no task's memory depends on the number of users or items.
    """
    blocks = lambda df, size: (df.agg(F.max("id")).first()[0] or 0) // size + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda size: F.floor(F.col("id") / size).cast("int")
    left = users.withColumn("a", part(USERS)).withColumn("b", every(blocks(items, ITEMS)))
    right = items.withColumn("b", part(ITEMS)).withColumn("a", every(blocks(users, USERS)))

    def run(users: pa.Table, items: pa.Table) -> pa.Table:
        items = items.sort_by("id")
        factors = lambda t: np.array(t["features"].to_pylist(), float).reshape(len(t), -1)
        if not len(users) or not len(items):
            return pa.table({"_u": pa.array([], pa.int32()), "_i": pa.array([], pa.int32()), "score": pa.array([], pa.float64())})
        # Rounded to single precision, the model's own, so that equal items have equal scores.
        scores = (factors(users) @ factors(items).T).astype(np.float32)
        best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        return pa.table({
            "_u": np.repeat(users["id"].to_numpy(), best.shape[1]).astype(np.int32),
            "_i": items["id"].to_numpy()[best.ravel()].astype(np.int32),
            "score": np.take_along_axis(scores, best, axis=1).ravel().astype(float)})

    found = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(run, "_u int, _i int, score double")
    order = Window.partitionBy("_u").orderBy(F.desc("score"), "_i")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


class Recommender:
    def __init__(self, interactions: DataFrame, user: str, item: str, strength: str, rank: int = 10,
                 max_iter: int = 10, reg: float = 0.1, alpha: float = 1.0, seed: int = SEED):
        self.user, self.item = user, item
        self.users = materialize(dense_codes(interactions, user).withColumnRenamed("code", "_u"))
        self.items = materialize(dense_codes(interactions, item, keep_null=True).withColumnRenamed("code", "_i"))
        coded = (self._with_codes(interactions)
                 .select(F.col("_u").cast("int"), F.col("_i").cast("int"), F.col(strength).cast("float").alias("_r")))
        self.coded = materialize(coded)
        als = ALS(userCol="_u", itemCol="_i", ratingCol="_r", implicitPrefs=True, rank=rank, maxIter=max_iter,
                  regParam=reg, alpha=alpha, seed=seed, coldStartStrategy="drop", nonnegative=False)
        self.model: ALSModel = als.fit(self.coded)
        self._best: dict[int, DataFrame] = {}

    def _with_codes(self, df: DataFrame) -> DataFrame:
        items = self.items.withColumnRenamed(self.item, "_item")
        return (df.join(self.users, self.user)
                .join(items, df[self.item].eqNullSafe(items["_item"])).drop("_item"))

    def best(self, k: int) -> DataFrame:
        """``best_items`` of all users, scored once however often they are read."""
        if k not in self._best:
            self._best[k] = materialize(best_items(self.model.userFactors, self.model.itemFactors, k))
        return self._best[k]

    def recommend(self, k: int = 5) -> DataFrame:
        """Per user the top ``min(k, items)`` items with their scores, best first, ties by item id."""
        named = self.best(k).join(self.items, "_i").join(self.users, "_u")
        entry = F.struct("place", F.col(self.item).alias("item"), "score")
        grouped = named.groupBy(self.user).agg(F.array_sort(F.collect_list(entry)).alias("_l"))
        return grouped.select(
            F.col(self.user).alias("user_id"),
            F.transform("_l", lambda e: F.struct(e["item"].alias("item_id"), e["score"].alias("predicted_interaction_count_confidence")))
            .alias("top_5_recommendations"))

    def score_pairs(self, pairs: DataFrame, *keep: str) -> DataFrame:
        """Model confidence for given (user, item) pairs, with the columns ``keep``; unknown ids are dropped."""
        columns = [self.user, self.item, *keep]
        coded = self._with_codes(pairs)
        return (self.model.transform(coded.select(*columns, F.col("_u").cast("int"), F.col("_i").cast("int")))
                .select(*columns, F.col("prediction").cast("double")
                        .alias("predicted_interaction_count_confidence")))

    def ranking_metrics(self, k: int = 5) -> dict[str, float | None]:
        """Mean average precision and NDCG at k of the recommendations against bought items,
        and the average 1-based position of bought items among the recommendations."""
        listed = self.best(k).groupBy("_u").agg(F.array_sort(F.collect_list(F.struct("place", "_i"))).alias("l"))
        recs = listed.select("_u", F.transform("l", lambda r: r["_i"].cast("double")).alias("prediction"))
        truth = self.coded.groupBy("_u").agg(F.collect_set(F.col("_i").cast("double")).alias("label"))
        joined = materialize(recs.join(truth, "_u"))
        out = {}
        for metric, key in (("meanAveragePrecisionAtK", "mean_average_precision"), ("ndcgAtK", "ndcg")):
            out[key] = RankingEvaluator(metricName=metric, k=k, predictionCol="prediction", labelCol="label") \
                .evaluate(joined)
        hits = joined.select(F.posexplode("prediction").alias("pos", "i"), "label").where(
            F.array_contains("label", F.col("i")))
        out["average_rank"] = hits.agg(F.avg(F.col("pos") + 1)).first()[0]
        return out

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(os.path.join(path, "als"))
        self.users.write.mode("overwrite").parquet(os.path.join(path, "user_ids"))
        self.items.write.mode("overwrite").parquet(os.path.join(path, "item_ids"))

