import random

import numpy as np
from pyspark.sql import functions as F

from visitlens.functions.ordering import in_ranges, with_position
from visitlens.operators.metrics import roc_auc


def test_positions_follow_the_order(spark):
    rng = random.Random(2)
    values = [rng.choice([None, "", "a", "B", "é", *map(str, range(500))]) for _ in range(900)]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v string, i int").repartition(7)
    got = [tuple(r) for r in with_position(df, F.col("v").asc_nulls_last(), "i").orderBy("position").collect()]
    want = sorted(((v, i) for i, v in enumerate(values)), key=lambda r: (r[0] is None, (r[0] or "").encode(), r[1]))
    assert got == [(v, i, at) for at, (v, i) in enumerate(want)]
    assert with_position(df.limit(0), "i").count() == 0


def test_auc_of_crowded_scores(spark):
    """Made up for the test: nearly all scores lie in a thousandth of their range."""
    rng = np.random.default_rng(4)
    score = np.concatenate([rng.random(20_000) * 1e-3, [1.0, 0.5]])
    label = np.append(rng.random(20_000) < 0.02 + score[:-2] * 50, [1, 0]).astype(int)
    df = spark.createDataFrame(list(zip(label.tolist(), score.tolist())), "label int, score double")
    order = np.argsort(score)
    ranks = np.empty(len(score))
    ranks[order] = np.arange(1, len(score) + 1)
    pos = label.sum()
    want = (ranks[label == 1].sum() - pos * (pos + 1) / 2) / (pos * (len(label) - pos))
    assert abs(roc_auc(df) - want) < 1e-12
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in in_ranges(df, "score").groupBy("_part").count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) == 8 and max(sizes) < 2 * len(score) / 8


def test_auc_of_one_class_and_of_ties(spark):
    auc = lambda rows: roc_auc(spark.createDataFrame(rows, "label int, score double"))
    assert auc([(1, 0.2), (1, 0.3)]) is None and auc([(0, 0.2)]) is None
    assert auc([(1, 0.5), (0, 0.5), (0, 0.5)]) == 0.5
    assert auc([(1, 0.9), (0, 0.5), (0, 0.9), (1, None)]) == 0.75
