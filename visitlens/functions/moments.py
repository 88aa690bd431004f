"""Pairwise complete-case moment sums of many numeric columns in one pass.

Each Arrow batch is turned into a mask matrix M (1 where a value is present) and a
centred value matrix D (value minus a given shift, 0 where missing); four matrix products
give, for every column pair at once, the count, sums, sums of squares and cross products
over the rows where both columns are present. Spark adds the per-batch sums per pair, so
the work is spread over all tasks and only one small row per pair comes back.

Centring on the column means (from a cheap first pass) keeps the sums well conditioned.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMS = ("n", "sa", "sb", "saa", "sbb", "sab")


def _batch_sums(cols: list[str], shift: list[float]):
    k = len(cols)
    iu, ju = np.triu_indices(k, 1)
    shift = np.asarray(shift, dtype=float)

    def run(batches):
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float, na_value=np.nan)
            m = ~np.isnan(x)
            d = np.where(m, x - shift, 0.0)
            mf = m.astype(float)
            n = mf.T @ mf
            dm = d.T @ mf
            d2m = (d * d).T @ mf
            dd = d.T @ d
            yield pd.DataFrame({"pair": np.arange(len(iu)), "n": n[iu, ju], "sa": dm[iu, ju], "sb": dm[ju, iu],
                                "saa": d2m[iu, ju], "sbb": d2m[ju, iu], "sab": dd[iu, ju]})

    return run


def pairwise_correlations(df: DataFrame, cols: list[str]) -> list[tuple[str, str, float | None]]:
    """Pearson r of every column pair over the rows where both are non-NULL.

    A pair with fewer than two such rows or a constant column has no r (None).
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    if len(cols) < 2:
        return []
    data = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    names = [f"c{i}" for i in range(len(cols))]
    means = data.agg(*[F.avg(c).alias(c) for c in names]).first()
    shift = [means[c] if means[c] is not None else 0.0 for c in names]
    schema = "pair long, " + ", ".join(f"{s} double" for s in SUMS)
    sums = (data.mapInPandas(_batch_sums(names, shift), schema)
            .groupBy("pair").agg(*[F.sum(s).alias(s) for s in SUMS]).collect())
    iu, ju = np.triu_indices(len(cols), 1)
    found = {r["pair"]: r for r in sums}
    out = []
    for p, (i, j) in enumerate(zip(iu, ju)):
        r = found.get(p)
        value = None
        if r is not None and r["n"] >= 2:
            n = r["n"]
            cov = r["sab"] / n - (r["sa"] / n) * (r["sb"] / n)
            va = r["saa"] / n - (r["sa"] / n) ** 2
            vb = r["sbb"] / n - (r["sb"] / n) ** 2
            # A column that is constant on these rows leaves only rounding noise around its mean.
            if va > 1e-20 * max(1.0, shift[i] ** 2) and vb > 1e-20 * max(1.0, shift[j] ** 2):
                value = max(-1.0, min(1.0, cov / math.sqrt(va * vb)))
        out.append((cols[i], cols[j], value))
    return out
