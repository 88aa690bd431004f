"""Global statistics gathered in one pass and applied as literals.

A statistic over a whole table (mean, deviation, median, mode, a percentile) is a single
row. It is computed by one distributed aggregation, brought back as a handful of numbers,
and applied with column expressions, so no row of the table goes through the driver and no
join is needed to attach it.

Exact order statistics (medians, percentiles) use a bracketing selection: an approximate
quantile sketch narrows each wanted rank to a value range, counting passes keep the exact
rank offset, and only the distinct values of a small final range, checked against a limit,
are brought back. Memory stays bounded however large or skewed the column is.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of distinct (value, count) pairs the final selection step brings back.
COLLECT_LIMIT = 50_000
# Relative rank accuracy of the approximate quantile sketch used for bracketing.
SKETCH_ACCURACY = 10_000


def moments(df: DataFrame, cols: list[str]) -> dict[str, dict[str, float | None]]:
    """Mean, sample and population deviation and non-NULL count of each column, one pass."""
    aggs = []
    for c in cols:
        aggs += [
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__sd"),
            F.stddev_pop(c).alias(f"{c}__sdp"),
            F.count(c).alias(f"{c}__n"),
        ]
    row = df.agg(*aggs).first()
    return {
        c: {"mean": row[f"{c}__mean"], "sd": row[f"{c}__sd"], "sdp": row[f"{c}__sdp"], "n": row[f"{c}__n"]}
        for c in cols
    }


def _usable(sd: float | None) -> bool:
    return sd is not None and not math.isnan(sd) and sd != 0.0


def zscore(x: Column, mean: float | None, sd: float | None) -> Column:
    """``(x - mean) / sd``; NULL when x is NULL or the deviation is 0 or undefined."""
    if mean is None or not _usable(sd):
        return F.lit(None).cast("double")
    return (x.cast("double") - F.lit(float(mean))) / F.lit(float(sd))


def standardize(x: Column, mean: float | None, sd: float | None) -> Column:
    """``(x - mean) / sd``, but a constant column becomes 0; NULL stays NULL."""
    if mean is None:
        return F.lit(None).cast("double")
    if not _usable(sd):
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x.cast("double") - F.lit(float(mean))) / F.lit(float(sd))


def _bracket_pred(v: Column, b: dict) -> Column:
    """Rows inside a bracket ``b`` with bounds ``lo``/``hi`` (None = unbounded) and open flags."""
    pred = F.lit(True)
    if b["lo"] is not None:
        pred = pred & ((v > F.lit(b["lo"])) if b["lo_open"] else (v >= F.lit(b["lo"])))
    if b["hi"] is not None:
        pred = pred & ((v < F.lit(b["hi"])) if b["hi_open"] else (v <= F.lit(b["hi"])))
    return pred


def order_statistics_many(df: DataFrame, wanted: dict, *, collect_limit: int = COLLECT_LIMIT,
                          accuracy: int = SKETCH_ACCURACY) -> dict[str, dict[int, float | None]]:
    """Exact values at 1-based ranks of several columns at once: ``{column: ranks}`` in,
    ``{column: {rank: value}}`` out, ranks counted over each column's non-NULL values.
    ``ranks`` may also be a function of the column's non-NULL count.

    Each rank keeps a value bracket and the exact count of values below it. A pass of
    approximate quantiles inside the brackets proposes two cut values around the rank; a
    counting pass then splits the bracket into below, equal to the lower cut, between, and
    equal to the upper cut, so a value repeated millions of times is resolved by its count
    and never keeps a bracket wide. Brackets shrink by about ``4 / accuracy`` per round;
    once one holds few distinct values its (value, count) pairs are brought back. Every
    pass serves all columns and ranks together.
    """
    cols = list(wanted)
    x = df.select(*[(F.col(c) if isinstance(c, str) else c).cast("double").alias(f"v{i}")
                    for i, c in enumerate(cols)])

    def val(i):
        return F.col(f"v{i}")

    def valid(i):
        return val(i).isNotNull() & ~F.isnan(val(i))

    head = x.agg(*[F.count_if(valid(i)).alias(f"n{i}") for i in range(len(cols))],
                 *[F.approx_count_distinct(F.when(valid(i), val(i))).alias(f"d{i}") for i in range(len(cols))]).first()
    out: dict[str, dict[int, float | None]] = {c: {} for c in cols}
    state = {}
    for i, c in enumerate(cols):
        n, d = head[f"n{i}"], head[f"d{i}"]
        ranks = wanted[c](n) if callable(wanted[c]) else wanted[c]
        for r in sorted({int(r) for r in ranks}):
            if r < 1 or r > n:
                out[c][r] = None
            else:
                state[(i, r)] = {"lo": None, "hi": None, "lo_open": False, "hi_open": False, "below": 0,
                                 "cnt": n, "nd": d}
    eps = 1.0 / accuracy
    for _ in range(64):
        ready = [k for k, b in state.items() if b["nd"] * 2 <= collect_limit or b["cnt"] <= collect_limit]
        if ready:
            entries = [F.when(valid(i) & _bracket_pred(val(i), state[(i, r)]),
                              F.struct(F.lit(j).alias("k"), val(i).alias("v")))
                       for j, (i, r) in enumerate(ready)]
            limit = collect_limit * len(ready)
            pairs = (x.select(F.explode(F.array(*entries)).alias("e")).where(F.col("e").isNotNull())
                     .select("e.k", "e.v").groupBy("k", "v").count().orderBy("k", "v").limit(limit + 1).collect())
            if len(pairs) > limit:  # the estimate was too low: narrow these brackets further
                for k in ready:
                    state[k]["nd"] = state[k]["cnt"]
                ready, pairs = [], []
            by_key: dict[int, list] = {}
            for p in pairs:
                by_key.setdefault(p["k"], []).append(p)
            for j, (i, r) in enumerate(ready):
                b = state.pop((i, r))
                t, seen = r - b["below"], 0
                for p in by_key.get(j, []):
                    seen += p["count"]
                    if seen >= t:
                        out[cols[i]][r] = p["v"]
                        break
        if not state:
            break
        keys = list(state)
        probes = []
        for j, (i, r) in enumerate(keys):
            b = state[(i, r)]
            t, cnt = r - b["below"], b["cnt"]
            qlo = max(0.0, (t - 2.0 * eps * cnt - 1) / cnt)
            qhi = min(1.0, (t + 2.0 * eps * cnt + 1) / cnt)
            probes.append(F.percentile_approx(F.when(valid(i) & _bracket_pred(val(i), b), val(i)), [qlo, qhi],
                                              accuracy).alias(f"q{j}"))
        qrow = x.agg(*probes).first()
        counts = []
        for j, (i, r) in enumerate(keys):
            b = state[(i, r)]
            lo2, hi2 = qrow[f"q{j}"]
            b["cut"] = (lo2, hi2)
            v = val(i)
            inb = valid(i) & _bracket_pred(v, b)
            counts += [
                F.count_if(inb & (v < F.lit(lo2))).alias(f"lt{j}"),
                F.count_if(inb & (v == F.lit(lo2))).alias(f"eqlo{j}"),
                F.count_if(inb & (v > F.lit(lo2)) & (v < F.lit(hi2))).alias(f"mid{j}"),
                F.count_if(inb & (v == F.lit(hi2)) & F.lit(hi2 != lo2)).alias(f"eqhi{j}"),
                F.approx_count_distinct(F.when(inb & (v > F.lit(lo2)) & (v < F.lit(hi2)), v)).alias(f"dmid{j}"),
                F.approx_count_distinct(F.when(inb & (v < F.lit(lo2)), v)).alias(f"dlt{j}"),
            ]
        crow = x.agg(*counts).first()
        for j, (i, r) in enumerate(keys):
            b = state[(i, r)]
            lo2, hi2 = b.pop("cut")
            t = r - b["below"]
            lt, eqlo, mid, eqhi = crow[f"lt{j}"], crow[f"eqlo{j}"], crow[f"mid{j}"], crow[f"eqhi{j}"]
            if t <= lt:
                b.update(hi=lo2, hi_open=True, cnt=lt, nd=crow[f"dlt{j}"])
            elif t <= lt + eqlo:
                out[cols[i]][r] = lo2
                state.pop((i, r))
            elif t <= lt + eqlo + mid:
                b.update(lo=lo2, lo_open=True, hi=hi2, hi_open=True, below=b["below"] + lt + eqlo, cnt=mid,
                         nd=crow[f"dmid{j}"])
            elif t <= lt + eqlo + mid + eqhi:
                out[cols[i]][r] = hi2
                state.pop((i, r))
            else:
                b.update(lo=hi2, lo_open=True, below=b["below"] + lt + eqlo + mid + eqhi,
                         cnt=b["cnt"] - (lt + eqlo + mid + eqhi), nd=b["nd"])
    if state:
        raise RuntimeError("order statistic selection did not converge")
    return out


def order_statistics(df: DataFrame, column: str | Column, ranks, **kw) -> dict[int, float | None]:
    """Exact values at 1-based ``ranks`` among the non-NULL values of one column (ascending)."""
    return order_statistics_many(df, {column: ranks}, **kw)[column]


def counts_non_null(df: DataFrame, cols: list[str]) -> dict[str, int]:
    row = df.agg(*[F.count(c).alias(f"n{i}") for i, c in enumerate(cols)]).first()
    return {c: row[f"n{i}"] for i, c in enumerate(cols)}


def count_non_null(df: DataFrame, column: str) -> int:
    return counts_non_null(df, [column])[column]


def _interpolation(n: int, p) -> tuple[int, int, Fraction]:
    h = (p if isinstance(p, Fraction) else Fraction(str(p))) * (n - 1)
    k = math.floor(h)
    return k + 1, min(k + 2, n), h - k


def quantiles_linear_many(df: DataFrame, probs: dict[str, list[float]]) -> dict[str, list[float | None]]:
    """Linearly interpolated quantiles (position ``(n - 1) * p``) of several columns, sharing passes."""
    sizes: dict[str, int] = {}

    def ranks_for(c):
        def ranks(n):
            sizes[c] = n
            return {r for p in probs[c] for r in _interpolation(n, p)[:2]} if n else set()
        return ranks

    vals = order_statistics_many(df, {c: ranks_for(c) for c in probs})
    out = {}
    for c, ps in probs.items():
        n = sizes.get(c, 0)
        row = []
        for p in ps:
            if n == 0:
                row.append(None)
                continue
            a, b, frac = _interpolation(n, p)
            lo, hi = vals[c][a], vals[c][b]
            row.append(lo if frac == 0 else lo + float(frac) * (hi - lo))
        out[c] = row
    return out


def quantiles_linear(df: DataFrame, column: str, probs: list[float]) -> list[float | None]:
    """Quantiles of one column linearly interpolated between ordered values."""
    return quantiles_linear_many(df, {column: probs})[column]


def medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Medians of several columns (mean of the two middle values when their number is even)."""
    if not cols:
        return {}
    return {c: v[0] for c, v in quantiles_linear_many(df, {c: [0.5] for c in cols}).items()}


def median(df: DataFrame, column: str) -> float | None:
    return medians(df, [column])[column]


def nearest_rank(df: DataFrame, column: str, p: float) -> float | None:
    """Smallest value v with at least a share ``p`` of the non-NULL values at or below v."""
    picked = {}

    def rank(n):
        picked["r"] = max(1, math.ceil(Fraction(str(p)) * n)) if n else None
        return [picked["r"]] if n else []

    vals = order_statistics_many(df, {column: rank})[column]
    return vals.get(picked.get("r")) if picked.get("r") else None


def most_frequent(df: DataFrame, cols: list[str]) -> dict[str, object]:
    """Most frequent non-NULL value of each column, ties to the smallest; one scan for all.

    The columns are stacked into (column, value) pairs, counted per pair with map-side
    combining, and the best value per column is picked with a ranked window over counts.
    """
    from pyspark.sql import Window

    if not cols:
        return {}
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("kv")).select("kv.column", "kv.value").where(F.col("value").isNotNull())
    counts = stacked.groupBy("column", "value").count()
    w = Window.partitionBy("column").orderBy(F.col("count").desc(), F.col("value").asc())
    best = counts.withColumn("rn", F.row_number().over(w)).where("rn = 1").collect()
    found = {r["column"]: r["value"] for r in best}
    return {c: found.get(c) for c in cols}
