"""Feature preparation, training, scoring and explanation with MLlib.

Every trainer fits one ``PipelineModel`` whose first stages prepare the features
(categories numbered by a stored table, with an extra bucket for NULL and unseen values, and
one-hot encoded, numbers imputed with the training mean) and whose last stage is the
estimator, so a saved model scores raw rows on its own. Preparation is fitted once per training table and its
output is kept (checkpointed when the cluster names a checkpoint folder) for all the fits
that reuse it.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, Imputer, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions.columns import in_holdout
from visitlens.ml.categories import CategoryTable
from visitlens.ml.neural import train_network
from visitlens.operators.cleaning import require_columns
from visitlens.session import materialize

FEATURES = "features"
SEED = 42


def holdout_split(df: DataFrame, key, test_percent: int = 20, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """(train, test) by the md5 bucket of ``key``; a row's side depends on its key alone."""
    test = in_holdout(key, test_percent, seed)
    return df.where(~test), df.where(test)


def feature_stages(categories: CategoryTable | None, numeric: list[str]) -> list:
    """Number and one-hot encode categories (NULL and unseen get their own slot), impute
    numbers with the mean, and assemble one vector column."""
    stages = []
    inputs = []
    if categories:
        idx = [f"{c}__idx" for c in categories.columns]
        oh = [f"{c}__oh" for c in categories.columns]
        stages += [categories.stage("__idx"),
                   OneHotEncoder(inputCols=idx, outputCols=oh, handleInvalid="keep", dropLast=False)]
        inputs += oh
    if numeric:
        imp = [f"{c}__imp" for c in numeric]
        stages.append(Imputer(inputCols=numeric, outputCols=imp, strategy="mean"))
        inputs += imp
    stages.append(VectorAssembler(inputCols=inputs, outputCol=FEATURES, handleInvalid="keep"))
    return stages


def cast_numeric(df: DataFrame, numeric: list[str]) -> DataFrame:
    """Imputer takes floating columns: cast the numeric features to double."""
    return df.select(*[F.col(c).cast("double").alias(c) if c in numeric else F.col(c) for c in df.columns])


def fill_empty(df: DataFrame, numeric: list[str]) -> DataFrame:
    """Numbers without a single value become 0, so that a mean to fill gaps with exists."""
    if not numeric:
        return df
    counts = df.agg(*[F.count_if(F.col(c).isNotNull() & ~F.isnan(c)).alias(c) for c in numeric]).first()
    return df.withColumns({c: F.lit(0.0) for c in numeric if not counts[c]})


def slot_features(prepared: DataFrame) -> list[str]:
    """Input feature name of each vector slot, from the assembler's attribute metadata."""
    meta = prepared.schema[FEATURES].metadata["ml_attr"]
    n = meta["num_attrs"]
    names = [""] * n
    for group in meta.get("attrs", {}).values():
        for a in group:
            names[a["idx"]] = a["name"].split("__")[0]
    return names


class Prepared:
    """A fitted preparation pipeline and the kept training table it produced."""

    def __init__(self, train: DataFrame, label: str, categorical: list[str], numeric: list[str], keep=(),
                 out_dir: str | None = None):
        require_columns(train, [label, *categorical, *numeric])
        self.label = label
        self.categorical, self.numeric = list(categorical), list(numeric)
        train = cast_numeric(train, self.numeric).withColumn(label, F.col(label).cast("double"))
        self.categories = CategoryTable(train, self.categorical, out_dir) if self.categorical else None
        self.model = Pipeline(stages=feature_stages(self.categories, self.numeric)).fit(fill_empty(train, self.numeric))
        self.train = materialize(self.model.transform(train).select(label, FEATURES, *keep), reliable=True)
        self.slots = slot_features(self.train)
        self.size = len(self.slots)

    def full(self, fitted) -> PipelineModel:
        """Preparation followed by a fitted estimator, as one model that scores raw rows."""
        return PipelineModel(stages=[*self.model.stages, fitted])

    def raw(self, df: DataFrame) -> DataFrame:
        return cast_numeric(df, self.numeric)

    def units(self) -> dict[str, list[int]]:
        """Vector slots of each input feature (a one-hot category spans several)."""
        out: dict[str, list[int]] = {}
        for i, f in enumerate(self.slots):
            out.setdefault(f, []).append(i)
        return out


def classifiers(label: str, trees: int = 100) -> dict:
    return {
        "logistic_regression": LogisticRegression(featuresCol=FEATURES, labelCol=label, maxIter=100),
        "random_forest": RandomForestClassifier(featuresCol=FEATURES, labelCol=label, numTrees=trees, seed=SEED),
        "boosted_trees": GBTClassifier(featuresCol=FEATURES, labelCol=label, maxIter=20, seed=SEED),
    }


def regressors(label: str, trees: int = 100, l2: float = 0.1, l1: float = 0.1) -> dict:
    return {
        "linear": LinearRegression(featuresCol=FEATURES, labelCol=label, regParam=0.0),
        "ridge": LinearRegression(featuresCol=FEATURES, labelCol=label, regParam=l2, elasticNetParam=0.0),
        "lasso": LinearRegression(featuresCol=FEATURES, labelCol=label, regParam=l1, elasticNetParam=1.0),
        "random_forest": RandomForestRegressor(featuresCol=FEATURES, labelCol=label, numTrees=trees, seed=SEED),
    }


def class_weights(df: DataFrame, label: str) -> Column:
    """A weight for each row, by which both classes count the same in total and a row counts 1 on average."""
    row = df.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) != 1).alias("n")).first()
    if not row["p"] or not row["n"]:
        return F.lit(1.0)
    half = (row["p"] + row["n"]) / 2
    return F.when(F.col(label) == 1, F.lit(half / row["p"])).otherwise(F.lit(half / row["n"]))


def train_mlp(train: DataFrame, label: str, categorical: list[str], numeric: list[str], hidden=(64, 32),
              balance: bool = True, num_features: int | None = 1024, prep: Prepared | None = None) -> PipelineModel:
    """Neural classifier with optional class balancing and category hashing.

    Categories (and mean-imputed numbers) are hashed into ``num_features`` slots, so the input
    width does not grow with the number of distinct values; values that share a slot are not
    told apart, so a larger number suits more categories. Without it, the one-hot
    preparation ``prep`` is used. Balancing weighs rows in the loss; none is repeated or dropped.
    """
    require_columns(train, [label, *categorical, *numeric])
    data = fill_empty(cast_numeric(train, numeric).withColumn(label, F.col(label).cast("double")), numeric)
    if num_features:
        imp = [f"{c}__imp" for c in numeric]
        stages = ([Imputer(inputCols=numeric, outputCols=imp, strategy="mean")] if numeric else []) + [
            FeatureHasher(inputCols=[*categorical, *imp], outputCol=FEATURES, numFeatures=num_features,
                          categoricalCols=categorical)]
        first, size = Pipeline(stages=stages).fit(data), num_features
    else:
        first, size = prep.model, prep.size
    weight = class_weights(data, label) if balance else F.lit(1.0)
    rows = materialize(first.transform(data).select(label, weight.alias("_weight"), FEATURES), reliable=True)
    return PipelineModel([*first.stages, train_network(rows, label, "_weight", FEATURES, [size, *hidden, 2], seed=SEED)])


def fit_all(prep: Prepared, estimators: dict) -> dict[str, PipelineModel]:
    return {name: prep.full(est.fit(prep.train)) for name, est in estimators.items()}


def positive_probability() -> Column:
    """Probability of class 1; a model that saw only class 0 has no such entry and gives 0."""
    return F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))


def score_classifier(model: PipelineModel, prep: Prepared, df: DataFrame, keep=()) -> DataFrame:
    """``label``, ``score`` (probability of class 1) and ``prediction`` (score >= 0.5)."""
    out = model.transform(prep.raw(df))
    p1 = positive_probability()
    return out.select(*keep, F.col(prep.label).cast("double").alias("label"), p1.alias("score"),
                      (p1 >= 0.5).cast("double").alias("prediction"))


def score_regressor(model: PipelineModel, prep: Prepared, df: DataFrame, keep=()) -> DataFrame:
    out = model.transform(prep.raw(df))
    return out.select(*keep, F.col(prep.label).cast("double").alias("label"), F.col("prediction").cast("double"))


def predict(model: PipelineModel, prep: Prepared, df: DataFrame) -> DataFrame:
    """All columns of ``df`` as they are, with ``predicted_<label>`` and, for a classifier, ``probability_<label>``.

    The label itself isn't needed. Columns of ``df`` may have any names, those that models add included.
    """
    inputs = [F.col(f"_row.{c}").alias(c) for c in [*prep.categorical, *prep.numeric]]
    out = model.transform(prep.raw(df.select(F.struct("*").alias("_row")).select("_row", *inputs)))
    if "probability" not in out.columns:
        return out.select("_row.*", F.col("prediction").alias(f"predicted_{prep.label}"))
    p1 = positive_probability()
    return out.select("_row.*", (p1 >= 0.5).cast("long").alias(f"predicted_{prep.label}"), p1.alias(f"probability_{prep.label}"))


def importances(model: PipelineModel, prep: Prepared, name: str, absolute_weights: bool = True) -> list[tuple]:
    """(model, feature, importance) per input feature: tree importances summed over a
    feature's slots, or the summed absolute weights of a linear model."""
    last = model.stages[-1]
    if hasattr(last, "featureImportances"):
        vals = last.featureImportances.toArray()
    elif hasattr(last, "coefficients"):
        vals = last.coefficients.toArray()
        vals = abs(vals) if absolute_weights else vals
    elif hasattr(last, "coefficientMatrix"):
        vals = abs(last.coefficientMatrix.toArray()).sum(axis=0)
    else:
        return []
    agg: dict[str, float] = {}
    for slot, v in zip(prep.slots, vals):
        agg[slot] = agg.get(slot, 0.0) + float(v)
    return [(name, f, w) for f, w in agg.items()]


def split_counts(spark, model_path: str, prep: Prepared, name: str) -> DataFrame:
    """``model, feature, importance_weight``: how many internal nodes split on each input
    feature, over all trees of a saved forest or boosted model, read with Spark from the
    model's stored node table."""
    from visitlens.sources.sinks import list_names

    stages = sorted(list_names(spark, os.path.join(model_path, "stages")), key=lambda d: int(d.split("_", 1)[0]))
    nodes = spark.read.parquet(os.path.join(model_path, "stages", stages[-1], "data"))
    slots = spark.createDataFrame(list(enumerate(prep.slots)), "slot int, feature string")
    return (nodes.where(F.col("nodeData.leftChild") >= 0)
            .groupBy(F.col("nodeData.split.featureIndex").alias("slot")).count()
            .join(F.broadcast(slots), "slot")
            .groupBy("feature").agg(F.sum("count").alias("importance_weight"))
            .select(F.lit(name).alias("model"), "feature", "importance_weight"))


def linear_weights(model: PipelineModel, prep: Prepared) -> DataFrame:
    """``processed_input, weight, category_weights`` of a linear model, with an ``Intercept`` row.

    Numeric inputs carry their weight, categories a NULL weight and one weight per value; that
    of a NULL value also holds for values which training didn't see.
    """
    last, spark = model.stages[-1], SparkSession.active()
    coefficients = last.coefficients.toArray()
    rows = [("Intercept", None, float(last.intercept))]
    for feature, slots in prep.units().items():
        if feature not in prep.categorical:
            rows.append((feature, None, float(coefficients[slots[0]])))
        else:
            rows += [(feature, i, float(coefficients[s])) for i, s in enumerate(slots[: prep.categories.sizes[feature] + 1])]
    weights = spark.createDataFrame(rows, "feature string, number long, weight double")
    named = (weights.join(prep.categories.rows, ["feature", "number"], "left") if prep.categories
             else weights.withColumn("value", F.lit(None).cast("string")))
    of_values = F.array_sort(F.collect_list(F.when(F.col("number").isNotNull(), F.struct("number", "value", "weight"))))
    return named.groupBy(F.col("feature").alias("processed_input")).agg(
        F.max(F.when(F.col("number").isNull(), F.col("weight"))).alias("weight"), of_values.alias("found")).select(
        "processed_input", "weight", F.when(F.size("found") > 0, F.transform(
            "found", lambda v: F.struct(v["value"].alias("category"), v["weight"].alias("weight")))).alias("category_weights"))


def save_models(models: dict[str, PipelineModel], root: str) -> dict[str, str]:
    paths = {}
    for name, m in models.items():
        p = os.path.join(root, name)
        m.write().overwrite().save(p)
        paths[name] = p
    return paths


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
