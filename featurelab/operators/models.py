"""Model fitting and comparison: ordered split, scaling, five classifiers, importances.

Rows stay on the executors.  Only aggregates (means, covariances, counts) and
model parameters reach the driver.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelab.functions.exprs import col_of
from featurelab.operators.neighbours import HashedSearch
from featurelab.operators.order import cut_at_ranks

SEED = 1234


# ---------------------------------------------------------------------------
# split, scaling, scoring


def ordered_split(df: DataFrame, order_by: Sequence[str], test_fraction: float = 0.2,
                  out: str = "split") -> DataFrame:
    """Label the last ceil(test_fraction n) rows in ``order_by`` order 'test', the rest 'train'.

    The order key should be unique. Only the key of the first test row is sought; no row is ranked.
    """
    n = df.count()
    first = n - int(math.ceil(test_fraction * n)) + 1
    cut = cut_at_ranks(df, order_by, [first] if first <= n else [], "_test")
    return cut.withColumn(out, F.when(F.col("_test") > 0, "test").otherwise("train")).drop("_test")


class Standardizer(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Z-scores from the fitting rows' mean and population deviation (scale 1 when it is 0).

    Unlike ``StandardScaler`` it centres the data and uses the population
    deviation.  NULL stays NULL.
    """

    inputCols = Param(Params._dummy(), "inputCols", "columns to scale", TypeConverters.toListString)
    outputCols = Param(Params._dummy(), "outputCols", "scaled columns", TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "StandardizerModel":
        cols = self.getOrDefault(self.inputCols)
        aggs = []
        for i, c in enumerate(cols):
            x = col_of(c).cast("double")
            aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
        row = dataset.agg(*aggs).first()
        means = [float(row[f"m{i}"] or 0.0) for i in range(len(cols))]
        scales = [float(row[f"s{i}"]) if row[f"s{i}"] else 1.0 for i in range(len(cols))]
        outs = self.getOrDefault(self.outputCols) if self.isSet(self.outputCols) else cols
        return StandardizerModel(inputCols=cols, outputCols=outs, means=means, scales=scales)


class StandardizerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    inputCols = Param(Params._dummy(), "inputCols", "columns to scale", TypeConverters.toListString)
    outputCols = Param(Params._dummy(), "outputCols", "scaled columns", TypeConverters.toListString)
    means = Param(Params._dummy(), "means", "fitted means", TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "fitted deviations", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, means=None, scales=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.getOrDefault(self.inputCols)
        outs = self.getOrDefault(self.outputCols)
        means, scales = self.getOrDefault(self.means), self.getOrDefault(self.scales)
        return dataset.withColumns({o: (col_of(c).cast("double") - F.lit(m)) / F.lit(s)
                                    for c, o, m, s in zip(cols, outs, means, scales)})


def accuracy(predictions: DataFrame, label: str, prediction: str = "predicted") -> float:
    """Share of rows whose prediction equals the label."""
    r = predictions.agg(F.avg((col_of(prediction).cast("string") == col_of(label).cast("string"))
                              .cast("double")).alias("a")).first()
    return float(r["a"]) if r["a"] is not None else float("nan")


def _assemble(features: Sequence[str], out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error")


# ---------------------------------------------------------------------------
# MLlib classifiers


def fit_random_forest(train: DataFrame, features: Sequence[str], label: str, num_trees: int = 100,
                      max_depth: int = 10, seed: int = SEED):
    """A Gini forest. Each row's place in every tree is kept between levels, so that deep levels don't start at the roots again."""
    rf = RandomForestClassifier(featuresCol="features", labelCol="_label", numTrees=num_trees,
                                featureSubsetStrategy="sqrt", maxDepth=max_depth, seed=seed,
                                impurity="gini", cacheNodeIds=True)
    return Pipeline(stages=[_assemble(features), StringIndexer(inputCol=label, outputCol="_label",
                                                               stringOrderType="alphabetAsc"), rf]).fit(train)


def fit_decision_tree(train: DataFrame, features: Sequence[str], label: str, max_depth: int = 4,
                      seed: int = SEED):
    dt = DecisionTreeClassifier(featuresCol="features", labelCol="_label", maxDepth=max_depth,
                                seed=seed, impurity="gini")
    return Pipeline(stages=[_assemble(features), StringIndexer(inputCol=label, outputCol="_label",
                                                               stringOrderType="alphabetAsc"), dt]).fit(train)


def fit_logistic(train: DataFrame, features: Sequence[str], label: str, C: float = 1.0):
    """L2 logistic regression minimising Σ log-loss + ||w||² / (2C), intercept unpenalised."""
    n = train.count()
    lr = LogisticRegression(featuresCol="features", labelCol="_label", regParam=1.0 / (C * n),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=1000, tol=1e-12, family="binomial")
    return Pipeline(stages=[_assemble(features), StringIndexer(inputCol=label, outputCol="_label",
                                                               stringOrderType="alphabetAsc"), lr]).fit(train)


def indexed_labels(model) -> list[str]:
    """Class labels of a fitted pipeline in index order (from its StringIndexer)."""
    for stage in model.stages:
        if hasattr(stage, "labels"):
            return list(stage.labels)
    raise ValueError("pipeline has no label indexer")


def predict_labels(model, df: DataFrame, keep: Sequence[str], label: str) -> DataFrame:
    """Predicted class (as the original label value) and its probability."""
    labels = indexed_labels(model)
    pred = model.transform(df)
    mapping = F.create_map(*itertools.chain.from_iterable(
        (F.lit(float(i)), F.lit(v)) for i, v in enumerate(labels)))
    prob = F.array_max(vector_to_array("probability"))
    return pred.select(*keep, col_of(label).alias(label), mapping[F.col("prediction")].alias("predicted"),
                       prob.alias("probability"))


def forest_importance(df: DataFrame, predictors: Sequence[str], response: str, num_trees: int = 100,
                      max_depth: int = 2, seed: int = 0) -> DataFrame:
    """Impurity importance of each predictor from a shallow regression forest, ranked.

    A regression forest is used even for a 0/1 response.  Importances are
    normalised to sum to 1.
    """
    spark = df.sparkSession
    data = _assemble(predictors).transform(df.select(*[col_of(p).cast("double").alias(p) for p in predictors],
                                                     col_of(response).cast("double").alias("_y")))
    rf = RandomForestRegressor(featuresCol="features", labelCol="_y", numTrees=num_trees,
                               maxDepth=max_depth, featureSubsetStrategy="all", seed=seed)
    imp = rf.fit(data).featureImportances.toArray()
    total = float(imp.sum())
    rows = [(p, float(v) / total if total > 0 else 0.0) for p, v in zip(predictors, imp)]
    out = spark.createDataFrame(rows, "predictor string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("predictor"))
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


# ---------------------------------------------------------------------------
# quadratic discriminant analysis


class QDAClassifier:
    """Quadratic discriminant analysis with frequency priors and per-class sample covariance.

    Fitting needs one grouped aggregate (counts, means and covariances per
    class); scoring is column arithmetic.  A singular class covariance raises
    unless ``reg_param`` > 0 blends each covariance with the identity,
    ``(1 - r) S + r I`` (meant for standardised features).
    """

    def __init__(self, features: Sequence[str], label: str, reg_param: float = 0.0):
        self.features, self.label, self.reg_param = list(features), label, reg_param

    def fit(self, df: DataFrame) -> "QDAModel":
        f, d = self.features, len(self.features)
        aggs = [F.count(F.lit(1)).alias("n")]
        aggs += [F.avg(col_of(c).cast("double")).alias(f"m{i}") for i, c in enumerate(f)]
        for i, j in itertools.combinations_with_replacement(range(d), 2):
            aggs.append(F.covar_samp(col_of(f[i]).cast("double"), col_of(f[j]).cast("double")).alias(f"c{i}_{j}"))
        rows = df.groupBy(col_of(self.label).cast("string").alias("_k")).agg(*aggs).collect()
        total = sum(r["n"] for r in rows)
        classes = []
        for r in sorted(rows, key=lambda r: r["_k"]):
            mu = np.array([r[f"m{i}"] for i in range(d)], dtype=float)
            cov = np.zeros((d, d))
            for i, j in itertools.combinations_with_replacement(range(d), 2):
                v = r[f"c{i}_{j}"]
                cov[i, j] = cov[j, i] = np.nan if v is None else v
            if self.reg_param > 0:
                cov = (1 - self.reg_param) * cov + self.reg_param * np.eye(d)
            sign, logdet = (0.0, 0.0) if np.isnan(cov).any() else np.linalg.slogdet(cov)
            if sign <= 0 or np.linalg.cond(cov) > 1e12:
                raise ValueError(f"covariance of class {r['_k']!r} is singular; set reg_param")
            classes.append((r["_k"], math.log(r["n"] / total), mu, np.linalg.inv(cov), logdet))
        return QDAModel(self.features, classes)


class QDAModel:
    def __init__(self, features: Sequence[str], classes: list):
        self.features, self.classes = list(features), classes

    def score(self, k: int) -> Column:
        name, log_prior, mu, inv, logdet = self.classes[k]
        diffs = [col_of(c).cast("double") - F.lit(float(m)) for c, m in zip(self.features, mu)]
        quad = None
        for i, j in itertools.product(range(len(diffs)), repeat=2):
            term = diffs[i] * diffs[j] * F.lit(float(inv[i, j]))
            quad = term if quad is None else quad + term
        return F.lit(log_prior - 0.5 * logdet) - 0.5 * quad

    def transform(self, df: DataFrame, keep: Sequence[str], label: str) -> DataFrame:
        scored = df.select(*keep, col_of(label).cast("string").alias(label),
                           *[self.score(k).alias(f"_s{k}") for k in range(len(self.classes))])
        best = F.greatest(*[F.col(f"_s{k}") for k in range(len(self.classes))]) if len(self.classes) > 1 \
            else F.col("_s0")
        pred = None
        for k, c in enumerate(self.classes):
            cond = F.col(f"_s{k}") == best
            pred = F.when(cond, F.lit(c[0])) if pred is None else pred.when(cond, F.lit(c[0]))
        denom = None
        for k in range(len(self.classes)):
            term = F.exp(F.col(f"_s{k}") - best)
            denom = term if denom is None else denom + term
        return scored.select(*keep, label, pred.alias("predicted"), (F.lit(1.0) / denom).alias("probability"))


def approx_knn_predict(train: DataFrame, queries: DataFrame, features: Sequence[str], label: str,
                       id_col: str, k: int = 5, bucket_length: float = 1.0, num_tables: int = 3,
                       threshold: float = 1.0, seed: int = SEED) -> DataFrame:
    """Labelled approximation: neighbours from random-projection LSH buckets within ``threshold``.

    For training sets too large for exact search.  Candidates are only rows
    sharing a hash bucket, so some queries may find fewer than k neighbours
    (or none, and then no row).
    """
    points = lambda df, *others: df.select(*others, *[col_of(c).cast("double").alias(f"_f{i}") for i, c in enumerate(features)])
    search = HashedSearch(points(train, col_of(id_col).alias("_tid"), col_of(label).cast("string").alias("_tl")),
                          [f"_f{i}" for i in range(len(features))], k, bucket_length, num_tables, seed)
    top = search.nearest(points(queries, col_of(id_col).alias("_qid"))).where(F.col("_d") < threshold)
    votes = top.groupBy("_qid", "_tl").agg(F.count(F.lit(1)).alias("_v"))
    best = votes.groupBy("_qid").agg(
        F.min_by(F.struct("_tl", "_v"), F.struct((-F.col("_v")).alias("nv"), F.col("_tl"))).alias("_b"),
        F.sum("_v").alias("_n"))
    return best.select(F.col("_qid").alias(id_col), F.col("_b._tl").alias("predicted"),
                       (F.col("_b._v") / F.col("_n")).alias("probability"), F.col("_n").alias("neighbours"))
