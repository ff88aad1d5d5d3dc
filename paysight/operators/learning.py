"""Out-of-fold scoring with Spark ML.

A labelled row must be scored by a model that never saw it. Rows are split
into ``k`` folds by a hash of their key; for each fold a model is fitted on
the other folds' labelled rows and scores the fold, and one more model fitted
on all labelled rows scores the unlabelled rows. Every fit is a distributed
Spark ML job; the driver only loops over the ``k + 1`` fits.

Features are numeric columns with NULLs filled by 0 plus a 0/1 "missing"
indicator, and one-hot indicators of listed category values, so no row is
dropped and no probability is NULL.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class FeatureSpec:
    numeric: Sequence[str]
    categories: Sequence[tuple[str, Sequence[str]]] = ()

    def names(self) -> list[str]:
        out = []
        for c in self.numeric:
            out += [f"{c}__value", f"{c}__missing"]
        for c, values in self.categories:
            out += [f"{c}__is_{v}" for v in values] + [f"{c}__other"]
        return out

    def expand(self, df: DataFrame) -> DataFrame:
        cols = []
        for c in self.numeric:
            cols.append(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"{c}__value"))
            cols.append(F.col(c).isNull().cast("double").alias(f"{c}__missing"))
        for c, values in self.categories:
            for v in values:
                cols.append((F.col(c) == F.lit(v)).cast("double").alias(f"{c}__is_{v}"))
            cols.append(F.coalesce((~F.col(c).isin(*values)).cast("double"), F.lit(1.0)).alias(f"{c}__other"))
        expanded = df.select("*", *cols)
        fills = {n: 0.0 for n in self.names()}
        return expanded.fillna(fills)


def _pipeline(spec: FeatureSpec, seed: int, learner: str = "logistic") -> Pipeline:
    assembler = VectorAssembler(inputCols=spec.names(), outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    if learner == "trees":
        model = GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4, seed=seed)
    else:
        model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, model])


def _save(model: PipelineModel, spec: FeatureSpec, path: str, spark: SparkSession) -> None:
    model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame([(json.dumps(spec.names()),)], "features string").write.mode("overwrite").json(f"{path}/features")


def later_scores(past: DataFrame, now: DataFrame, key: str, spec: FeatureSpec, out: str, model_path: str,
                 seed: int = 17, learner: str = "logistic") -> DataFrame:
    """``(key, out)`` for every row of ``now``: probabilities of a model learned from ``past``.

    ``past`` has a ``label`` column (1 or 0) and, as ``now``, the feature columns of
    ``spec``. The model, its feature list and the scores are saved under ``model_path``.
    """
    ensure_checkpoint_dir(past.sparkSession)
    labelled = spec.expand(past).select(F.col("label").cast("double").alias("label"), *spec.names()).checkpoint()
    model = _pipeline(spec, seed, learner).fit(labelled)
    _save(model, spec, model_path, past.sparkSession)
    scored = model.transform(spec.expand(now)).select(key, vector_to_array(F.col("probability"))[1].alias(out))
    scored.write.mode("overwrite").parquet(f"{model_path}/scores")
    return past.sparkSession.read.parquet(f"{model_path}/scores")


def out_of_fold_scores(rows: DataFrame, key: str, spec: FeatureSpec, out: str,
                       folds: int = 5, seed: int = 17, model_path: str | None = None,
                       learner: str = "logistic") -> DataFrame:
    """``(key, out)`` for every row: out-of-fold probabilities for labelled rows, full-model ones otherwise.

    ``rows`` has ``key``, a ``label`` column (1, 0 or NULL) and the feature
    columns of ``spec``. With ``model_path`` the full model and its feature
    list are saved there.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    # Features are computed once and checkpointed; the k + 1 fits read the checkpoint.
    data = (spec.expand(rows).select(key, "label", *spec.names())
            .withColumn("_fold", F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(folds))).checkpoint())
    labelled = data.filter(F.col("label").isNotNull()).withColumn("label", F.col("label").cast("double"))
    full = _pipeline(spec, seed, learner).fit(labelled)
    if model_path:
        _save(full, spec, model_path, rows.sparkSession)
    prob = vector_to_array(F.col("probability"))[1]
    parts = [full.transform(data.filter(F.col("label").isNull())).select(key, prob.alias(out))]
    for k in range(folds):
        fitted = _pipeline(spec, seed, learner).fit(labelled.filter(F.col("_fold") != k))
        parts.append(fitted.transform(labelled.filter(F.col("_fold") == k)).select(key, prob.alias(out)))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    return scored.select(key, F.least(F.greatest(F.col(out), F.lit(0.0)), F.lit(1.0)).alias(out))


def roc_auc(scored: DataFrame, score: str, label: str = "label") -> float:
    """Area under the ROC curve of ``score`` against a 0/1 ``label`` (ties count half)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC")
    return ev.evaluate(scored.withColumn(label, F.col(label).cast("double")))
