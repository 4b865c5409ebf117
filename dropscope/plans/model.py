"""Dropout models: encoding, split, scaling, class weights, training, scoring.

Only fitted state goes to the driver: category labels, one mean and scale per
feature, class counts and the trees. Rows never do. The split is a hash of the
student key, so it is the same on every run and every partitioning.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import (
    LogisticRegression, LogisticRegressionModel, RandomForestClassificationModel,
    RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropscope.functions.text import strip
from dropscope.operators.metrics import accuracy, classification_report
from dropscope.operators.ranking import rank_within
from dropscope.operators.tree_contributions import Tree, contributions
from dropscope.plans.features import LABEL

CATEGORICAL = ("sexo", "raca")
# Model inputs: every training column except the key, birth year and label,
# with the two categorical columns replaced by their integer codes.
MODEL_FEATURES = (
    "sexo", "raca", "ano_ingresso", "periodo_ingresso", "cotista", "idade",
    "disciplinas_cursadas", "disciplina_aprovada", "disciplina_indeferido",
    "disciplina_outros", "disciplina_reprovada", "disciplina_trancada",
    "media_final_geral", "total_faltas", "total_reposicoes", "semestres_cursados")

SPLIT_SEED = 42
# 858993459 / 2**32 is just under 0.2: about a fifth of the keys are test rows.
TEST_BELOW = 858993459
FOLD_SEED = 7


def key_hash(seed: int, key: str = "id_discente"):
    """First 8 hex digits of md5('<seed>:' + key) as an integer."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def with_split(training: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split``: ``test`` when the key hash is below the threshold."""
    return training.withColumn(
        "split", F.when(key_hash(seed) < TEST_BELOW, "test").otherwise("train"))


def train_test_split(training: DataFrame) -> DataFrame:
    """Side of every training row."""
    return with_split(training).select("id_discente", LABEL, "split")


def category_codes(training: DataFrame, columns=CATEGORICAL) -> DataFrame:
    """Integer code of every distinct value of each categorical column, in
    ascending code-point order (Spark compares strings by UTF-8 bytes, which
    is code-point order). One row per (feature, value)."""
    values = None
    for c in columns:
        part = training.select(F.lit(c).alias("feature"), F.col(c).alias("value")).distinct()
        values = part if values is None else values.unionByName(part)
    order = Window.partitionBy("feature").orderBy("value")
    return values.select("feature", "value",
                         (F.dense_rank().over(order) - 1).cast("int").alias("code"))


@dataclass
class FittedPreparation:
    """Encoders, scaler statistics and class weights fitted on train rows."""

    codes: dict = field(default_factory=dict)       # feature -> {value: code}
    stats: dict = field(default_factory=dict)       # feature -> (mean, std_pop, scale)
    weights: dict = field(default_factory=dict)     # label -> (n, weight)

    def encode(self, df: DataFrame) -> DataFrame:
        out = df
        for c, mapping in self.codes.items():
            expr = F.when(F.lit(False), F.lit(0))
            for value, code in sorted(mapping.items(), key=lambda kv: kv[1]):
                cond = F.col(c) == F.lit(value)
                expr = expr.when(cond, code)
            out = out.withColumn(c, expr.otherwise(F.lit(len(mapping))).cast("int"))
        return out

    def scale(self, df: DataFrame, features=MODEL_FEATURES) -> DataFrame:
        cols = {c: ((F.col(c).cast("double") - F.lit(self.stats[c][0]))
                    / F.lit(self.stats[c][2])) for c in features}
        return df.withColumns(cols)

    def weight(self, df: DataFrame, label: str = LABEL) -> DataFrame:
        expr = F.when(F.lit(False), F.lit(1.0))
        for value, (_, w) in self.weights.items():
            expr = expr.when(F.col(label) == value, w)
        return df.withColumn("weight", expr.otherwise(F.lit(1.0)))

    def to_json(self) -> str:
        return json.dumps({"codes": self.codes,
                           "stats": {k: list(v) for k, v in self.stats.items()},
                           "weights": {str(k): list(v) for k, v in self.weights.items()}})

    @classmethod
    def from_json(cls, text: str) -> "FittedPreparation":
        d = json.loads(text)
        return cls(codes=d["codes"], stats={k: tuple(v) for k, v in d["stats"].items()},
                   weights={int(k): tuple(v) for k, v in d["weights"].items()})


def scaler_statistics(train: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """Mean, population deviation and scale (deviation, or 1 when it is 0)
    per feature over ``train`` rows, one aggregation pass, long form."""
    aggs = []
    for c in features:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"),
                 F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    wide = train.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"m_{c}").alias("mean"),
                 F.col(f"s_{c}").alias("std_pop")) for c in features]))
    return (wide.select(rows.alias("r")).select("r.feature", "r.mean", "r.std_pop")
            .withColumn("scale", F.when(F.col("std_pop") == 0, F.lit(1.0))
                        .otherwise(F.col("std_pop"))))


def class_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Balanced weights: total / (classes present * rows of the class)."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    return counts.select(
        label, "n",
        (F.sum("n").over(everything)
         / (F.count(F.lit(1)).over(everything) * F.col("n"))).alias("weight"))


def fit_preparation(training: DataFrame, train: DataFrame,
                    features=MODEL_FEATURES) -> FittedPreparation:
    """Fit codes on all training rows (before the split) and scaler statistics
    and class weights on ``train`` rows."""
    codes: dict = {}
    for r in category_codes(training).collect():
        codes.setdefault(r["feature"], {})[r["value"]] = r["code"]
    prep = FittedPreparation(codes=codes)
    encoded = prep.encode(train)
    prep.stats = {r["feature"]: (r["mean"], r["std_pop"], r["scale"])
                  for r in scaler_statistics(encoded, features).collect()}
    prep.weights = {r[LABEL]: (r["n"], r["weight"]) for r in class_weights(train).collect()}
    return prep


@dataclass
class ForestParams:
    num_trees: int = 100
    max_depth: int = 12
    max_bins: int = 32
    seed: int = 42


def _assembled(df: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def fit_forest(train_rows: DataFrame, params: ForestParams,
               features=MODEL_FEATURES) -> RandomForestClassificationModel:
    forest = RandomForestClassifier(
        labelCol=LABEL, featuresCol="features", weightCol="weight",
        numTrees=params.num_trees, maxDepth=params.max_depth, maxBins=params.max_bins,
        featureSubsetStrategy="sqrt", seed=params.seed, cacheNodeIds=True)
    return forest.fit(_assembled(train_rows, features))


def fit_logistic(train_rows: DataFrame, features=MODEL_FEATURES) -> LogisticRegressionModel:
    lr = LogisticRegression(labelCol=LABEL, featuresCol="features", weightCol="weight",
                            maxIter=200)
    return lr.fit(_assembled(train_rows, features))


@dataclass
class DropoutModel:
    """A fitted preparation plus a classifier; scores any training-shaped rows."""

    prep: FittedPreparation
    classifier: object
    features: tuple = MODEL_FEATURES

    def prepared(self, rows: DataFrame) -> DataFrame:
        return self.prep.weight(self.prep.scale(self.prep.encode(rows), self.features))

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``probability`` of dropout and 0/1 ``prediction``.

        The original (unscaled) columns are kept; scoring works on a copy.
        """
        keep = [c for c in rows.columns]
        renamed = rows.select(*keep, *[F.col(c).alias("_raw_" + c) for c in self.features])
        scored = self.classifier.transform(_assembled(self.prepared(renamed), self.features))
        prob = vector_to_array("probability")[1]
        return scored.select(
            *[F.col("_raw_" + c).alias(c) if c in self.features else F.col(c) for c in keep],
            prob.alias("probability"),
            F.when(prob > 0.5, 1).otherwise(0).alias("prediction"))

    def save(self, path: str) -> None:
        """Write the model below ``path``, where none may be yet."""
        spark = SparkSession.getActiveSession()
        self.classifier.save(path + "/classifier")
        spark.createDataFrame([(self.prep.to_json(), ",".join(self.features),
                                type(self.classifier).__name__)],
                              "prep string, features string, kind string") \
            .write.json(path + "/preparation")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DropoutModel":
        meta = spark.read.json(path + "/preparation").first()
        kind = {"RandomForestClassificationModel": RandomForestClassificationModel,
                "LogisticRegressionModel": LogisticRegressionModel}[meta["kind"]]
        return cls(FittedPreparation.from_json(meta["prep"]),
                   kind.load(path + "/classifier"), tuple(meta["features"].split(",")))


def train_model(training: DataFrame, train: DataFrame, kind: str = "forest",
                params: ForestParams | None = None,
                features=MODEL_FEATURES) -> DropoutModel:
    """Fit preparation and a classifier (``forest`` or ``logistic``) on ``train``."""
    prep = fit_preparation(training, train, features)
    prepared = prep.weight(prep.scale(prep.encode(train), features))
    if kind == "forest":
        classifier = fit_forest(prepared, params or ForestParams(), features)
    else:
        classifier = fit_logistic(prepared, features)
    return DropoutModel(prep, classifier, tuple(features))


def split_sides(training: DataFrame) -> tuple[DataFrame, DataFrame]:
    sided = with_split(training)
    return (sided.where(F.col("split") == "train").drop("split"),
            sided.where(F.col("split") == "test").drop("split"))


def test_report(model: DropoutModel, test: DataFrame) -> DataFrame:
    """Classification report of ``model`` on ``test`` rows."""
    return classification_report(model.score(test), label=LABEL)


def feature_importance(model: DropoutModel, top_n: int = 20) -> DataFrame:
    """Impurity importance per feature, ranked (ties by feature name)."""
    spark = SparkSession.getActiveSession()
    values = model.classifier.featureImportances.toArray().tolist()
    table = spark.createDataFrame(list(zip(model.features, values)),
                                  "feature string, importance double")
    order = Window.orderBy(F.desc("importance"), "feature")
    return (table.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top_n))


def active_candidates(training_with_status: DataFrame) -> DataFrame:
    """Training rows of students still enrolled: label 0 and a current status
    that starts with ATIVO once stripped and upper-cased."""
    return training_with_status.where(
        (F.col(LABEL) == 0) & F.upper(strip("status")).startswith("ATIVO"))


def risk_scores(model: DropoutModel, candidates: DataFrame) -> DataFrame:
    """Dropout probability of each candidate and its exact rank within its
    course (1 highest, ties by key), ranked without sorting a whole course
    in one task."""
    scored = model.score(candidates).select("id_discente", "id_curso", "probability")
    ranked = rank_within(scored, "id_curso", [F.desc("probability"), F.col("id_discente")],
                         name="course_rank")
    return ranked.select("id_discente", "id_curso", "probability", "course_rank")


def top_risk_per_course(model: DropoutModel, candidates: DataFrame,
                        courses: DataFrame, per_course: int = 10) -> DataFrame:
    """The ``per_course`` highest-risk candidates of each course.

    The rank filter lets Spark keep only the best rows per course in each
    task before the shuffle, so a large course never moves whole.
    """
    scored = model.score(candidates).select("id_discente", "id_curso", "probability")
    order = Window.partitionBy("id_curso").orderBy(F.desc("probability"), "id_discente")
    top = scored.withColumn("course_rank", F.row_number().over(order)).where(
        F.col("course_rank") <= per_course)
    names = F.broadcast(courses.select(F.col("course_id").alias("id_curso"), "course_name"))
    return top.join(names, "id_curso", "left").select(
        "id_curso", "course_name", "id_discente", "probability", "course_rank")


def accuracy_by_admission_year(scored_test: DataFrame) -> DataFrame:
    """Test rows, dropouts and accuracy per admission year."""
    return scored_test.groupBy("ano_ingresso").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col(LABEL).cast("long")).alias("dropouts"),
        accuracy(scored_test, label=LABEL).alias("accuracy"))


def cross_validated_grid(training: DataFrame, train: DataFrame, num_trees=(50, 100),
                         max_depths=(10, 20, 30), folds: int = 3,
                         parallelism: int = 3) -> DataFrame:
    """Mean fold accuracy of each (trees, depth) grid point on ``train`` rows.

    Folds come from a second key hash, so they are stable. Preparation is
    refitted inside each fold. Fits run concurrently as separate Spark jobs.
    """
    spark = train.sparkSession
    fold_of = (key_hash(FOLD_SEED) % folds).cast("int")
    rows = train.withColumn("_fold", fold_of).persist()
    try:
        def run(task):
            fold, trees, depth = task
            fit_rows = rows.where(F.col("_fold") != fold)
            hold = rows.where(F.col("_fold") == fold)
            model = train_model(training, fit_rows, "forest",
                                ForestParams(num_trees=trees, max_depth=depth))
            acc = model.score(hold).agg(accuracy(hold, label=LABEL)).first()[0]
            return trees, depth, fold, acc
        tasks = [(f, t, d) for t in num_trees for d in max_depths for f in range(folds)]
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            results = list(pool.map(run, tasks))
    finally:
        rows.unpersist()
    table = spark.createDataFrame(results, "num_trees int, max_depth int, fold int, acc double")
    per_point = table.groupBy("num_trees", "max_depth").agg(
        F.avg("acc").alias("cv_accuracy"))
    best = Window.orderBy(F.desc("cv_accuracy"), "num_trees", "max_depth")
    return per_point.withColumn("best", F.row_number().over(best) == 1)


def risk_contributions(model: DropoutModel, trees: list[Tree], rows: DataFrame,
                       min_probability: float = 0.5) -> DataFrame:
    """What each feature adds to a row's dropout probability, largest first.

    The contributions of a row are exact Shapley values: with the mean
    probability they add up to the row's own. Only rows whose probability is
    at least ``min_probability`` are explained. ``trees`` are the model's.
    """
    feats = list(model.features)
    risky = model.score(rows).where(F.col("probability") >= min_probability)
    encoded = model.prep.encode(risky.select("id_discente", "probability", *feats))
    scaled = model.prep.scale(encoded.select(
        "id_discente", "probability", *[F.col(f).cast("double").alias("_" + f) for f in feats], *feats), feats)
    names = np.array(feats)

    def explained(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found, mean = contributions(frame[feats].to_numpy(float), trees)
            by_name = np.broadcast_to(np.argsort(np.argsort(names)), found.shape)
            order = np.lexsort((by_name, -np.abs(found)), axis=1)
            yield pd.DataFrame({
                "id_discente": np.repeat(frame["id_discente"].to_numpy(), len(feats)),
                "probability": np.repeat(frame["probability"].to_numpy(), len(feats)),
                "mean_probability": mean,
                "feature": names[order].ravel(),
                "value": np.take_along_axis(frame[["_" + f for f in feats]].to_numpy(float), order, 1).ravel(),
                "contribution": np.take_along_axis(found, order, 1).ravel(),
                "rank": np.tile(np.arange(1, len(feats) + 1), len(frame))})

    # Few rows are left, which take long each, so they are dealt to all cores.
    dealt = scaled.repartition(rows.sparkSession.sparkContext.defaultParallelism, "id_discente")
    return dealt.mapInPandas(explained, "id_discente string, probability double, mean_probability double, "
                                         "feature string, value double, contribution double, rank int")
