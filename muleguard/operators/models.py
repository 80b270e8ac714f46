"""Tree models on MLlib, with the class-count guards the data needs.

All fitting and scoring is MLlib's distributed work; only class counts and
fitted models live on the driver. A model trained on one class is not fitted
at all: it scores every row with that class's probability (1 or 0).
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml.classification import (
    DecisionTreeClassifier, GBTClassifier, LogisticRegression, RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muleguard.operators.sampling import SEED, balanced_bags, class_counts, class_weights
from muleguard.session import work_path
from muleguard.sources.sinks import materialize

VECTOR = "_vec"
MAX_DEPTH = 30  # MLlib's deepest tree; stands in for "unlimited depth"
MAX_BINS = 64
# Memory for node statistics per pass over the data: more nodes split per pass,
# fewer passes for deep or many trees.
MAX_MEMORY_MB = 1024

# Class-balanced draws that the trees of a balanced forest are spread over. Each is a
# fit of its own, so a draw for every tree takes about twenty times as long.
BAGS = 25

# Training rows in one partition of a fit.
ROWS_PER_PARTITION = 100_000


def features_per_split(n_features: int) -> str:
    """Square root of the feature count, rounded down (6 of 44, 2 of 8)."""
    return str(max(1, math.isqrt(n_features)))


def with_vector(df: DataFrame, columns: list[str] | None = None, array_col: str | None = None) -> DataFrame:
    """Add the model input vector from feature columns or an array column.
    The id and bank code are never part of it."""
    if array_col is not None:
        return df.withColumn(VECTOR, array_to_vector(F.col(array_col)))
    return VectorAssembler(inputCols=list(columns), outputCol=VECTOR, handleInvalid="keep").transform(df)


@dataclass
class ForestSpec:
    """Settings of one tree ensemble."""
    trees: int = 100
    max_depth: int = MAX_DEPTH
    min_leaf: int = 1
    subset: str = "sqrt"
    weighted: bool = False
    seed: int = SEED
    bags: int = 1          # >1: class-balanced bags, each an MLlib forest
    single_tree: bool = False


@dataclass
class ProbabilityModel:
    """Fitted MLlib model(s) with weights, or a constant probability."""
    parts: list = field(default_factory=list)  # [(model, weight)]
    constant: float | None = None

    def score(self, df: DataFrame, out: str = "probability") -> DataFrame:
        """Add ``out`` = P(label = 1); the weighted mean over the parts.
        All parts score in one pass over ``df``."""
        if self.constant is not None:
            return df.withColumn(out, F.lit(float(self.constant)))
        scored = df
        temps, terms = [], []
        total = float(sum(w for _, w in self.parts))
        for i, (model, weight) in enumerate(self.parts):
            names = (f"_prob{i}", f"_raw{i}", f"_pred{i}")
            model.setFeaturesCol(VECTOR)
            model.setProbabilityCol(names[0]).setRawPredictionCol(names[1]).setPredictionCol(names[2])
            scored = model.transform(scored)
            temps += names
            terms.append(vector_to_array(F.col(names[0]))[1] * F.lit(weight / total))
        prob = terms[0]
        for t in terms[1:]:
            prob = prob + t
        return scored.withColumn(out, prob).drop(*temps)

    def importances(self) -> list[float] | None:
        """Impurity importances, tree-weighted across parts, summing to 1."""
        if not self.parts:
            return None
        total = float(sum(w for _, w in self.parts))
        acc = None
        for model, weight in self.parts:
            v = model.featureImportances.toArray() * (weight / total)
            acc = v if acc is None else acc + v
        s = float(acc.sum())
        return [float(x / s) if s > 0 else 0.0 for x in acc]


def _estimator(spec: ForestSpec, trees: int, seed: int, weight_col: str | None,
               cache_nodes: bool = True):
    # For fits over many rows, node ids are cached per row (and checkpointed
    # to the session's checkpoint folder) instead of shipping every tree to
    # the executors on each pass; this halves the 300-tree forest's fit time.
    # The small class-balanced bags skip it: there the caching costs more.
    common = dict(featuresCol=VECTOR, labelCol="label", maxDepth=spec.max_depth,
                  maxBins=MAX_BINS, minInstancesPerNode=spec.min_leaf, impurity="gini", seed=seed,
                  maxMemoryInMB=MAX_MEMORY_MB, cacheNodeIds=cache_nodes, checkpointInterval=10)
    if weight_col:
        common["weightCol"] = weight_col
    if spec.single_tree:
        return DecisionTreeClassifier(**common)
    return RandomForestClassifier(numTrees=trees, featureSubsetStrategy=spec.subset,
                                  bootstrap=True, subsamplingRate=1.0, **common)


def in_fixed_order(rows: DataFrame, count: int, least: int = 8) -> DataFrame:
    """The rows by hash of ``acct``, sorted, in a number of partitions that depends
    on their count alone. Bootstrap draws follow partitions and row order, so the
    same rows and seed grow the same trees under any session settings."""
    return rows.repartition(max(least, -(-count // ROWS_PER_PARTITION)), "acct").sortWithinPartitions("acct", "label")


def fit(train: DataFrame, spec: ForestSpec) -> ProbabilityModel:
    """Fit ``spec`` on rows with ``label`` and the model vector.

    Bagged specs draw class-balanced bags (:func:`balanced_bags`), write them
    once, and fit one forest per bag concurrently; the bag forests share the
    trees between them and their probabilities are averaged per tree.
    """
    spark = train.sparkSession
    counts = class_counts(train)
    if len(counts) < 2:
        only = next(iter(counts), 0)
        return ProbabilityModel(constant=1.0 if only == 1 else 0.0)
    total = sum(counts.values())
    data = train.select("acct", "label", VECTOR).withColumn("label", F.col("label").cast("double"))
    weight_col = None
    if spec.weighted:
        data = class_weights(data.withColumn("label", F.col("label").cast("int"))).withColumn(
            "label", F.col("label").cast("double"))
        weight_col = "weight"
    if spec.bags <= 1:
        model = _estimator(spec, spec.trees, spec.seed, weight_col).fit(in_fixed_order(data, total))
        return ProbabilityModel(parts=[(model, 1.0)])
    keyed = train.select("acct", F.col("label").cast("int").alias("label"), VECTOR)
    bags = materialize(spark, balanced_bags(keyed, spec.bags, spec.seed), work_path(spark, "bags"))
    sizes = [spec.trees // spec.bags + (1 if b < spec.trees % spec.bags else 0) for b in range(spec.bags)]

    def fit_bag(b: int):
        rows = bags.where(F.col("bag") == b).select("acct", F.col("label").cast("double").alias("label"), VECTOR)
        rows = in_fixed_order(rows, 2 * min(counts.values()), least=1)
        return _estimator(spec, sizes[b], spec.seed + b, None, cache_nodes=False).fit(rows), float(sizes[b])

    active = [b for b in range(spec.bags) if sizes[b] > 0]
    workers = max(1, min(len(active), spark.sparkContext.defaultParallelism))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        parts = list(pool.map(fit_bag, active))
    return ProbabilityModel(parts=parts)


def fit_boosted(train: DataFrame, seed: int = SEED) -> ProbabilityModel:
    """Gradient-boosted trees on rows weighted so that both classes weigh the same."""
    return _fit_weighted(train, GBTClassifier(
        featuresCol=VECTOR, labelCol="label", weightCol="weight", maxIter=40, maxDepth=4, stepSize=0.1,
        subsamplingRate=0.8, maxBins=MAX_BINS, minInstancesPerNode=5, cacheNodeIds=False, seed=seed))


def fit_logistic(train: DataFrame) -> ProbabilityModel:
    """Logistic regression on standardized rows, both classes weighing the same."""
    return _fit_weighted(train, LogisticRegression(
        featuresCol=VECTOR, labelCol="label", weightCol="weight", regParam=0.01, maxIter=50, tol=1e-5,
        standardization=False))


def _fit_weighted(train: DataFrame, estimator) -> ProbabilityModel:
    counts = class_counts(train)
    if len(counts) < 2:
        return ProbabilityModel(constant=float(counts.get(1, 0) > 0))
    rows = class_weights(train.select("acct", "label", VECTOR)).withColumn("label", F.col("label").cast("double"))
    return ProbabilityModel(parts=[(estimator.fit(in_fixed_order(rows, sum(counts.values()), least=1)), 1.0)])


# Model presets.
def random_forest_spec(n_features: int, seed: int = SEED) -> ForestSpec:
    """Default forest: 100 unlimited-depth trees, sqrt features, bootstrap."""
    return ForestSpec(trees=100, subset=features_per_split(n_features), seed=seed)


def decision_tree_spec(seed: int = SEED) -> ForestSpec:
    """One unlimited-depth tree over all features."""
    return ForestSpec(trees=1, single_tree=True, seed=seed)


def weighted_forest_spec(n_features: int, seed: int = SEED) -> ForestSpec:
    """300 trees of depth 10, at least 10 rows per leaf, balanced class weights."""
    return ForestSpec(trees=300, max_depth=10, min_leaf=10, subset=features_per_split(n_features),
                      weighted=True, seed=seed)


def balanced_forest_spec(n_features: int, seed: int = SEED, trees: int = 500, bags: int = BAGS) -> ForestSpec:
    """500 unlimited-depth trees on class-balanced samples, in ``bags`` bags."""
    return ForestSpec(trees=trees, subset=features_per_split(n_features), seed=seed, bags=bags)


def subsample_weighted_forest_spec(n_features: int, seed: int = SEED) -> ForestSpec:
    """600 unlimited-depth trees with balanced class weights."""
    return ForestSpec(trees=600, subset=features_per_split(n_features), weighted=True, seed=seed)


def fit_and_score(train: DataFrame, score: DataFrame, spec: ForestSpec, columns: list[str],
                  threshold: float = 0.5, strict: bool = False) -> DataFrame:
    """Fit on ``train`` (feature columns + ``label``) and return
    ``(acct, probability, label)`` for ``score``; label 1 when the
    probability is at least ``threshold`` (above it with ``strict``)."""
    model = fit(with_vector(train, columns), spec)
    scored = model.score(with_vector(score.select("acct", *columns), columns))
    p = F.col("probability")
    decide = (p > threshold) if strict else (p >= threshold)
    return scored.select("acct", "probability", decide.cast("int").alias("label"))
