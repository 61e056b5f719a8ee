"""A single gradient-boosted tree model for all zones, trained across the cluster with MLlib.

Features are binned once, and each tree is fitted to the residuals of the preceding trees. MLlib
initializes with a full-weight tree instead of the mean and scales later trees by the learning rate.
"""

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge.forecasting.boosting import TreeSettings, model_inputs
from ridegauge.forecasting.features import FEATURES
from ridegauge.functions.numeric import STABLE_DECIMALS, clip_at_zero, is_finite
from ridegauge.runtime import checkpoint
from ridegauge.sources import files

# Below this many rows per task, merging the per-task histograms costs more than building them.
ROWS_PER_TASK = 40_000
MAX_TASKS = 2_000


@dataclass(frozen=True)
class PooledModel:
    """A fitted pooled model. If the training set was empty, it has no ensemble and predicts 0."""

    label: str
    ensemble: GBTRegressionModel | None

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``yhat``, clipped at 0. Predictions use observed lags, so they are one step ahead."""
        if self.ensemble is None:
            return features.withColumn("yhat", F.lit(0.0))
        scored_df = self.ensemble.transform(features.select("*", _vector()))
        return scored_df.select(*features.columns, clip_at_zero("_score").alias("yhat"))

    def feature_importance(self, spark: SparkSession) -> DataFrame:
        """Return each feature's share of total split gain and its rank, breaking ties by name."""
        importances = dict.fromkeys(FEATURES, 0.0)
        if self.ensemble is not None:
            gains = self.ensemble.featureImportances.toArray()
            importances.update(zip(FEATURES, gains.round(STABLE_DECIMALS + 2).tolist()))
        ranked = sorted(FEATURES, key=lambda name: (-importances[name], name))
        importance_map = F.map_from_arrays(
            F.lit(ranked), F.lit([importances[name] for name in ranked])
        )
        return spark.tvf.posexplode(importance_map).select(
            F.col("key").alias("feature"),
            F.col("value").alias("importance"),
            (F.col("pos") + 1).alias("importance_rank"),
        )

    def save(self, spark: SparkSession, folder: str) -> str:
        """Save to ``<folder>/<label>``, overwriting any existing model, and return the path."""
        path = f"{folder}/{self.label}"
        # Clear the tree count first and write it last so a partially saved model cannot be loaded.
        files.write_text_file(spark, f"{path}/trees.txt", "")
        if self.ensemble is not None:
            self.ensemble.write().overwrite().save(f"{path}/ensemble")
        num_trees = 0 if self.ensemble is None else self.ensemble.getNumTrees
        files.write_text_file(spark, f"{path}/trees.txt", str(num_trees))
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PooledModel":
        num_trees = files.read_text_file(spark, f"{path}/trees.txt")
        if not num_trees:
            raise FileNotFoundError(f"there is no complete model at {path}")
        ensemble = (
            GBTRegressionModel.load(f"{path}/ensemble") if int(num_trees) else None
        )
        return cls(path.rpartition("/")[2], ensemble)


def fit(
    features: DataFrame, settings: TreeSettings = TreeSettings(), label: str = "all"
) -> PooledModel:
    """Train on rows with finite demand. Input order and partitioning do not affect the model."""
    train_df = checkpoint(
        features.filter(is_finite("demand")).select(_vector(), "demand")
    )
    if not (row_count := train_df.count()):
        return PooledModel(label, None)

    # Subsampling depends on row position, so partition and sort by hash for reproducibility.
    row_hash = F.xxhash64("_vector", "demand")
    num_partitions = min(math.ceil(row_count / ROWS_PER_TASK), MAX_TASKS)
    train_df = checkpoint(
        train_df.repartition(num_partitions, row_hash).sortWithinPartitions(row_hash)
    )
    regressor = GBTRegressor(
        featuresCol="_vector",
        labelCol="demand",
        predictionCol="_score",
        maxIter=settings.trees,
        # MLlib fits trees to the gradient of the squared error, which is twice the residual.
        stepSize=settings.learning_rate / 2,
        maxDepth=settings.depth,
        maxBins=settings.bins,
        minInstancesPerNode=settings.min_rows_per_leaf,
        subsamplingRate=settings.row_fraction,
        featureSubsetStrategy=str(float(settings.feature_fraction)),
        seed=settings.seed,
    )
    return PooledModel(label, regressor.fit(train_df))


def _vector() -> Column:
    return array_to_vector(model_inputs()).alias("_vector")
