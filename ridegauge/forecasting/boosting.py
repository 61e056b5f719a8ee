"""Hyperparameters and feature preparation shared by the gradient-boosted tree models.

``zone_trees`` fits one model per zone in a single Spark job. ``pooled_trees`` fits one model across
all zones, which takes many jobs but lets low-volume zones benefit from high-volume zones' data.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridegauge import settings
from ridegauge.forecasting.features import FEATURES
from ridegauge.functions.numeric import finite

# Fill missing features with a sentinel below all real values so that a split can isolate them.
# Surge is the exception: it is missing exactly when demand is 0, which would leak the target.
MISSING_SENTINEL = -1e9
FILL_VALUES = {"avg_surge": 1.0}


@dataclass(frozen=True)
class TreeSettings:
    trees: int = 500
    learning_rate: float = 0.05
    leaves: int = 63
    min_rows_per_leaf: int = 10
    row_fraction: float = 0.8
    feature_fraction: float = 0.8
    bins: int = 255
    seed: int = settings.SEED

    @property
    def depth(self) -> int:
        """Maximum tree depth, derived from the leaf count because trees grow level-wise."""
        return math.ceil(math.log2(self.leaves))


def model_inputs() -> Column:
    """Return :data:`FEATURES` as a numeric array with missing values filled.

    Values are cast to single precision to drop the least significant digits of means, which depend
    on summation order and would make training nondeterministic.
    """
    filled_features = (
        F.coalesce(
            finite(F.col(name).cast("float")),
            F.lit(FILL_VALUES.get(name, MISSING_SENTINEL)),
        )
        for name in FEATURES
    )
    return F.array(*filled_features)
