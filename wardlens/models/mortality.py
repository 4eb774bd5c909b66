"""A random forest that predicts in-hospital mortality from ICU stay and admission data."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.functions.arrays import array_literal
from wardlens.measurements.readings import Readings
from wardlens.measurements.windows import window_stats
from wardlens.models.discrimination import compute_discrimination_metrics, roc_curve
from wardlens.models.forest import Forest, NoTrainingRowsError, train_forest
from wardlens.models.splits import FeatureLayout
from wardlens.models.trees import NONE, ForestSettings
from wardlens.operators.bounded import create_literal_df
from wardlens.operators.encoding import TableEncoder
from wardlens.operators.sampling import SEED, TEST_ONLY, filter_by_split, split_exactly
from wardlens.sources.storage import is_write_complete, materialize, write_table

LABEL = "hospital_expire_flag"

# Predictors, in feature order. The discharge location leaks the label for most deaths.
NUMBERS = ("los",)
CATEGORICAL_COLUMNS = (
    "admission_type",
    "admission_location",
    "discharge_location",
    "insurance",
    "language",
    "religion",
    "marital_status",
    "ethnicity",
)
LEAK_FREE_CATEGORICAL_COLUMNS = tuple(
    name for name in CATEGORICAL_COLUMNS if name != "discharge_location"
)


def filter_labelled(stays: DataFrame) -> DataFrame:
    """Return the stays with a known outcome."""
    return stays.filter(F.col(LABEL).isin(0, 1))


def build_mortality_features(stays: DataFrame) -> DataFrame:
    """Build imputed, one-hot encoded features for all stays, with feature names in the column metadata."""
    encoded = TableEncoder.fit(stays, NUMBERS, CATEGORICAL_COLUMNS).transform(stays)
    return encoded.select("icustay_id", LABEL, *NUMBERS, "levels", "features")


def screen_items(
    readings: Readings, admissions: DataFrame, hours: int = 24
) -> DataFrame:
    """Compute discrimination metrics for each item's ``lowest`` and ``highest`` value in an admission's first ``hours``.

    Use this to identify candidate predictors. An AUC below 0.5 means that low values are associated with death.
    An admission is included for an item if its outcome is known and the item was measured within the window.
    """
    item_keys = ["source", "itemid"]
    group_keys = ["source", "itemid", "statistic"]
    stats = window_stats(
        readings.rows, filter_labelled(admissions), item_keys, [(0, hours)]
    )
    extremes = stats.join(admissions.select("hadm_id", LABEL), "hadm_id").unpivot(
        [*item_keys, LABEL],
        [F.col("min_value").alias("lowest"), F.col("max_value").alias("highest")],
        "statistic",
        "value",
    )
    return compute_discrimination_metrics(
        roc_curve(extremes, LABEL, "value", group_keys), group_keys
    )


@dataclass(frozen=True)
class MortalityModel:
    """A forest together with the imputation values and category levels that it was trained with."""

    encoder: TableEncoder
    forest: Forest

    @classmethod
    def fit(
        cls,
        stays: DataFrame,
        categorical_columns: Sequence[str] = CATEGORICAL_COLUMNS,
        trees: int = 100,
        max_depth: int | None = None,
        seed: int = SEED,
    ) -> Self:
        """Train on the labelled stays. The result is deterministic, regardless of row order."""
        stays = filter_labelled(stays)
        encoder = TableEncoder.fit(stays, NUMBERS, categorical_columns)
        train_df = stays.select("icustay_id", encoder.cells(), LABEL).toDF(
            "key", "cells", "label"
        )
        return cls(
            encoder,
            train_forest(
                train_df,
                _build_feature_layout(encoder),
                ForestSettings(trees, max_depth, seed),
            ),
        )

    def score(self, stays: DataFrame) -> DataFrame:
        """Add the ``probability`` of death and a binary ``prediction`` that is 1 where it exceeds 0.5."""
        scored = self.forest.score(
            stays.select(
                F.struct("*").alias("stay"), self.encoder.cells().alias("cells")
            )
        )
        return scored.select(
            "stay.*",
            "probability",
            (F.col("probability") > 0.5).cast("int").alias("prediction"),
        )

    def nodes(self) -> DataFrame:
        """Return every node with its sample count (``draws``), ``deaths`` and split columns (null for leaves)."""
        split_columns = {"feature": self._feature_name()} | {
            name: F.col(name) for name in ("threshold", "left_id", "right_id")
        }
        masked_columns = (
            F.when(F.col("feature") != NONE, value).alias(name)
            for name, value in split_columns.items()
        )
        return self.forest.nodes.select(
            "tree",
            "node_id",
            "draws",
            F.col("positives").alias("deaths"),
            *masked_columns,
        )

    def importances(self) -> DataFrame:
        """Return each ``feature``'s ``share`` of the total impurity decrease, or null if the total is zero."""
        feature_rows = [
            {"feature": index} for index in range(len(self.encoder.feature_names))
        ]
        features = create_literal_df(
            self.forest.nodes.sparkSession, feature_rows, "feature int"
        )
        share = F.try_divide(
            F.zeroifnull("decrease"), F.sum("decrease").over(Window.partitionBy())
        )
        decreases = features.join(self.forest.decreases(), "feature", "left")
        return decreases.select(
            self._feature_name().alias("feature"), share.alias("share")
        )

    def _feature_name(self) -> Column:
        return F.get(array_literal(self.encoder.feature_names, "string"), "feature")

    def save(self, folder: str) -> None:
        """Save the model in a single write, overwriting any existing one. Settings are stored on the first root node."""
        settings = json.dumps(
            {"encoder": asdict(self.encoder), "forest": asdict(self.forest.settings)}
        )
        is_first_root = (F.col("tree") == 1) & (F.col("node_id") == 0)
        write_table(
            self.forest.nodes.withColumn("settings", F.when(is_first_root, settings)),
            folder,
            "forest_nodes",
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by ``save``."""
        if not is_write_complete(spark, f"{folder}/forest_nodes"):
            raise ValueError(
                f"{folder} holds no model, or its last save was cut short; train the model again."
            )
        nodes = spark.read.parquet(f"{folder}/forest_nodes")
        settings = json.loads(nodes.filter(F.isnotnull("settings")).first().settings)
        encoder = TableEncoder(**settings["encoder"])
        return cls(
            encoder,
            Forest(
                nodes.drop("settings"),
                _build_feature_layout(encoder),
                ForestSettings(**settings["forest"]),
            ),
        )


def _build_feature_layout(encoder: TableEncoder) -> FeatureLayout:
    return FeatureLayout(len(encoder.medians), tuple(map(len, encoder.levels.values())))


def predict_mortality(
    stays: DataFrame,
    categorical_columns: Sequence[str] = CATEGORICAL_COLUMNS,
    max_depth: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Randomly split the labelled stays 80/20, fit on the training split, and score both splits.

    The scores are null if the training split is empty.
    """
    labelled_stays = materialize(
        filter_labelled(stays).select(
            "icustay_id", LABEL, *NUMBERS, *categorical_columns
        )
    )
    split_stays = split_exactly(labelled_stays, "icustay_id", TEST_ONLY, seed)
    try:
        model = MortalityModel.fit(
            filter_by_split(split_stays, "train"),
            categorical_columns,
            max_depth=max_depth,
            seed=seed,
        )
        scored = model.score(split_stays)
    except NoTrainingRowsError:
        scored = split_stays.withColumns(
            {
                "probability": F.lit(None).cast("double"),
                "prediction": F.lit(None).cast("int"),
            }
        )
    return scored.select(
        "icustay_id", F.col(LABEL).alias("label"), "split", "probability", "prediction"
    )
