"""Train the mortality random forest on historical stays and score all stays with the saved model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.cohorts import join_stays_to_admissions
from wardlens.models.mortality import (
    LABEL,
    LEAK_FREE_CATEGORICAL_COLUMNS,
    NUMBERS,
    MortalityModel,
)
from wardlens.sources.hospital import Hospital
from wardlens.sources.storage import materialize, write_table


def _load_stay_features(spark: SparkSession, input_folder: str) -> DataFrame:
    hospital = Hospital(spark, input_folder)
    stays = join_stays_to_admissions(hospital.icustays, hospital.admissions)
    return stays.select(
        "icustay_id", "admittime", LABEL, *NUMBERS, *LEAK_FREE_CATEGORICAL_COLUMNS
    )


def _is_training(before: str) -> Column:
    is_before_cutoff = F.col("admittime") < F.lit(before).cast("timestamp_ntz")
    return (is_before_cutoff & F.col(LABEL).isin(0, 1)).eqNullSafe(True)


def train_mortality_model(
    spark: SparkSession,
    input_folder: str,
    model_folder: str,
    before: str,
    max_depth: int | None = None,
) -> MortalityModel:
    """Train on labelled stays admitted ``before`` a cutoff date and save the model.

    Discharge location is excluded from the features because ongoing stays have none. The training
    stay ids are saved with the model so that scores can later be evaluated on held-out stays.
    """
    training_stays = materialize(
        _load_stay_features(spark, input_folder).filter(_is_training(before))
    )
    model = MortalityModel.fit(
        training_stays, LEAK_FREE_CATEGORICAL_COLUMNS, max_depth=max_depth
    )
    model.save(model_folder)
    write_table(training_stays.select("icustay_id"), model_folder, "training_stays")
    return model


def score_mortality(
    spark: SparkSession, input_folder: str, model_folder: str, output_folder: str
) -> DataFrame:
    """Score all stays, including ongoing ones, with a saved model and write ``mortality_scores``."""
    scored = MortalityModel.load(spark, model_folder).score(
        _load_stay_features(spark, input_folder)
    )
    training_ids = spark.read.parquet(f"{model_folder}/training_stays")
    scores = (
        scored.join(
            training_ids.withColumn("used_in_training", F.lit(True)),
            "icustay_id",
            "left",
        )
        .fillna({"used_in_training": False})
        .select("icustay_id", "used_in_training", "probability", "prediction")
    )
    return write_table(scores, output_folder, "mortality_scores")
