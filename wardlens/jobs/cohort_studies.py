"""Fit models and survival curves on one diagnosis code's extracts, without reading the source tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from wardlens.cohorts import SEPSIS_CODE
from wardlens.jobs.cohort_extract import load_extracts
from wardlens.jobs.model_evaluation import (
    store_mortality_evaluation,
    store_stay_evaluation,
)
from wardlens.measurements.readings import Readings
from wardlens.models.mortality import predict_mortality
from wardlens.models.stay_length import TARGET, fit_stay_network
from wardlens.operators.scaling import columns_of_type
from wardlens.operators.summaries import union_all
from wardlens.session import run_concurrently
from wardlens.sources.schemas import ADMISSION_KEY
from wardlens.sources.storage import build_partition_path, write_tables
from wardlens.survival import cox, curves, discharge
from wardlens.survival.kaplan_meier import median_survival_time

FOREST = "mortality_classifier"
# Whether each network uses only the first three days instead of the whole admission.
NETWORKS = {"stay_regressor": False, "stay_regressor_windowed": True}
MODEL_EXTRACTS = ("chartevents", "labevents")


def train_cohort_models(
    spark: SparkSession,
    extracts_folder: str,
    output_folder: str,
    code: str = SEPSIS_CODE,
    max_depth: int | None = None,
    replicas: int | None = None,
) -> dict[str, Mapping[str, DataFrame]]:
    """Train and evaluate the random forest and both networks, writing results under ``code=<code>/<model>``."""
    extracts = load_extracts(spark, extracts_folder, code, MODEL_EXTRACTS)
    stays = extracts.as_stored("stays")
    readings = Readings(extracts.chartevents, extracts.labevents)
    admissions = stays.select(
        *ADMISSION_KEY, "admittime", "dischtime", "age"
    ).distinct()

    def evaluate(model: str) -> tuple[str, Mapping[str, DataFrame]]:
        folder = f"{build_partition_path(output_folder, 'code', code)}/{model}"
        if model == FOREST:
            return model, store_mortality_evaluation(
                predict_mortality(stays, max_depth=max_depth), folder
            )
        return model, store_stay_evaluation(
            fit_stay_network(readings, admissions, NETWORKS[model], replicas), folder
        )

    return dict(run_concurrently(spark, evaluate, [FOREST, *NETWORKS]))


def combine_model_predictions(
    model_results: Mapping[str, Mapping[str, DataFrame]],
) -> DataFrame:
    """Union the predictions of all models. The random forest's prediction is the probability of death."""

    def select_predictions(model: str) -> DataFrame:
        id_col, target_col, prediction_col = (
            ("icustay_id", "label", "probability")
            if model == FOREST
            else ("hadm_id", TARGET, "prediction")
        )
        predictions = model_results[model]["predictions"]
        selected = predictions.select(
            F.lit(model),
            id_col,
            F.col(target_col).cast("double"),
            "split",
            prediction_col,
        )
        return selected.toDF("model", "example_id", "target", "split", "prediction")

    return union_all(map(select_predictions, model_results))


def run_survival_analysis(
    spark: SparkSession,
    extracts_folder: str,
    output_folder: str,
    code: str = SEPSIS_CODE,
) -> dict[str, DataFrame]:
    """Write the time-to-discharge curves, confidence bands, median and Cox model under ``code=<code>``.

    A Cox model without a unique finite fit is logged and written with null estimates.
    """
    stays = load_extracts(spark, extracts_folder, code).as_stored("stays")
    write = partial(
        write_tables, folder=build_partition_path(output_folder, "code", code)
    )

    def build_overall() -> dict[str, DataFrame]:
        curve = curves.compute_discharge_curve(stays)
        return {
            "kaplan_meier": curve.select(*discharge.CURVE_COLUMNS),
            "survival_bands": curve.select(*discharge.BAND_COLUMNS),
            "median_survival": median_survival_time(curve, "time").select(
                F.lit("discharge").alias("curve"), "*"
            ),
        }

    def build_stratified() -> dict[str, DataFrame]:
        return {
            "survival_by_gender": discharge.compute_stratified_curves(
                stays, curves.gender_stratum()
            ),
            "survival_by_age_band": discharge.compute_stratified_curves(
                stays, curves.age_stratum()
            ),
        }

    def build_cox() -> dict[str, DataFrame]:
        model = discharge.fit_discharge_model(stays)
        return {
            "cox_fit": cox.build_coefficient_table(spark, model),
            "cox_summary": discharge.summarize_discharge_model(model, stays),
        }

    results = run_concurrently(
        spark,
        lambda build: write(build()),
        [build_overall, build_stratified, build_cox],
    )
    return {name: table for tables in results for name, table in tables.items()}


def survival_to_long_format(results: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot all results into one table with a row per numeric value, plus its group and duration if any."""

    def unpivot_result(name: str, result: DataFrame) -> DataFrame:
        group = F.coalesce(
            *columns_of_type(result, StringType), F.lit(None).cast("string")
        )
        duration = (
            F.col("duration_micros")
            if "duration_micros" in result.columns
            else F.lit(None).cast("long")
        )
        id_cols = [
            F.lit(name).alias("report"),
            group.alias("group_name"),
            duration.alias("duration_micros"),
        ]
        value_cols = columns_of_type(result, NumericType, exclude=["duration_micros"])
        return result.unpivot(
            id_cols,
            [F.col(c).cast("double").alias(c) for c in value_cols],
            "measure",
            "amount",
        )

    return union_all(unpivot_result(name, result) for name, result in results.items())
