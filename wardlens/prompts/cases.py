"""Extract and format the patient attributes used in prompts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.cohorts import filter_by_codes
from wardlens.functions.numeric import is_finite, format_one_decimal
from wardlens.measurements.readings import MAX_ITEMS
from wardlens.operators.bounded import collect_at_most
from wardlens.sources.hospital import filter_by_kind

NOT_AVAILABLE = "N/A"

# The ICD-9 code for a family history of diabetes.
FAMILY_HISTORY_CODE = "V180"


def get_latest_values(
    events: DataFrame, items: DataFrame, labels: Mapping[str, str]
) -> DataFrame:
    """Return each patient's latest finite value per item label, in columns named by the keys of ``labels``.

    Readings are ordered by ``charttime``, with ``row_id`` as the tiebreaker. Rows with a null time are ignored.
    """
    matching_items = (
        items.filter(F.col("label").isin(*labels.values()))
        .select("itemid", "label")
        .dropna()
    )
    # Collect the few item IDs as literals so predicate pushdown can skip most events during the scan.
    item_rows = collect_at_most(
        matching_items, MAX_ITEMS, "items with the wanted labels"
    )
    item_id = F.col("itemid")
    reading = F.struct("charttime", "row_id", "valuenum")

    def latest_value(label: str) -> Column:
        return F.max(
            F.when(
                item_id.isin([row.itemid for row in item_rows if row.label == label]),
                reading,
            )
        )["valuenum"]

    is_valid = (
        item_id.isin([row.itemid for row in item_rows])
        & F.isnotnull("charttime")
        & is_finite("valuenum")
    )
    aggregations = (latest_value(label).alias(name) for name, label in labels.items())
    return events.filter(is_valid).groupBy("subject_id").agg(*aggregations)


def format_risk_factors() -> dict[str, Column]:
    """Format each of the four risk factors as labelled text, such as ``A1C: 6.1%``."""
    return _format_with_labels(
        {
            "Age": F.col("age"),
            "BMI": format_one_decimal("bmi"),
            "A1C": F.concat(format_one_decimal("a1c"), F.lit("%")),
            "Family History": F.when(F.col("family_history"), "Yes").when(
                ~F.col("family_history"), "No"
            ),
        }
    )


def _format_with_labels(values: Mapping[str, Column]) -> dict[str, Column]:
    return {
        label: F.concat(
            F.lit(f"{label}: "), F.coalesce(value.cast("string"), F.lit(NOT_AVAILABLE))
        )
        for label, value in values.items()
    }


def build_risk_cases(
    patients: DataFrame,
    chartevents: DataFrame,
    labevents: DataFrame,
    diagnoses: DataFrame,
    d_codes: DataFrame,
    year: int,
) -> DataFrame:
    """Return each patient's age at the end of ``year``, latest BMI and A1C, and family history.

    ``case_line`` formats them as ``Age: 47, BMI: 28.0, A1C: 6.1%, Family History: Yes``.
    """
    bmi = get_latest_values(
        chartevents, filter_by_kind(d_codes, "chart"), {"bmi": "BMI"}
    )
    a1c = get_latest_values(labevents, filter_by_kind(d_codes, "lab"), {"a1c": "A1C"})
    family_history = (
        filter_by_codes(diagnoses, [FAMILY_HISTORY_CODE])
        .select("subject_id")
        .distinct()
    )
    return (
        patients.select("subject_id", (year - F.year("dob")).alias("age"))
        .join(bmi, "subject_id", "left")
        .join(a1c, "subject_id", "left")
        .join(
            family_history.withColumn("family_history", F.lit(True)),
            "subject_id",
            "left",
        )
        .fillna({"family_history": False})
        .withColumn("case_line", F.concat_ws(", ", *format_risk_factors().values()))
    )


def describe_patients(
    cohort: DataFrame,
    chartevents: DataFrame,
    d_codes: DataFrame,
    year: int,
    condition: str = "Diabetes",
) -> DataFrame:
    """Build one summary ``line`` per patient in a condition cohort, with age as of the end of ``year``."""
    measurements = get_latest_values(
        chartevents,
        filter_by_kind(d_codes, "chart"),
        {"weight": "Weight", "bmi": "BMI"},
    )
    formatted_fields = _format_with_labels(
        {
            "Age": year - F.year("dob"),
            "Gender": F.col("gender"),
            "Condition": F.lit(condition),
            "Weight": format_one_decimal("weight"),
            "BMI": format_one_decimal("bmi"),
        }
    )
    patients = cohort.select("subject_id", "gender", "dob").dropDuplicates(
        ["subject_id"]
    )
    return patients.join(measurements, "subject_id", "left").select(
        "subject_id", F.concat_ws(", ", *formatted_fields.values()).alias("line")
    )
