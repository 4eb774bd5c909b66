"""Command-line interface: ``python -m wardlens COMMAND``. Each command calls one library job."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from wardlens.cohorts import (
    SEPSIS,
    SEPSIS_CODE,
    Search,
    get_stays_with_demographics,
    search_records,
)
from wardlens.embeddings.words import similar_words, word_vectors
from wardlens.jobs import (
    chart_tables,
    cohort_extract,
    cohort_reports,
    cohort_studies,
    model_evaluation,
    mortality_scoring,
    note_annotation,
    record_audit,
    risk_assessment,
    sorted_export,
    stay_scoring,
    text_study,
)
from wardlens.measurements import store
from wardlens.measurements.readings import Readings
from wardlens.models.mortality import CATEGORICAL_COLUMNS, LEAK_FREE_CATEGORICAL_COLUMNS
from wardlens.operators.named_sql import run_sql
from wardlens.plans.dates import DEATHS_KNOWN_UNTIL, TRAINING_CUTOFF
from wardlens.plans.prompts import risk_cases
from wardlens.prompts.generation import LanguageModel, count_by_risk_level
from wardlens.prompts.styles import build_direct_prompts
from wardlens.session import build_session
from wardlens.sources.hospital import Hospital
from wardlens.sources.ingest import (
    RECORD_TABLES,
    infer_export_types,
    ingest_dictionaries,
    ingest_exports,
    summarize_loads,
)
from wardlens.sources.schemas import SCHEMAS
from wardlens.sources.storage import exists, write_table
from wardlens.streaming import lab_counts, measurements, note_signals, timeline
from wardlens.streaming.runner import Destination, read_table_stream
from wardlens.survival import discharge


def query(
    spark: SparkSession, name: str, tables: str, *, output: str = ""
) -> DataFrame:
    """Run a predefined query such as cohort.demographics, and write the result if OUTPUT is given."""
    try:
        query_fn = pkgutil.resolve_name(f"wardlens.plans.{name}")
    except AttributeError:
        raise SystemExit(
            f"There is no query named {name!r}; the README lists them."
        ) from None
    result = query_fn(spark, tables)
    return write_table(result, output, name.rpartition(".")[2]) if output else result


def sql(spark: SparkSession, file: str, tables: str, *, output: str = "") -> DataFrame:
    """Run the SQL query in FILE against the hospital tables, and write the result if OUTPUT is given."""
    hospital = Hospital(spark, tables)
    named_tables = [
        (name, hospital.table(name))
        for name in SCHEMAS
        if exists(spark, hospital.path(name))
    ]
    result = run_sql(spark, Path(file).read_text(encoding="utf-8"), named_tables)
    return write_table(result, output, Path(file).stem) if output else result


def ingest(
    spark: SparkSession,
    exports: str,
    output: str,
    *,
    only: Sequence[str] = RECORD_TABLES,
    single_line: bool = False,
) -> DataFrame:
    """Load CSV exports into typed tables; load the notes with --only noteevents.

    --single-line assumes there are no multiline records, which saves a pass over the files.
    """
    return summarize_loads(
        ingest_exports(spark, exports, output, only, False if single_line else None)
    )


def merge_dictionaries(
    spark: SparkSession,
    output: str,
    *,
    chart: str = "",
    lab: str = "",
    caregiver: str = "",
    diagnosis: str = "",
    procedure: str = "",
) -> DataFrame:
    """Merge dictionary CSV exports, one per option, into the d_codes table."""
    paths = {
        "chart": chart,
        "lab": lab,
        "caregiver": caregiver,
        "diagnosis": diagnosis,
        "procedure": procedure,
    }
    files = {kind: path for kind, path in paths.items() if path}
    if not files:
        raise SystemExit("Name the export of at least one dictionary.")
    return summarize_loads({"d_codes": ingest_dictionaries(spark, files, output)})


def infer_types(
    spark: SparkSession, exports: str, *, only: Sequence[str] = RECORD_TABLES
) -> DataFrame:
    """Infer column types for CSV exports that have no schema."""
    return infer_export_types(spark, exports, only)


def audit(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Write records with broken references, unknown codes, reversed times or duplicates, plus per-table summaries."""
    return record_audit.audit_records(spark, tables, output)["summary"].orderBy(
        "table_name"
    )


def search(
    spark: SparkSession,
    tables: str,
    pattern: str,
    *,
    dictionary: str = "diagnosis",
    column: str = "description",
    pattern_type: str = "regex",
    output: str = "",
) -> DataFrame:
    """Find the diagnosis or procedure records whose title matches a regex, wildcard or literal PATTERN."""
    hospital = Hospital(spark, tables)
    criteria = Search(pattern, dictionary, column, pattern, pattern_type)
    matches = search_records(
        hospital.diagnoses_icd, hospital.procedures_icd, hospital.d_codes, [criteria]
    )
    return write_table(matches, output, "search") if output else matches


def extract(
    spark: SparkSession, tables: str, output: str, *, code: str = SEPSIS_CODE
) -> DataFrame:
    """Extract the stay, chart, lab, prescription and note records for a diagnosis code."""
    extracts = cohort_extract.extract_cohort(spark, tables, output, code)
    return cohort_extract.summarize_extracts(extracts)


def cohort_models(
    spark: SparkSession,
    extracts: str,
    output: str,
    *,
    code: str = SEPSIS_CODE,
    max_depth: int | None = None,
    replicas: int | None = None,
) -> DataFrame:
    """Train and evaluate the random forest and both neural networks on the saved extracts for a diagnosis code."""
    models = cohort_studies.train_cohort_models(
        spark, extracts, output, code, max_depth, replicas
    )
    return cohort_studies.combine_model_predictions(models)


def cohort_survival(
    spark: SparkSession, extracts: str, output: str, *, code: str = SEPSIS_CODE
) -> DataFrame:
    """Run time-to-discharge survival analysis on the saved stay extract for a diagnosis code."""
    return cohort_studies.survival_to_long_format(
        cohort_studies.run_survival_analysis(spark, extracts, output, code)
    )


def cohort_text(
    spark: SparkSession,
    extracts: str,
    lexicon: str,
    output: str,
    *,
    code: str = SEPSIS_CODE,
) -> DataFrame:
    """Run the full text analysis on the saved note extract for a diagnosis code, using the word lists at LEXICON."""
    results = text_study.run_text_analysis(
        spark, extracts, spark.read.parquet(lexicon), output, code
    )
    return text_study.combine_text_results(results)


def reports(
    spark: SparkSession, tables: str, output: str, *, diagnosis: str = SEPSIS
) -> DataFrame:
    """Write the ten cohort reports for an admitting diagnosis; resumes an interrupted run."""
    results = cohort_reports.run_cohort_reports(spark, tables, output, diagnosis)
    return cohort_reports.reports_to_long_format(results)


def charts(
    spark: SparkSession,
    tables: str,
    output: str,
    *,
    censor_at: str = DEATHS_KNOWN_UNTIL,
) -> DataFrame:
    """Refresh the six tables used by the overview charts."""
    results = chart_tables.refresh_chart_tables(spark, tables, output, censor_at)
    return chart_tables.control_totals(results)


def export_readings(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Export all bedside readings sorted by patient, admission and time."""
    return sorted_export.export_sorted(
        Hospital(spark, tables).chartevents, output, "chartevents"
    )


def store_readings(
    spark: SparkSession, tables: str, output: str, *, buckets: int | None = None
) -> None:
    """Write chart and lab readings bucketed by admission and time, so feature jobs can avoid shuffling them."""
    hospital = Hospital(spark, tables)
    store.store_readings(
        Readings(hospital.chartevents, hospital.labevents), output, buckets
    )


def forecast_discharge(
    spark: SparkSession, tables: str, output: str, *, horizon_days: float = 7.0
) -> DataFrame:
    """Forecast each ICU patient's median days to discharge and probability of being in hospital at the horizon."""
    hospital = Hospital(spark, tables)
    stays = get_stays_with_demographics(
        hospital.icustays, hospital.admissions, hospital.patients
    )
    return write_table(
        discharge.forecast_discharge(stays, horizon_days), output, "discharge_forecast"
    )


def evaluate_mortality(
    spark: SparkSession,
    tables: str,
    output: str,
    *,
    no_leak: bool = False,
    max_depth: int | None = None,
) -> DataFrame:
    """Train and evaluate the mortality random forest; --no-leak excludes the discharge location."""
    categorical_columns = (
        LEAK_FREE_CATEGORICAL_COLUMNS if no_leak else CATEGORICAL_COLUMNS
    )
    return model_evaluation.evaluate_mortality(
        spark, tables, output, categorical_columns, max_depth
    )["test_report"]


def review_forest(
    spark: SparkSession, tables: str, output: str, *, no_leak: bool = False
) -> DataFrame:
    """Train the mortality random forest on all labelled stays, and write its nodes and feature importances."""
    categorical_columns = (
        LEAK_FREE_CATEGORICAL_COLUMNS if no_leak else CATEGORICAL_COLUMNS
    )
    results = model_evaluation.review_mortality_forest(
        spark, tables, output, categorical_columns
    )
    return results["importances"].orderBy("share", ascending=False)


def rate_scores(
    spark: SparkSession,
    predictions: str,
    output: str,
    *,
    label: str = "label",
    score: str = "probability",
    by: Sequence[str] = (),
) -> DataFrame:
    """Write the ROC curve and AUC for the table at PREDICTIONS; --by split evaluates each split separately."""
    return model_evaluation.rate_scores(
        spark.read.parquet(predictions), output, label, score, by
    )["discrimination"]


def evaluate_stay(
    spark: SparkSession,
    tables: str,
    output: str,
    *,
    windowed: bool = False,
    replicas: int | None = None,
    readings: str | None = None,
) -> DataFrame:
    """Train and evaluate a length-of-stay neural network; --windowed uses the first three days.

    --readings points to the output of store-readings, used instead of the chart and lab tables.
    """
    return model_evaluation.evaluate_stay_length(
        spark, tables, output, windowed, replicas, readings
    )["test_metrics"]


def train_mortality(
    spark: SparkSession,
    tables: str,
    model: str,
    *,
    before: str = TRAINING_CUTOFF,
    max_depth: int | None = None,
) -> None:
    """Train the mortality random forest on historical stays and save it to the MODEL directory."""
    mortality_scoring.train_mortality_model(spark, tables, model, before, max_depth)


def score_mortality(
    spark: SparkSession, tables: str, model: str, output: str
) -> DataFrame:
    """Score all stays with the random forest saved in the MODEL directory."""
    return mortality_scoring.score_mortality(spark, tables, model, output)


def train_stay(
    spark: SparkSession,
    tables: str,
    model: str,
    *,
    before: str = TRAINING_CUTOFF,
    replicas: int | None = None,
) -> None:
    """Train a length-of-stay neural network on historical admissions and save it to the MODEL directory."""
    stay_scoring.train_stay_model(spark, tables, model, before, replicas)


def score_stay(
    spark: SparkSession,
    tables: str,
    model: str,
    output: str,
    *,
    readings: str | None = None,
) -> DataFrame:
    """Predict length of stay for all admissions with the neural network saved in the MODEL directory.

    --readings points to the output of store-readings, used instead of the chart and lab tables.
    """
    return stay_scoring.score_stay_length(spark, tables, model, output, readings)


def annotate(
    spark: SparkSession,
    notes: str,
    lexicon: str,
    output: str,
    *,
    notes_per_part: int = note_annotation.NOTES_PER_PART,
) -> DataFrame:
    """Annotate the notes table at NOTES using the word lists at LEXICON; resumes an interrupted run."""
    annotations = note_annotation.annotate_notes(
        spark.read.parquet(notes), spark.read.parquet(lexicon), output, notes_per_part
    )
    return note_annotation.annotation_counts(annotations)


def learn_words(
    spark: SparkSession, notes: str, output: str, *, frequent_share: float | None = None
) -> DataFrame:
    """Write each word's vector and its ten most similar words; --frequent-share 0.001 subsamples frequent words."""
    vectors = word_vectors(spark.read.parquet(notes), frequent_share=frequent_share)
    return write_table(similar_words(vectors), output, "similar_words").select(
        "word", "neighbors"
    )


def model_entities(
    spark: SparkSession, notes: str, loader: str, output: str
) -> DataFrame:
    """Extract entities from all notes with the model returned by LOADER (module:function)."""
    load_model = pkgutil.resolve_name(loader)
    return note_annotation.store_model_entities(
        spark.read.parquet(notes), load_model, output
    )


def encode_notes(
    spark: SparkSession, notes: str, loader: str, output: str
) -> DataFrame:
    """Embed all notes with the encoder returned by LOADER (module:function)."""
    load_encoder = pkgutil.resolve_name(loader)
    return note_annotation.store_encoder_embeddings(
        spark.read.parquet(notes), load_encoder, output
    )


def assess_risk(
    spark: SparkSession,
    tables: str,
    connect: str,
    output: str,
    *,
    every_style: bool = False,
    concurrency: int = 4,
    attempts: int = 3,
    timeout_seconds: float = LanguageModel.timeout_seconds,
    requests_per_second: float | None = None,
    prompts_per_part: int | None = None,
) -> DataFrame:
    """Ask the client that CONNECT, given as module:function, returns for each diabetes risk."""
    limits = {
        "timeout_seconds": timeout_seconds,
        "requests_per_second": requests_per_second,
    }
    model = LanguageModel(
        pkgutil.resolve_name(connect), concurrency, attempts, **limits
    )
    cases = risk_cases(spark, tables)
    if every_style:
        return count_by_risk_level(
            risk_assessment.assess_risk(cases, model, output, prompts_per_part)
        )
    prompts = build_direct_prompts(cases)
    return count_by_risk_level(
        risk_assessment.generate_responses(prompts, model, output, prompts_per_part)
    )


def stream(
    spark: SparkSession,
    name: str,
    arrivals: str,
    tables: str,
    output: str,
    *,
    interval: str = "",
    files_per_batch: int = 10_000,
    period: str = "day",
) -> None:
    """Run a streaming query over incoming files; NAME is means, windows, timeline, labs or notes."""
    hospital = Hospital(spark, tables)
    destination = Destination(output, interval or None)

    def read_stream(table: str) -> DataFrame:
        return read_table_stream(spark, arrivals, table, files_per_batch)

    match name:
        case "means":
            stream_query = measurements.start_measurement_means_stream(
                read_stream("chartevents"), destination, period
            )
        case "windows":
            stream_query = measurements.start_window_stats_stream(
                read_stream("chartevents"), hospital.admissions, destination
            )
        case "timeline":
            stream_query = timeline.start_event_timeline_stream(
                *map(read_stream, ["admissions", "icustays", "procedureevents"]),
                destination,
            )
        case "labs":
            stream_query = lab_counts.start_lab_counts_stream(
                read_stream("labevents"),
                hospital.d_codes,
                hospital.admissions,
                destination,
            )
        case "notes":
            stream_query = note_signals.start_note_signals_stream(
                read_stream("noteevents"), hospital.lexicon, destination
            )
        case _:
            raise SystemExit(f"There is no stream named {name!r}.")
    stream_query.awaitTermination()


COMMANDS = [
    query,
    sql,
    ingest,
    merge_dictionaries,
    infer_types,
    audit,
    search,
    extract,
    cohort_models,
    cohort_survival,
    cohort_text,
    reports,
    charts,
    export_readings,
    store_readings,
    forecast_discharge,
    evaluate_mortality,
    review_forest,
    rate_scores,
    evaluate_stay,
    train_mortality,
    score_mortality,
    train_stay,
    score_stay,
    annotate,
    learn_words,
    model_entities,
    encode_notes,
    assess_risk,
    stream,
]


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Map positional parameters (except the session) to CLI arguments and keyword-only parameters to options."""
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        option = "--" + name.replace("_", "-")
        default = parameter.default
        if parameter.kind is not parameter.KEYWORD_ONLY:
            parser.add_argument(name, metavar=name.upper())
        elif isinstance(default, bool):
            parser.add_argument(option, action="store_true")
        elif default is None:
            parser.add_argument(option, type=get_args(parameter.annotation)[0])
        elif isinstance(default, tuple):
            parser.add_argument(
                option, nargs="+", default=default, help="default: %(default)s"
            )
        else:
            parser.add_argument(
                option, type=type(default), default=default, help="default: %(default)r"
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    parser = argparse.ArgumentParser(
        "wardlens", description="Analyse hospital records on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        _add_arguments(subparser, command)
    args = vars(parser.parse_args(argv))
    result = args.pop("command")(build_session(), **args)
    if result is not None:
        result.show(100, truncate=60)
