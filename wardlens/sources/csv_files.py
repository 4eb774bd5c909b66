"""Read CSV exports losslessly.

The dialect is RFC 4180: a header row, fields double-quoted where needed and embedded quotes doubled.
An unquoted empty field is null and a quoted one is an empty string. Gzipped files are detected by
their extension. A quote inside an unquoted field is treated as a literal character.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wardlens.functions.temporal import parse_timestamp
from wardlens.functions.text import lower_case
from wardlens.operators.bounded import create_literal_df
from wardlens.sources.csv_records import has_line_breaks_in_fields, read_records
from wardlens.sources.hospital import MissingInputError

RAW_RECORD = "raw_record"
CODE_COLUMNS = ("icd9_code",)
_INTEGER_TYPES = ("bigint", "decimal(38,0)")

# Set nullValue to an unused sentinel; otherwise Spark reads quoted empty fields as null.
_CSV_OPTIONS = {
    "escape": '"',
    "nullValue": chr(0xFFFF) * 2,
    "columnNameOfCorruptRecord": RAW_RECORD,
}
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_FLOAT_PATTERN = (
    r"(?i)\A[+-]?(([0-9]++\.?[0-9]*+|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)\z"
)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read the ``schema`` columns, matched to the header case-insensitively and in any order.

    An extra ``RAW_RECORD`` column holds the raw text of malformed records and is null otherwise.
    Without a ``schema``, all columns are read as strings. ``multi_line`` controls whether quoted fields
    may span lines; if omitted, it is detected in one quick pass over the files. An unclosed quoted
    field raises ``UnclosedQuoteError``, since subsequent record boundaries cannot be determined.
    """
    header = _create_reader(spark).csv(path).columns
    column_names = [name.lower() for name in header]
    declared_types = (
        {field.name: field.dataType for field in StructType.fromDDL(schema)}
        if schema
        else {}
    )
    if missing_columns := [name for name in declared_types if name not in column_names]:
        raise MissingInputError(
            f"Columns missing from {path}: {', '.join(missing_columns)}"
        )
    fields = [
        StructField(name, declared_types.get(name.lower(), StringType()))
        for name in header
    ]
    layout = StructType(fields).add(RAW_RECORD, StringType())

    if multi_line is None:
        multi_line = has_line_breaks_in_fields(spark, path)
    records = (
        _parse_records(read_records(spark, path), layout)
        if multi_line
        else _create_reader(spark).csv(path, layout)
    )
    return records.toDF(*column_names, RAW_RECORD).select(
        *(declared_types or column_names), RAW_RECORD
    )


def _create_reader(spark: SparkSession) -> DataFrameReader:
    # Disable column pruning so that malformed-record detection does not depend on the selected columns.
    return spark.read.options(
        header=True, enforceSchema=False, columnPruning=False, **_CSV_OPTIONS
    )


def _parse_records(records: DataFrame, layout: StructType) -> DataFrame:
    """Validate headers, skip blank lines and parse records, as ``_create_reader`` does for single-line CSV."""
    expected_header = ",".join(layout.names[:-1]).lower()
    header_mismatch_error = F.raise_error(
        F.concat(F.lit("The header differs in "), "file")
    )
    is_data = (
        F.when(~F.col("is_header"), F.col("raw").rlike(r"[^\x00-\x20]"))
        .when(lower_case(F.replace("raw", F.lit('"'))) == expected_header, False)
        .otherwise(header_mismatch_error)
    )
    parsed = F.from_csv("raw", layout.toDDL(), _CSV_OPTIONS)
    return records.filter(is_data).select(parsed.alias("fields")).select("fields.*")


def infer_column_types(
    df: DataFrame, string_columns: Collection[str] = CODE_COLUMNS
) -> DataFrame:
    """Infer each column's type as the first of integer, float, timestamp or text that fits all non-empty values.

    Scans every record in a single pass. ``string_columns`` are always text, to preserve leading zeros.
    """
    field = F.col("field")
    is_timestamp = parse_timestamp(
        F.regexp_replace(field, r"(?<=:\d\d)\.\d+\z", "")
    ).isNotNull()
    numeric_type = F.when(field.rlike(_INTEGER_PATTERN), "integer").when(
        field.rlike(_FLOAT_PATTERN), "float"
    )
    observed_types = (
        df.select(F.posexplode(F.array("*")).alias("index", "field"))
        .filter(field != "")
        .select(
            "index",
            numeric_type.when(is_timestamp, "timestamp")
            .otherwise("text")
            .alias("kind"),
        )
        .distinct()
        .groupBy((F.col("index") + 1).alias("position"))
        .agg(F.sort_array(F.collect_list("kind")).alias("kinds"))
    )
    inferred_type = (
        F.when(F.col("column_name").isin(*string_columns), "text")
        .when(F.array_size("kinds") == 1, F.col("kinds")[0])
        .when(F.col("kinds") == F.lit(["float", "integer"]), "float")
        .otherwise("text")
    )
    column_rows = [
        {"column_name": name, "position": n}
        for n, name in enumerate(df.columns, start=1)
    ]
    columns_df = create_literal_df(
        df.sparkSession, column_rows, "column_name string, position int"
    )
    return columns_df.join(observed_types, "position", "left").select(
        *columns_df.columns, inferred_type.alias("inferred_kind")
    )


def cast_to_inferred_types(
    df: DataFrame, string_columns: Collection[str] = CODE_COLUMNS
) -> DataFrame:
    """Cast each column of an untyped export to the type inferred by ``infer_column_types``.

    To avoid precision loss, integers beyond 64 bits become decimals and those beyond 38 digits stay strings.
    """
    inferred_types = {
        name: dtype
        for name, _, dtype in infer_column_types(df, string_columns).collect()
    }
    columns = {name: F.nullif(df[name], F.lit("")) for name in inferred_types}
    spark_types = {"float": "double", "timestamp": "timestamp_ntz"}
    casts = {
        name: columns[name].cast(spark_types[dtype])
        for name, dtype in inferred_types.items()
        if dtype in spark_types
    }

    def infer_integer_type(name: str) -> Column:
        failure_counts = (
            F.count(columns[name]) - F.count(columns[name].try_cast(dtype))
            for dtype in _INTEGER_TYPES
        )
        return F.coalesce(
            *(
                F.when(count == 0, dtype)
                for count, dtype in zip(failure_counts, _INTEGER_TYPES)
            )
        )

    if integer_columns := [
        name for name, dtype in inferred_types.items() if dtype == "integer"
    ]:
        integer_types = zip(
            integer_columns, df.agg(*map(infer_integer_type, integer_columns)).first()
        )
        casts |= {
            name: columns[name].cast(dtype) for name, dtype in integer_types if dtype
        }
    return df.withColumns(casts)
