"""Read hospital tables from a folder, each stored as ``<name>.parquet``."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.sources.schemas import SCHEMAS
from wardlens.sources.storage import exists


class MissingInputError(ValueError):
    """Raised when a required table, file or column is missing."""


def filter_by_kind(entries: DataFrame, kind: str) -> DataFrame:
    """Filter ``d_codes`` to one dictionary, or ``lexicon`` to one word list."""
    return entries.filter(F.col("kind") == kind)


def deduplicate_entries(
    entries: DataFrame, key: Column | str, *columns: str
) -> DataFrame:
    """Deduplicate a dictionary or word list by ``key``, keeping the row with the lowest ``entry_id``."""
    return entries.groupBy(key).agg(
        *(F.min_by(column, "entry_id").alias(column) for column in columns)
    )


def _table_property(name: str) -> property:
    return property(lambda hospital: hospital.table(name), doc=f"The {name} table.")


@dataclass(frozen=True)
class Hospital:
    """Lazy access to the tables in ``folder``."""

    spark: SparkSession
    folder: str

    patients = _table_property("patients")
    admissions = _table_property("admissions")
    icustays = _table_property("icustays")
    chartevents = _table_property("chartevents")
    labevents = _table_property("labevents")
    prescriptions = _table_property("prescriptions")
    diagnoses_icd = _table_property("diagnoses_icd")
    procedures_icd = _table_property("procedures_icd")
    procedureevents = _table_property("procedureevents")
    noteevents = _table_property("noteevents")
    d_codes = _table_property("d_codes")
    lexicon = _table_property("lexicon")

    def path(self, name: str) -> str:
        """Return the table's path, which may be a single Parquet file or a folder of them."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read the table with its declared schema, which avoids a schema inference job."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def as_stored(self, name: str) -> DataFrame:
        """Read the table with the schema stored in its Parquet files."""
        return self.spark.read.parquet(self.path(name))

    def require(self, required_columns: Mapping[str, Sequence[str]]) -> None:
        """Validate that the required tables and columns exist, listing all missing ones in a single error."""
        missing = []
        for name, columns in required_columns.items():
            if not exists(self.spark, self.path(name)):
                missing.append(name)
                continue
            stored_columns = {column.lower() for column in self.as_stored(name).columns}
            missing += [
                f"{name}.{column}" for column in columns if column not in stored_columns
            ]
        if missing:
            raise MissingInputError(f"Missing from {self.folder}: {', '.join(missing)}")
