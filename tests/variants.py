"""Test variants of the sample tables with synthetic data quality issues."""

import math
import random
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wardlens.sources.schemas import SCHEMAS

NON_NULL_COLUMNS = {
    "row_id",
    "note_id",
    "entry_id",
    "icustay_id",
    "subject_id",
    "hadm_id",
    "kind",
    "phrase",
}
TABLES_WITH_DUPLICATES = {
    "chartevents",
    "labevents",
    "prescriptions",
    "procedureevents",
}
EDGE_CASE_VALUES = {
    "los": [math.nan, math.inf, -math.inf],
    "valuenum": [math.nan, math.inf, -math.inf],
    "diagnosis": ["", " SEPSIS\r", 'a "b",\nc\\'],
    "drug_name_generic": ["", "\t", "two\r\nlines"],
}


def roughen(name: str, rows: list[dict]) -> list[dict]:
    """Inject nulls, edge-case values, duplicates and skew (one admission gets a third of the rows)."""
    rng = random.Random(name)
    hot_key = {"subject_id": 10_000_000, "hadm_id": 20_000_000}
    if name in TABLES_WITH_DUPLICATES:
        # Deduplicate now and add duplicates after mutating, since rows sharing an ID must stay identical.
        rows = list({row["row_id"]: row for row in rows}.values())
    for row in rows:
        for column in sorted(row.keys() - NON_NULL_COLUMNS):
            if rng.random() < 0.04:
                row[column] = rng.choice([None, *EDGE_CASE_VALUES.get(column, [])])
        if "hadm_id" in row and name != "admissions" and rng.random() < 1 / 3:
            row.update(hot_key)
    if name in TABLES_WITH_DUPLICATES:
        rows = (
            rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 3)
        )
    rng.shuffle(rows)
    return rows


def write_variant(
    source: str, target: Path, transform: Callable[[str, list[dict]], list[dict]]
) -> str:
    """Write a transformed copy of every hospital table and return the target directory."""
    for name in SCHEMAS:
        original = pq.read_table(f"{source}/{name}.parquet")
        transformed = pa.Table.from_pylist(
            transform(name, original.to_pylist()), original.schema
        )
        pq.write_table(transformed, target / f"{name}.parquet")
    return str(target)
