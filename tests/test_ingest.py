"""Tests for ingesting CSV exports. All records, including malformed ones, are synthetic."""

import csv
import gzip
import io
import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PythonException

from tests.support import assert_rows, collect_rows, settings
from wardlens.sources import csv_files, csv_records
from wardlens.sources.csv_records import UnclosedQuoteError
from wardlens.sources.hospital import Hospital, MissingInputError
from wardlens.sources.ingest import (
    infer_export_types,
    ingest_dictionaries,
    ingest_exports,
    summarize_loads,
)

CODES = ["0331", "", None, " 430 ", 'a "b", c\\', "\\", "déjà 🙂", "null", "#1"]
TEXTS = [*CODES, "a\nb", "a\r\nb\r", "\n\n", '"\n"', '1,2,3,"x"\n4', "long " * 30_000]


def format_csv_field(value):
    return "" if value is None else '"' + value.replace('"', '""') + '"'


def test_ingest_preserves_valid_records_and_rejects_malformed_ones(spark, tmp_path):
    malformed = ["x,bad,1,1,1,", "x,1,1,1,1.5,", "x,1,1"]
    records = [
        f"x,{key},1,2,,{format_csv_field(code)}" for key, code in enumerate(CODES)
    ]
    lines = [
        "EXTRA,ROW_ID,HADM_ID,SUBJECT_ID,SEQ_NUM,ICD9_CODE",
        *records,
        records[0],
        *malformed,
    ]
    (tmp_path / "DIAGNOSES_ICD.csv.gz").write_bytes(
        gzip.compress("\n".join(lines).encode())
    )
    for _ in range(2):
        loads = ingest_exports(
            spark, str(tmp_path), f"{tmp_path}/out", ["diagnoses_icd"]
        )

    expected = [(key, 2, 1, None, code) for key, code in enumerate(CODES)]
    assert_rows(
        Hospital(spark, f"{tmp_path}/out").diagnoses_icd, [*expected, expected[0]]
    )
    assert_rows(loads["diagnoses_icd"].rejected, [(line,) for line in malformed])
    assert collect_rows(summarize_loads(loads)) == [("diagnoses_icd", 10, 3, 11)]


def test_missing_file_or_column_fails_before_any_write(spark, tmp_path):
    (tmp_path / "diagnoses_icd.csv").write_text(
        "row_id,subject_id,hadm_id,seq_num,icd9_code\n"
    )
    (tmp_path / "patients.csv").write_text("subject_id,gender,dob\n")
    for table_name, message in {
        "patients": "dod, expire_flag",
        "icustays": "No export",
    }.items():
        with pytest.raises(MissingInputError, match=message):
            ingest_exports(
                spark, str(tmp_path), f"{tmp_path}/out", ["diagnoses_icd", table_name]
            )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("ending", "split_bytes"), [("\n", 2**30), ("\r\n", 100_000), ("\n", 100_000)]
)
def test_ingest_preserves_note_text_exactly(
    spark, tmp_path, as_if_large, ending, split_bytes
):
    texts = [*TEXTS, 'one "line" of many\r\n' * 20_000, *TEXTS]
    lines = ["NOTE_ID,SUBJECT_ID,HADM_ID,CHARTTIME,STORETIME,CATEGORY,TEXT"]
    lines += [
        f"{key},1,,2201-02-03 04:05:06.000007,,,{format_csv_field(text)}"
        for key, text in enumerate(texts)
    ]
    lines += ['bad,1,,,,,"two\nlines"', ""]
    (tmp_path / "noteevents.csv").write_bytes(ending.join(lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        (load,) = ingest_exports(
            spark, str(tmp_path), f"{tmp_path}/out", ["noteevents"]
        ).values()

    charttime = datetime(2201, 2, 3, 4, 5, 6, 7)
    assert_rows(
        load.table,
        [(key, 1, None, charttime, None, None, text) for key, text in enumerate(texts)],
    )
    assert collect_rows(load.rejected) == [(lines[-2],)]


def test_type_inference_scans_all_rows(spark, tmp_path):
    lines = ["A,B,C,D,E,ICD9_CODE,F"] + [
        '-1,1,2201-01-01 00:00:00,1,"",0331,2201-01-01'
    ] * 3_000
    lines += [
        ",NaN,2201-01-01,1.5x,,1,2201-02-30",
        "2,-1.0E7,,1,,2,",
        "3,-Infinity,,1,,2,",
    ]
    (tmp_path / "extract.csv").write_text("\n".join(lines))
    expected_types = ["integer", "float", "timestamp", "text", "text", "text", "text"]
    columns = zip(lines[0].lower().split(","), range(1, 8), expected_types)
    assert_rows(
        infer_export_types(spark, str(tmp_path), ["extract"]),
        [("extract", *c) for c in columns],
    )

    raw_df = csv_files.read_csv(spark, f"{tmp_path}/extract.csv").drop(
        csv_files.RAW_RECORD
    )
    first_row = csv_files.cast_to_inferred_types(raw_df).first()
    assert first_row == (-1, 1.0, datetime(2201, 1, 1), "1", "", "0331", "2201-01-01")


@pytest.mark.parametrize("with_line_breaks", [False, True])
def test_unescaped_quotes_parse_across_line_endings_compression_and_splits(
    spark, tmp_path, with_line_breaks
):
    rng = random.Random(0)
    fields = ['5" x', 'a"', 'a""b"', "plain", '"a,""b"""', '","', '""""']
    if with_line_breaks:
        fields += [
            '"a\nb"',
            '"\n"',
            '",\n"",""\r\n5"" x\n"',
            '"a\rb"',
            '"' + "long\n" * 400 + '"',
        ]
    lines = [
        "a,b,c",
        *(
            f"{key},{rng.choice(fields)},{rng.choice(fields[:-1])}"
            for key in range(100)
        ),
    ]
    files = {
        "lf.csv": "\n".join(lines).encode(),
        "crlf.csv": "\r\n".join([*lines, "", " ", ""]).encode(),
    }
    for name, content in (
        files | {"packed.csv.gz": gzip.compress(files["crlf.csv"])}
    ).items():
        (tmp_path / name).write_bytes(content)

    expected = [
        (*row, None)
        for row in csv.reader(io.StringIO("\n".join(lines[1:]), newline=""))
    ]
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "900",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    for conf in ({}, small_split_conf):
        with settings(spark, conf):
            assert_rows(csv_files.read_csv(spark, str(tmp_path)), expected * 3)


def test_multiline_records_parse_with_too_many_splits_to_broadcast(
    spark, tmp_path, as_if_large, monkeypatch, capsys
):
    monkeypatch.setattr(csv_records, "MAX_BROADCAST_SPLITS", 3)
    rows = [
        (str(key), "".join(f'line "{line}"\n' for line in range(key * 7 % 150)))
        for key in range(30)
    ]
    for name in ("one.csv", "other.csv"):
        (tmp_path / name).write_text(
            "\n".join(
                ["key,text", *(f"{key},{format_csv_field(text)}" for key, text in rows)]
            )
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        records = csv_files.read_csv(spark, str(tmp_path))
        assert_rows(records, [(*row, None) for row in rows] * 2)
    records.explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.parametrize("later", ["2,b", '2,"b"', '2,5" x'])
def test_unclosed_quote_raises_descriptive_error(spark, tmp_path, later):
    (tmp_path / "export.csv").write_text(f'key,text\n1,"open\n{later}\n3,c\n')
    with pytest.raises(
        (UnclosedQuoteError, PythonException), match="never closed in .*export.csv"
    ):
        csv_files.read_csv(spark, str(tmp_path)).collect()


def test_oversized_integers_keep_full_precision(spark, tmp_path):
    (tmp_path / "export.csv").write_text(f"a,b,c\n{2**63 - 1},{10**19},{10**40}\n")
    raw_df = csv_files.read_csv(spark, str(tmp_path)).drop(csv_files.RAW_RECORD)
    assert collect_rows(csv_files.cast_to_inferred_types(raw_df)) == [
        (2**63 - 1, Decimal(10**19), str(10**40))
    ]


def test_dictionaries_are_combined_into_one_table(spark, tmp_path):
    exports = {
        "lab": 'ITEMID,LABEL,DESCRIPTION\n7,"two\nlines",""\nbad,,\n7, a ,',
        "diagnosis": "ROW_ID,ICD9_CODE,SHORT_TITLE,LONG_TITLE\n1,0331,short,long",
        "procedure": "ICD9_CODE,SHORT_TITLE,LONG_TITLE\n0331,other,",
    }
    for kind, content in exports.items():
        (tmp_path / kind).write_text(content)
    files = {kind: f"{tmp_path}/{kind}" for kind in exports}
    with pytest.raises(MissingInputError, match="chart"):
        ingest_dictionaries(
            spark, files | {"chart": f"{tmp_path}/absent"}, f"{tmp_path}/out"
        )

    assert collect_rows(
        ingest_dictionaries(spark, files, f"{tmp_path}/out").rejected
    ) == [("bad,,",)]
    codes_df = Hospital(spark, f"{tmp_path}/out").d_codes
    assert codes_df.select("entry_id").dropna().distinct().count() == 4
    assert_rows(
        codes_df.drop("entry_id", "cgid"),
        [
            ("lab", 7, None, "two\nlines", ""),
            ("lab", 7, None, " a ", None),
            ("diagnosis", None, "0331", "short", "long"),
            ("procedure", None, "0331", "other", None),
        ],
    )
