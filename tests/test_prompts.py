"""Test prompt styles and batch generation using synthetic patients and stubbed model responses."""

import re
import time

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, at, create_df, collect_rows, table
from wardlens.jobs.risk_assessment import assess_risk, generate_responses
from wardlens.plans import prompts as ready_made
from wardlens.prompts import styles
from wardlens.prompts.cases import (
    describe_patients,
    format_risk_factors,
    build_risk_cases,
)
from wardlens.prompts.generation import LanguageModel, count_by_risk_level


@pytest.fixture(scope="module")
def cases(spark):
    rows = [
        (0, 51, 30.1, 6.5, True),
        (1, 50, 30.0, 7.0, True),
        (2, None, None, None, False),
        (3, 80, 40.0, 9.0, False),
        (4, 20, 20.0, 6.4, True),
    ]
    factors_df = create_df(
        spark,
        "subject_id bigint, age int, bmi double, a1c double, family_history boolean",
        rows,
    )
    return factors_df.withColumn(
        "case_line", F.concat_ws(", ", *format_risk_factors().values())
    )


def contains_in_order(prompt, *substrings):
    return re.search(".*".join(map(re.escape, substrings)), prompt, re.DOTALL)


def test_few_shot_prompts_list_labeled_examples_before_the_case(cases):
    rows = styles.build_few_shot_prompts(cases).collect()
    assert [row.shots for row in rows] == [0, 1, 2] * 5
    for row in rows:
        example_parts = [
            part
            for pair in zip(row.examples, row.answers, strict=True)
            for part in pair
        ]
        assert row.answers == ["High risk", "Low risk"][: row.shots]
        assert contains_in_order(
            row.prompt, "diabetes risk", *example_parts, row.case_line
        )


def test_chain_of_thought_step_depends_only_on_its_risk_flag(cases):
    rows = styles.build_chain_of_thought_prompts(cases).collect()
    flag_steps = set()
    assert [row[2:6] for row in rows[:3]] == [
        (True, True, True, True),
        (False, False, True, True),
        (None, None, None, False),
    ]
    for row in rows:
        steps = re.findall("^Step [1-4]:.*", row.prompt, re.MULTILINE)
        assert contains_in_order(row.prompt, row.case_line, *steps)
        assert row.prompt.endswith("Conclusion:")
        flag_steps |= set(zip(enumerate(row[2:6]), steps, strict=True))
    assert (
        len(flag_steps) == len(dict(flag_steps)) == len(set(dict(flag_steps).values()))
    )


def test_decision_tree_path_ends_at_first_failed_check(cases):
    checks = ["A1C", "BMI", "Family History"]
    rows = styles.build_decision_tree_prompts(cases).collect()
    assert [row.path for row in rows] == [checks[:length] for length in (3, 2, 1, 3, 1)]
    for row in rows:
        (tree,) = re.findall("\nSTART\n(.*)\nEND\n", row.prompt, re.DOTALL)
        assert re.findall("|".join(checks), tree) == row.path
        assert ("High Risk" in tree) == row.high_risk == (row.subject_id == 0)
    assert contains_in_order(
        rows[0].prompt, "A1C: 6.5%", "BMI: 30.1", "Family History: Yes"
    )
    assert "A1C: N/A " in rows[2].prompt


def test_combined_prompts_end_with_both_reasoning_instructions(cases):
    for row in styles.build_combined_prompts(cases).collect():
        example_parts = ["A1C: 7.5%", "High risk", "A1C: 5.1%", "Low risk"]
        assert contains_in_order(
            row.prompt, *example_parts, row.case_line, "step-by-step", "decision tree"
        )


def test_risk_level_counts_use_first_whole_word_match_and_include_all_levels(spark):
    responses = [
        "MODERATE, not high",
        "Follow up",
        "slow; éhigh; 2low_",
        "LLM Error",
        None,
    ]
    counts_df = count_by_risk_level(
        create_df(spark, "response string", [(response,) for response in responses])
    )
    assert_rows(counts_df, [("Low", 1), ("Moderate", 1), ("High", 0), ("Unknown", 3)])


def test_failures_are_isolated_per_row_and_cached_prompts_are_not_resent(
    spark, tmp_path
):
    call_log = tmp_path / "calls"
    call_log.touch()

    def fake_respond(prompt):
        is_first_attempt = prompt not in call_log.read_text().split()
        with call_log.open("a") as log_file:
            log_file.write(f"{prompt}\n")
        if prompt == "broken" or (prompt == "flaky" and is_first_attempt):
            raise TimeoutError
        return None if prompt == "mute" else prompt.upper()

    def generate(*prompts):
        model = LanguageModel(
            lambda: fake_respond, concurrency=2, attempts=2, backoff_seconds=0
        )
        prompts_df = create_df(
            spark, "subject_id bigint, prompt string", enumerate(prompts)
        )
        responses_df = generate_responses(
            prompts_df, model, str(tmp_path), prompts_per_part=3, tasks=2
        )
        assert responses_df.count() == len(prompts)
        return [response for *_, response in sorted(collect_rows(responses_df))]

    assert generate("a", "broken", "flaky", "mute") == [
        "A",
        "LLM Error",
        "FLAKY",
        "LLM Error",
    ]
    assert generate("new", "broken", "flaky") == ["NEW", "LLM Error", "FLAKY"]
    assert sorted(call_log.read_text().split()) == sorted(
        ["a", "new", *["broken", "flaky", "mute"] * 2]
    )


def test_responses_are_committed_about_every_ten_thousand_calls(spark, tmp_path):
    prompts_df = spark.range(15_000).select(
        "id", F.col("id").cast("string").alias("prompt")
    )
    assert (
        generate_responses(
            prompts_df, LanguageModel(lambda: str.upper), str(tmp_path)
        ).count()
        == 15_000
    )
    partition_counts = collect_rows(
        spark.read.parquet(f"{tmp_path}/responses").groupBy("part").count()
    )
    assert max(call_count for _, call_count in partition_counts) <= 10_000


def test_every_patient_is_assessed_with_six_prompt_styles(cases, tmp_path):
    model = LanguageModel(
        lambda: lambda prompt: "High." if "High Risk" in prompt else "Unsure."
    )
    assessments = assess_risk(cases, model, str(tmp_path)).collect()
    assert (
        len({(row.subject_id, row.style) for row in assessments})
        == len(assessments)
        == 30
    )
    assert [
        (row.subject_id, row.style) for row in assessments if row.risk_level == "High"
    ] == [(0, "tree")]


def test_timed_out_call_does_not_fail_other_rows(spark):
    def create_client():
        return lambda prompt: time.sleep(600) if prompt == "hang" else "fine"

    prompts_df = create_df(spark, "prompt string", [("hang",), ("ask",)]).coalesce(1)
    responses_df = prompts_df.select(
        LanguageModel(create_client, timeout_seconds=1).respond("prompt")
    )
    assert collect_rows(responses_df) == [("LLM Error",), ("fine",)]


def test_cases_use_latest_finite_values(spark):
    items = [
        ("chart", 1, "BMI"),
        ("chart", 2, "BMI"),
        ("chart", 3, "Weight"),
        ("lab", 1, "A1C"),
    ]
    d_codes = table(spark, "d_codes", "kind itemid label", items)
    columns = "row_id subject_id itemid charttime valuenum"
    bmi_rows = [
        (1, 1, 1, at(5), 20.0),
        (2, 1, 2, at(5), 28.04),
        (3, 1, 1, at(9), float("nan")),
        (4, 1, 1, None, 50.0),
    ]
    chartevents = table(
        spark, "chartevents", columns, [*bmi_rows, (5, 1, 3, at(0), 80.0)]
    )
    labevents = table(
        spark, "labevents", columns, [(1, 1, 1, at(2), 6.1), (2, 1, 1, at(1), 9.0)]
    )
    patients = table(
        spark, "patients", "subject_id gender dob", [(1, "F", at(0)), (2, None, None)]
    )
    diagnoses = table(
        spark,
        "diagnoses_icd",
        "subject_id icd9_code",
        [(1, "V180"), (1, "V180"), (2, "v180")],
    )
    assert_rows(
        build_risk_cases(
            patients, chartevents, labevents, diagnoses, d_codes, 2248
        ).select("subject_id", "case_line"),
        [
            (1, "Age: 47, BMI: 28.0, A1C: 6.1%, Family History: Yes"),
            (2, "Age: N/A, BMI: N/A, A1C: N/A, Family History: No"),
        ],
    )
    assert_rows(
        describe_patients(patients.union(patients), chartevents, d_codes, 2248),
        [
            (1, "Age: 47, Gender: F, Condition: Diabetes, Weight: 80.0, BMI: 28.0"),
            (2, "Age: N/A, Gender: N/A, Condition: Diabetes, Weight: N/A, BMI: N/A"),
        ],
    )


def test_item_id_filters_are_pushed_down_to_event_scans(spark, tiny_folder, capsys):
    ready_made.risk_cases(spark, tiny_folder).explain("formatted")
    assert (
        len(
            re.findall(
                r"PushedFilters: .*(?:In|EqualTo)\(itemid", capsys.readouterr().out
            )
        )
        == 2
    )


@pytest.mark.parametrize(
    ("query", "each", "mark"),
    [
        (ready_made.shot_prompts, 3, "diabetes risk"),
        (ready_made.stepwise_prompts, 1, "Step 4:"),
        (ready_made.tree_prompts, 1, "START"),
        (ready_made.combined_prompts, 1, "decision tree"),
    ],
)
def test_predefined_prompt_queries_cover_every_patient(
    spark, tiny_folder, query, each, mark
):
    rows = query(spark, tiny_folder).collect()
    assert (
        len(rows)
        == each * spark.read.parquet(f"{tiny_folder}/patients.parquet").count()
    )
    assert all(mark in row.prompt for row in rows)


@pytest.mark.parametrize("tasks", [1, 7, 20])
def test_rate_limit_is_enforced_across_tasks(spark, tmp_path, tasks):
    model = LanguageModel(
        lambda: lambda prompt: repr(time.time()), concurrency=8, requests_per_second=40
    )
    prompts_df = spark.range(60).withColumn("prompt", F.lit("ask"))
    responses_df = generate_responses(prompts_df, model, str(tmp_path), tasks=tasks)
    timestamps = sorted(
        float(response) for _, _, response in collect_rows(responses_df)
    )
    assert len(timestamps) == 60
    assert (
        min(later - earlier for earlier, later in zip(timestamps, timestamps[30:]))
        > 30 / 40 - 0.2
    )


def test_timed_out_calls_count_against_rate_limit(spark):
    def create_client():
        return lambda prompt: time.sleep(4) if prompt == "hang" else repr(time.time())

    model = LanguageModel(create_client, timeout_seconds=0.05, requests_per_second=10)
    prompts_df = create_df(
        spark, "prompt string", [("hang",)] * 2 + [("ask",)] * 6
    ).coalesce(1)
    first, *_, last = (
        float(response)
        for (response,) in collect_rows(
            prompts_df.select(model.respond("prompt", tasks=1))
        )[2:]
    )
    assert last - first > 2 * 5 / 10
