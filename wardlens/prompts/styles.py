"""Six ways of asking a language model for a patient's diabetes risk.

Every function takes the rows of ``cases.risk_cases`` and is a pure projection.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.arrays import array_literal
from wardlens.prompts.cases import format_risk_factors


class Example(NamedTuple):
    """A few-shot example: a case and its expected answer."""

    case: str
    answer: str


# Examples for the zero-, one- and two-shot prompts, and for the combined prompt.
FEW_SHOT_EXAMPLES = (
    (),
    (Example("Age: 65, BMI: 33.2, A1C: 7.5%, Family History: Yes", "High risk"),),
    (
        Example("Age: 60, BMI: 35.0, A1C: 8.1%", "High risk"),
        Example("Age: 45, BMI: 25.2, A1C: 5.4%", "Low risk"),
    ),
)
COMBINED_EXAMPLES = (
    Example("Age: 65, BMI: 33.2, A1C: 7.5%", "High risk"),
    Example("Age: 45, BMI: 24.8, A1C: 5.1%", "Low risk"),
)

# Risk thresholds: exclusive for age and BMI, inclusive for A1C.
AGE_LIMIT = 50
BMI_LIMIT = 30
A1C_CUTOFF = 6.5


def _lines(*lines: Column | str) -> Column:
    """Join string literals and columns with newlines, skipping nulls."""
    return F.concat_ws("\n", *map(F.lit, lines))


def _format_case() -> Column:
    return F.concat(F.lit("Case: "), "case_line")


def _format_examples(examples: Sequence[Example]) -> list[str]:
    return [f"Case: {example.case}\nAnswer: {example.answer}" for example in examples]


def _build_risk_flags(a1c_cutoff: float) -> dict[str, Column]:
    return {
        "age_high": F.col("age") > AGE_LIMIT,
        "bmi_high": F.col("bmi") > BMI_LIMIT,
        "a1c_high": F.col("a1c") >= a1c_cutoff,
        "family_history": F.col("family_history"),
    }


def _build_tree_checks(a1c_cutoff: float) -> dict[str, Column]:
    risk_flags = _build_risk_flags(a1c_cutoff)
    flag_by_check = {
        "A1C": "a1c_high",
        "BMI": "bmi_high",
        "Family History": "family_history",
    }
    return {
        name: risk_flags[flag].eqNullSafe(True) for name, flag in flag_by_check.items()
    }


def _truncate_after_first_failure(
    checks: dict[str, Column], values: Sequence[Column]
) -> Column:
    """Return an array of one value per check, up to and including the first failed check."""
    first_failure = F.nullifzero(F.array_position(F.array(*checks.values()), False))
    return F.slice(
        F.array(*values), 1, F.coalesce(first_failure, F.lit(len(checks))).cast("int")
    )


def _build_few_shot_prompt(examples: Sequence[Example]) -> Column:
    instruction = "Rate the diabetes risk of the last case as low, moderate or high."
    return _lines(instruction, *_format_examples(examples), _format_case(), "Answer:")


def _build_chain_of_thought_prompt(a1c_cutoff: float) -> Column:
    questions = [
        f"Is the patient older than {AGE_LIMIT}?",
        f"Is the BMI above {BMI_LIMIT}?",
        f"Is the A1C at least {a1c_cutoff}%?",
        "Does diabetes run in the family?",
    ]
    answers = (
        F.when(flag, "Yes, which raises the risk.")
        .when(~flag, "No.")
        .otherwise("Unknown.")
        for flag in _build_risk_flags(a1c_cutoff).values()
    )
    steps = (
        F.concat(F.lit(f"Step {number}: {question} "), answer)
        for number, (question, answer) in enumerate(
            zip(questions, answers, strict=True), start=1
        )
    )
    instruction = "Give a step-by-step analysis of this patient's diabetes risk."
    return _lines(instruction, _format_case(), *steps, "Conclusion:")


def _build_decision_tree_prompt(a1c_cutoff: float) -> Column:
    checks = _build_tree_checks(a1c_cutoff)
    risk_factors = format_risk_factors()
    nodes = [
        F.concat(
            F.lit("- "),
            risk_factors[name],
            F.when(is_met, " (met)").otherwise(" (not met)"),
        )
        for name, is_met in checks.items()
    ]
    return _lines(
        "This patient's record takes the following path through a decision tree.",
        "START",
        F.array_join(_truncate_after_first_failure(checks, nodes), "\n"),
        F.when(F.least(*checks.values()), "Leaf: High Risk").otherwise(
            "Leaf: stopped early"
        ),
        "END",
        "State your conclusion on the patient's diabetes risk, and give reasons for each node.",
    )


def _build_combined_prompt(examples: Sequence[Example]) -> Column:
    return _lines(
        "Rate the diabetes risk of the last case, guided by the worked cases before it.",
        *_format_examples(examples),
        _format_case(),
        "Reason step-by-step, lay your reasoning out as a decision tree, and then answer.",
    )


def build_direct_prompts(cases: DataFrame) -> DataFrame:
    """Build a minimal prompt per case: a one-sentence instruction followed by the case."""
    prompt = F.concat(F.lit("Assess diabetes risk: "), "case_line")
    return cases.select("subject_id", prompt.alias("prompt"))


def build_few_shot_prompts(
    cases: DataFrame, example_sets: Sequence[Sequence[Example]] = FEW_SHOT_EXAMPLES
) -> DataFrame:
    """Build one prompt per case and example set, with the labelled examples before the case."""
    variants = (
        F.struct(
            F.lit(len(examples)).alias("shots"),
            "case_line",
            array_literal([example.case for example in examples], "string").alias(
                "examples"
            ),
            array_literal([example.answer for example in examples], "string").alias(
                "answers"
            ),
            _build_few_shot_prompt(examples).alias("prompt"),
        )
        for examples in example_sets
    )
    return cases.select("subject_id", F.inline(F.array(*variants)))


def build_chain_of_thought_prompts(
    cases: DataFrame, a1c_cutoff: float = A1C_CUTOFF
) -> DataFrame:
    """Build a chain-of-thought prompt per case, along with its four risk flags (null if unknown)."""
    risk_flags = (
        flag.alias(name) for name, flag in _build_risk_flags(a1c_cutoff).items()
    )
    prompt = _build_chain_of_thought_prompt(a1c_cutoff).alias("prompt")
    return cases.select("subject_id", "case_line", *risk_flags, prompt)


def build_decision_tree_prompts(
    cases: DataFrame, a1c_cutoff: float = A1C_CUTOFF
) -> DataFrame:
    """Build a decision-tree prompt per case that checks A1C, BMI and family history in order.

    The ``path`` ends at the first failed check. A null value fails its check.
    """
    checks = _build_tree_checks(a1c_cutoff)
    return cases.select(
        "subject_id",
        _truncate_after_first_failure(checks, [F.lit(name) for name in checks]).alias(
            "path"
        ),
        F.least(*checks.values()).alias("high_risk"),
        _build_decision_tree_prompt(a1c_cutoff).alias("prompt"),
    )


def build_combined_prompts(
    cases: DataFrame, examples: Sequence[Example] = COMBINED_EXAMPLES
) -> DataFrame:
    """Build a few-shot prompt per case that also asks for stepwise and decision-tree reasoning."""
    return cases.select(
        "subject_id", "case_line", _build_combined_prompt(examples).alias("prompt")
    )


def build_all_prompts(cases: DataFrame, a1c_cutoff: float = A1C_CUTOFF) -> DataFrame:
    """Build six prompts per case, one row per ``style``."""
    zero_shot, one_shot, few_shot = map(_build_few_shot_prompt, FEW_SHOT_EXAMPLES)
    styles = {
        "zero_shot": zero_shot,
        "one_shot": one_shot,
        "few_shot": few_shot,
        "stepwise": _build_chain_of_thought_prompt(a1c_cutoff),
        "tree": _build_decision_tree_prompt(a1c_cutoff),
        "combined": _build_combined_prompt(COMBINED_EXAMPLES),
    }
    return cases.withColumns(styles).unpivot(
        "subject_id", list(styles), "style", "prompt"
    )
