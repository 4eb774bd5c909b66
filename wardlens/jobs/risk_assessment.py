"""Resumable batch generation that persists responses so each prompt is sent only once."""

import math

from pyspark.sql import DataFrame

from wardlens.jobs.resume import process_incrementally
from wardlens.prompts.generation import LanguageModel, risk_level
from wardlens.prompts.styles import build_all_prompts
from wardlens.sources.storage import materialize

# An interruption can waste one part's paid calls. Each part is a sequential job and commit, so the part
# count is capped: larger runs use larger parts and risk about 1% of their calls.
PROMPTS_PER_PART = 10_000
MAX_PARTS = 100


def generate_responses(
    prompts: DataFrame,
    model: LanguageModel,
    output_folder: str,
    prompts_per_part: int | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add the model's ``response`` to rows of ids and a ``prompt``, caching results in the ``responses`` table.

    Stored rows are not sent again, and reading the result makes no model calls. Calls are repeated
    only if a task or part fails before it commits. In-flight calls are capped at ``tasks`` times the
    model's concurrency, and its per-second rate limit is respected. Unless ``prompts_per_part`` is
    set, a run commits at most ``MAX_PARTS`` parts.
    """
    prompts = materialize(prompts)
    prompts_per_part = prompts_per_part or max(
        PROMPTS_PER_PART, math.ceil(prompts.count() / MAX_PARTS)
    )
    tasks = tasks or prompts.sparkSession.sparkContext.defaultParallelism

    def add_responses(part: DataFrame) -> DataFrame:
        return part.repartition(tasks, *part.columns).withColumn(
            "response", model.respond("prompt", tasks)
        )

    table_path = f"{output_folder}/responses"
    responses = process_incrementally(
        prompts, prompts.columns, add_responses, table_path, prompts_per_part
    )
    # Filter to the current prompts, since the table also holds responses to earlier prompt versions.
    return responses.join(prompts, prompts.columns, "semi")


def assess_risk(
    cases: DataFrame,
    model: LanguageModel,
    output_folder: str,
    prompts_per_part: int | None = None,
) -> DataFrame:
    """Assess each patient's risk with all six prompt styles and parse the risk level from each response."""
    prompts = build_all_prompts(cases)
    responses = generate_responses(
        prompts, model, f"{output_folder}/by_style", prompts_per_part
    )
    return responses.withColumn("risk_level", risk_level("response"))
