"""Tests for the overhead of a generation run, excluding the model calls."""

import threading
from contextlib import closing

from tests.support import assert_rows, create_df
from wardlens.jobs import risk_assessment
from wardlens.prompts import generation


def test_long_run_commits_bounded_number_of_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(risk_assessment, "PROMPTS_PER_PART", 2)
    monkeypatch.setattr(risk_assessment, "MAX_PARTS", 3)
    # Use synthetic prompts and a stub model.
    rows = [(key, f"case {key}") for key in range(40)]
    model = generation.LanguageModel(lambda: str.upper)
    prompts = create_df(spark, "subject_id bigint, prompt string", rows)
    responses = risk_assessment.generate_responses(
        prompts, model, str(tmp_path), tasks=2
    )
    assert_rows(responses, [(key, prompt, prompt.upper()) for key, prompt in rows])
    assert len(list(tmp_path.glob("responses/part=*"))) == 3


def test_sequential_calls_reuse_one_thread():
    with closing(
        generation._Callers(lambda prompt: threading.current_thread())
    ) as pool:
        (thread,) = {
            generation._call_with_timeout(60, pool, lambda: None, "") for _ in range(50)
        }
    thread.join(60)
    assert not thread.is_alive()
