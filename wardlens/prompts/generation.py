"""Send prompts to a user-supplied language model and count the responses by risk level."""

import logging
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from queue import Empty, SimpleQueue
from threading import Thread

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.numeric import recode
from wardlens.functions.text import lower_case
from wardlens.prompts.budget import TokenBucket

logger = logging.getLogger(__name__)

Client = Callable[[str], str]

FAILED_RESPONSE = "LLM Error"
RISK_LEVELS = ("Low", "Moderate", "High")
UNKNOWN_LEVEL = "Unknown"


@dataclass(frozen=True)
class LanguageModel:
    """Model client configuration. ``connect`` runs once per task and returns a prompt-to-response callable.

    Load credentials inside ``connect`` so that they are read on the executor. Each task keeps
    up to ``concurrency`` calls in flight. A call is tried up to ``attempts`` times in total, with
    exponential backoff starting at ``backoff_seconds``. Each attempt times out after ``timeout_seconds``.

    ``requests_per_second`` is a rate limit across all tasks, including retries. A timed-out call
    still loads the model, so it consumes one more token for each further timeout period that it runs.
    """

    connect: Callable[[], Client]
    concurrency: int = 1
    attempts: int = 1
    backoff_seconds: float = 1.0
    timeout_seconds: float = 120.0
    requests_per_second: float | None = None

    def respond(self, prompt: Column | str, tasks: int | None = None) -> Column:
        """Return the model's response, or ``FAILED_RESPONSE``. Failures are isolated per row.

        The rate limit is split across ``tasks``, the number of input partitions.
        """
        if self.requests_per_second is not None and not (
            tasks and self.requests_per_second > 0
        ):
            raise ValueError(
                "A limit on requests must be positive, and needs the number of tasks that share it."
            )

        @F.arrow_udf("string")
        def responses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with closing(_Callers(self.connect())) as callers, ThreadPoolExecutor(
                self.concurrency
            ) as pool:
                call_model = partial(self._ask, callers, self._token_source(tasks))
                for batch in batches:
                    yield pa.array(pool.map(call_model, batch.to_pylist()), pa.string())

        # Mark as nondeterministic so that the optimizer never evaluates the UDF twice per row.
        return responses.asNondeterministic()(prompt)

    def _token_source(self, tasks: int | None) -> Callable[[], None]:
        if self.requests_per_second is None:
            return lambda: None
        return TokenBucket(
            self.requests_per_second, TaskContext.get().partitionId(), tasks
        ).take

    def _ask(
        self, callers: "_Callers", acquire_token: Callable[[], None], prompt: str
    ) -> str:
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            try:
                # The encode/decode round trip rejects non-string responses and invalid Unicode.
                return (
                    _call_with_timeout(
                        self.timeout_seconds, callers, acquire_token, prompt
                    )
                    .encode()
                    .decode()
                )
            except Exception as error:
                # Log only the exception type: the message may quote the prompt, which is patient data.
                logger.info(
                    "A language model call failed with %s.", type(error).__name__
                )
        return FAILED_RESPONSE


class _Callers:
    """A pool of daemon threads for client calls, which can be abandoned but not cancelled.

    A new thread starts only when none is idle.
    """

    def __init__(self, client: Client):
        self._client = client
        self._calls = SimpleQueue()
        self._idle = SimpleQueue()
        self._threads = []

    def start(self, prompt: str) -> SimpleQueue:
        """Submit a call and return the queue that will receive its ``(response, error)`` tuple."""
        try:
            self._idle.get_nowait()
        except Empty:
            self._threads.append(thread := Thread(target=self._serve, daemon=True))
            thread.start()
        self._calls.put((prompt, result_queue := SimpleQueue()))
        return result_queue

    def close(self) -> None:
        """Signal each thread to exit once its current call finishes."""
        for _ in self._threads:
            self._calls.put(None)

    def _serve(self) -> None:
        for prompt, result_queue in iter(self._calls.get, None):
            try:
                result = self._client(prompt), None
            except Exception as error:
                result = None, error
            self._idle.put(None)
            result_queue.put(result)


def _call_with_timeout(
    timeout: float, callers: _Callers, acquire_token: Callable[[], None], prompt: str
) -> str:
    def consume_tokens_until_done() -> None:
        while True:
            try:
                result_queue.get(timeout=timeout)
                return
            except Empty:
                acquire_token()

    acquire_token()
    result_queue = callers.start(prompt)
    try:
        response, error = result_queue.get(timeout=timeout)
    except Empty:
        Thread(target=consume_tokens_until_done, daemon=True).start()
        raise TimeoutError from None
    if error is not None:
        raise error
    return response


def risk_level(response: Column | str) -> Column:
    """Extract the first whole-word match of low, moderate or high, defaulting to ``Unknown``."""
    levels = {level.lower(): level for level in RISK_LEVELS}
    level_pattern = rf"(?:\A|\P{{L}})({'|'.join(levels)})(?!\p{{L}})"
    first_match = F.regexp_extract(lower_case(response), level_pattern, 1)
    return F.coalesce(recode(first_match, levels), F.lit(UNKNOWN_LEVEL))


def count_by_risk_level(responses: DataFrame) -> DataFrame:
    """Count responses per risk level, including levels with a count of zero."""
    levels = responses.select(risk_level("response").alias("level"))
    level_names = [*RISK_LEVELS, UNKNOWN_LEVEL]
    counts = levels.agg(
        *(F.count_if(F.col("level") == name).alias(name) for name in level_names)
    )
    return counts.unpivot([], level_names, "risk_level", "patients")
