"""Job-wide request rate limiting that requires no coordination between tasks."""

import math
import time
from threading import Lock


class TokenBucket:
    """Rate limiter for one task's share of the job-wide request rate.

    Tokens are issued at fixed wall-clock intervals and assigned to tasks round-robin. Unclaimed tokens expire,
    so neither a high task count nor task restarts can build up a burst. Clock skew can cause tasks to send
    requests simultaneously, but never raises the mean rate.
    """

    def __init__(self, requests_per_second: float, task_index: int, tasks: int):
        self._rate = requests_per_second
        self._task = task_index
        self._tasks = tasks
        self._last, self._lock = 0, Lock()

    def take(self) -> None:
        """Reserve this task's next unclaimed token and block until it is available. Thread-safe."""
        with self._lock:
            earliest_token = max(math.ceil(time.time() * self._rate), self._last + 1)
            token = self._last = (
                earliest_token + (self._task - earliest_token) % self._tasks
            )
        time.sleep(max(token / self._rate - time.time(), 0))
