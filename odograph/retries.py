"""Retry logic for transient failures, such as a lost connection."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetryPolicy:
    """Retry up to ``times`` times, ``delay_s`` seconds apart, then propagate the exception."""

    times: int
    delay_s: float

    def run(self, operation: Callable[[], None]) -> None:
        for attempt in range(1, self.times + 1):
            try:
                operation()
                return
            except Exception:
                log.warning(
                    "retry %d of %d in %s s",
                    attempt,
                    self.times,
                    self.delay_s,
                    exc_info=True,
                )
                time.sleep(self.delay_s)
        operation()
