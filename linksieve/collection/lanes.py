"""Per-server concurrency limits. A lane is a queue of requests to one server, executed sequentially by one task.

A server with n lanes never has more than n calls in flight across the cluster. Rate limiting and circuit breaking
are also applied per lane, so tasks do not need to coordinate.
"""

from __future__ import annotations

import time
from collections import defaultdict, deque
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


def assign_lane(server: Column | str, target: Column | str, num_lanes: int) -> Column:
    """Hash a target into one of its server's ``num_lanes`` lanes and return a server-specific lane id."""
    return F.xxhash64(server, F.pmod(F.xxhash64(target), F.lit(num_lanes)))


@dataclass(slots=True)
class _Lane:
    """A stack of request indices, whose top is in flight or next to run, and the consecutive failure count."""

    numbers: list[int] = field(default_factory=list)
    failures: int = 0


class LaneScheduler:
    """Schedules a task's requests across lanes. Truthy while any lane is waiting, busy or in cooldown.

    A lane cools down for ``pause_s`` after each request, including its last, so the rate limit holds across commits.
    After ``give_up_after`` consecutive failures, its remaining requests are skipped.
    """

    def __init__(
        self,
        requests: Sequence[dict],
        pause_s: float = 0.0,
        give_up_after: int | None = None,
    ) -> None:
        lanes = defaultdict(_Lane)
        for index, request in enumerate(requests):
            lanes[request["lane"]].numbers.append(index)
        self._pause_s = pause_s
        self._give_up_after = give_up_after
        # Lanes are popped from the end, so the longest start first.
        self._waiting = sorted(lanes.values(), key=lambda lane: len(lane.numbers))
        self._busy: dict[int, _Lane] = {}
        self._resting: deque[tuple[float, _Lane]] = deque()

    def __bool__(self) -> bool:
        return bool(self._waiting or self._busy or self._resting)

    def take(self, max_in_flight: int) -> list[int]:
        """Return the indices of the requests to start now, keeping at most ``max_in_flight`` in flight in total."""
        while self._resting and self._resting[0][0] <= time.monotonic():
            if (lane := self._resting.popleft()[1]).numbers:
                self._waiting.append(lane)
        scheduled_lanes = [
            self._waiting.pop()
            for _ in range(min(max_in_flight - len(self._busy), len(self._waiting)))
        ]
        self._busy |= {lane.numbers[-1]: lane for lane in scheduled_lanes}
        return [lane.numbers[-1] for lane in scheduled_lanes]

    def finish(self, index: int, has_failed: bool) -> None:
        """Mark a request as complete, update its lane's failure count and release the lane."""
        lane = self._busy[index]
        lane.numbers.pop()
        lane.failures = lane.failures + 1 if has_failed else 0
        if lane.failures == self._give_up_after:
            lane.numbers.clear()
        self.release(index)

    def release(self, index: int) -> None:
        """Release a request's lane into cooldown. An unfinished request will be rescheduled."""
        self._resting.append((time.monotonic() + self._pause_s, self._busy.pop(index)))
