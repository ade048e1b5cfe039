"""Run a task's requests concurrently, with concurrency limits and timeouts."""

from __future__ import annotations

import math
import time
from collections.abc import Iterator
from multiprocessing.connection import wait
from typing import Any

from linksieve.collection.caller import WorkerProcess, CallSpec, CallOutcome
from linksieve.collection.lanes import LaneScheduler

# How long a call may still report its result after its deadline, and how long a worker may take to start a call.
_GRACE_PERIOD_S = 0.25
_STARTUP_TIMEOUT_S = 30.0
_POLL_INTERVAL_S = 0.05


def execute_requests(
    call_spec: CallSpec,
    in_flight: int,
    pause_s: float = 0.0,
    give_up_after: int | None = None,
) -> Iterator[tuple[dict, Any]]:
    """Yield each request with its result, running at most ``in_flight`` calls at once and at most one per ``lane``.

    A call holds its slot and lane until it actually stops running. Once a call times out, its worker receives no new
    requests and is terminated as soon as its other calls have finished or timed out too. As a result, no call runs much
    longer than twice its timeout, is aborted because another call timed out, or outlives this iterator.

    If a client crashes or hangs its worker, each of that worker's in-flight calls is retried in an isolated process,
    and only a call that crashes or hangs again is recorded as failed.

    ``pause_s`` and ``give_up_after`` are passed to :class:`LaneScheduler`. Abandoned requests yield no result.
    """
    pool = _WorkerPool(
        call_spec, LaneScheduler(call_spec.requests, pause_s, give_up_after), in_flight
    )
    try:
        while pool.fill():
            yield from pool.finished()
    finally:
        for worker in pool.callers:
            worker.end()


class _WorkerPool:
    """A task's worker processes. New calls go to the current worker; calls suspected of breaking one are isolated."""

    def __init__(
        self, call_spec: CallSpec, scheduler: LaneScheduler, in_flight: int
    ) -> None:
        self._calls = call_spec
        self._lanes = scheduler
        self._in_flight = in_flight
        self._suspects: set[int] = set()
        self._current: WorkerProcess | None = None
        self.callers: list[WorkerProcess] = []

    def fill(self) -> bool:
        """Dispatch requests from idle lanes to the free slots and return whether any work remains."""
        if (
            self._current
            and min(self._deadlines(self._current), default=math.inf) < time.monotonic()
        ):
            self._current = None
        for request_index in self._lanes.take(self._in_flight):
            if request_index in self._suspects:
                self._start().order(request_index)
            else:
                self._current = self._current or self._start()
                self._current.order(request_index)
        return bool(self._lanes)

    def finished(self) -> list[tuple[dict, Any]]:
        """Poll the workers and return the completed requests with their results."""
        results, ready_workers = [], wait(self.callers, _POLL_INTERVAL_S)
        for worker in list(self.callers):
            if worker in ready_workers:
                results += worker.results()
            if worker.has_died or (
                worker not in ready_workers
                and self._last_deadline(worker) < time.monotonic()
            ):
                results += self._end(worker)
        for request_index, result in results:
            self._lanes.finish(request_index, self._calls.has_failed(result))
        return [
            (self._calls.requests[request_index], result)
            for request_index, result in results
        ]

    def _start(self) -> WorkerProcess:
        self.callers.append(WorkerProcess(self._calls))
        return self.callers[-1]

    def _deadlines(self, worker: WorkerProcess) -> list[float]:
        deadlines = [
            started_at + self._calls.timeout_s + _GRACE_PERIOD_S
            for started_at in worker.open.values()
            if started_at is not None
        ]
        return deadlines or [worker.last_ordered + _STARTUP_TIMEOUT_S] * bool(
            worker.open
        )

    def _last_deadline(self, worker: WorkerProcess) -> float:
        """Return the time at which to terminate a worker. One that just reported may still have unread results."""
        if deadlines := self._deadlines(worker):
            return max(*deadlines, worker.last_heard + _GRACE_PERIOD_S)
        return math.inf if worker is self._current else 0

    def _end(self, worker: WorkerProcess) -> list[tuple[int, Any]]:
        """Terminate a worker and requeue the calls that are not known to have caused the termination."""
        self.callers.remove(worker)
        self._current = None if worker is self._current else self._current
        is_broken = (
            worker.has_died or worker.is_stalled or not any(worker.open.values())
        )
        results, to_requeue = worker.end(), []
        for request_index, started_at in worker.open.items():
            is_timed_out = (
                started_at is not None
                and started_at + self._calls.timeout_s < time.monotonic()
            )
            if request_index not in self._suspects and (is_broken or not is_timed_out):
                to_requeue.append(request_index)
            elif started_at is None:
                raise RuntimeError("A process for making requests could not begin one")
            else:
                error = (
                    TimeoutError()
                    if is_timed_out
                    else RuntimeError("the client ended its process")
                )
                outcome = CallOutcome.since(started_at, None, error)
                results.append(
                    (
                        request_index,
                        self._calls.record(
                            self._calls.requests[request_index], outcome
                        ),
                    )
                )
        self._suspects.update(to_requeue if is_broken else ())
        for request_index in to_requeue:
            self._lanes.release(request_index)
        return results
