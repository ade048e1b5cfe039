"""Run a task's client calls in a child process, so that hung calls can be terminated.

A thread blocked in a client cannot be interrupted, but killing its process stops it and closes its connections.
Async clients do not need this: their calls are cancelled on timeout and the process keeps running.
"""

from __future__ import annotations

import asyncio
import inspect
import mmap
import multiprocessing
import os
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import UTC, datetime, timedelta
from typing import Any, NamedTuple

from pyspark import cloudpickle

_NUMBER_BYTES = 8
_READ_BYTES = 1024 * 1024
_PULSE_S, _STALLED_S = 0.2, 2.0


class CallOutcome(NamedTuple):
    """The outcome of a request: its response and/or error, duration in seconds and start time."""

    answer: Any
    error: BaseException | None
    elapsed_s: float | None
    asked_at: datetime

    @classmethod
    def since(
        cls, start_time: float, response: Any, error: BaseException | None
    ) -> CallOutcome:
        """Build the outcome of a call that began at the monotonic ``start_time`` and ends now."""
        elapsed_s = time.monotonic() - start_time
        return cls(
            response, error, elapsed_s, datetime.now(UTC) - timedelta(seconds=elapsed_s)
        )


class CallSpec(NamedTuple):
    """A batch of ``requests`` and the callbacks that process them.

    ``ask`` calls the client for one request, and ``record`` converts the outcome to a picklable result.
    ``has_failed`` returns whether a result counts towards its lane's consecutive failure limit.
    """

    requests: Sequence[dict]
    ask: Callable[[dict], Any]
    record: Callable[[dict, CallOutcome], Any]
    timeout_s: float
    has_failed: Callable[[Any], bool] = lambda result: False


class WorkerProcess:
    """A task's handle to one child process. The forked child inherits the requests, so only their indices are sent."""

    def __init__(self, spec: CallSpec) -> None:
        (request_fd, self._orders), (self._reports, result_fd) = os.pipe(), os.pipe()
        # Keep the event loop heartbeat and call start times in shared memory; in the pipe they would queue behind results.
        self._pulse = _allocate_shared_times(1)
        self._started = _allocate_shared_times(len(spec.requests))
        self._process = multiprocessing.get_context("fork").Process(
            target=self._serve, args=(spec, request_fd, result_fd)
        )
        self._process.start()
        os.close(request_fd)
        os.close(result_fd)
        self._unread = bytearray()
        self._unanswered: set[int] = set()
        self.last_ordered = self.last_heard = time.monotonic()
        self.has_died = False

    def fileno(self) -> int:
        """Return the file descriptor to poll for results."""
        return self._reports

    @property
    def open(self) -> dict[int, float | None]:
        """The start time of each pending request by index, or None if its call has not started."""
        return {index: self._started[index] or None for index in self._unanswered}

    @property
    def is_stalled(self) -> bool:
        """Whether a call is starving the others by holding the GIL or blocking the event loop."""
        return 0 < self._pulse[0] < time.monotonic() - _STALLED_S

    def order(self, index: int) -> None:
        """Submit the request at ``index`` to the child process."""
        self._unanswered.add(index)
        self.last_ordered = time.monotonic()
        with suppress(BrokenPipeError):
            os.write(self._orders, index.to_bytes(_NUMBER_BYTES))

    def results(self) -> Iterator[tuple[int, Any]]:
        """Read from the result pipe and yield ``(index, result)`` for each complete message."""
        self._unread += (chunk := os.read(self._reports, _READ_BYTES))
        self.last_heard, self.has_died = time.monotonic(), not chunk
        while len(self._unread) >= _NUMBER_BYTES:
            message_end = _NUMBER_BYTES + int.from_bytes(self._unread[:_NUMBER_BYTES])
            if len(self._unread) < message_end:
                break
            index, result = cloudpickle.loads(self._unread[_NUMBER_BYTES:message_end])
            del self._unread[:message_end]
            self._unanswered.remove(index)
            yield index, result

    def end(self) -> list[tuple[int, Any]]:
        """Kill the process and its in-flight calls, wait for it to exit and return any results left in the pipe."""
        self._process.kill()
        self._process.join()
        os.set_blocking(self._reports, False)
        remaining_results = []
        with suppress(BlockingIOError):
            while not self.has_died:
                remaining_results += self.results()
        os.close(self._orders)
        os.close(self._reports)
        self._process.close()
        return remaining_results

    def _serve(self, spec: CallSpec, request_fd: int, result_fd: int) -> None:
        """Run the child's main loop until the request pipe closes, which also happens if the task is killed."""
        os.close(self._orders)
        os.close(self._reports)
        loop = asyncio.new_event_loop()
        write_lock = threading.Lock()
        result_pipe = open(result_fd, "wb")

        def update_heartbeat() -> None:
            self._pulse[0] = time.monotonic()
            loop.call_later(_PULSE_S, update_heartbeat)

        def send_result(index: int, result: Any) -> None:
            message = cloudpickle.dumps((index, result))
            with write_lock:
                result_pipe.write(len(message).to_bytes(_NUMBER_BYTES) + message)
                result_pipe.flush()

        def handle_request(index: int) -> None:
            self._started[index] = start_time = time.monotonic()
            request = spec.requests[index]
            outcome = _execute_call(spec, request, start_time, loop)
            try:
                send_result(index, spec.record(request, outcome))
            except Exception as error:
                failure = outcome._replace(
                    answer=None, error=ValueError(f"unusable answer: {error!a}")
                )
                send_result(index, spec.record(request, failure))

        update_heartbeat()
        threading.Thread(target=loop.run_forever, daemon=True).start()
        # The parent task limits the number of in-flight calls, so the pool can start threads on demand.
        thread_pool = ThreadPoolExecutor(len(spec.requests))
        with open(request_fd, "rb") as request_pipe:
            while index_bytes := request_pipe.read(_NUMBER_BYTES):
                thread_pool.submit(handle_request, int.from_bytes(index_bytes))
        os._exit(0)


def _allocate_shared_times(count: int) -> memoryview:
    """Allocate ``count`` zeroed timestamps in memory shared between a parent and its forked child."""
    return memoryview(mmap.mmap(-1, 8 * count)).cast("d")


def _execute_call(
    spec: CallSpec, request: dict, start_time: float, loop: asyncio.AbstractEventLoop
) -> CallOutcome:
    """Execute one client call. A response or error that arrives after the deadline is recorded as a timeout."""
    try:
        response, failure = spec.ask(request), None
        if inspect.isawaitable(response):
            response = asyncio.run_coroutine_threadsafe(
                asyncio.wait_for(response, spec.timeout_s), loop
            ).result()
    except BaseException as error:
        response, failure = getattr(error, "partial_answer", None), error
    outcome = CallOutcome.since(start_time, response, failure)
    return (
        outcome
        if outcome.elapsed_s <= spec.timeout_s
        else outcome._replace(answer=None, error=TimeoutError())
    )
