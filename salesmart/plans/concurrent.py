"""Running independent Spark actions at the same time.

Actions submitted from several driver threads run as concurrent jobs in
one application, so small independent writes (the eight landed tables, the
four dimension appends) overlap instead of queueing behind each other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_together(actions: Sequence[Callable[[], T]], max_workers: int = 8) -> list[T]:
    """Run every action, wait for all of them, then raise the first failure if any.

    Waiting for all before raising means no action is left running in the
    background when the caller handles the error.
    """
    if not actions:
        return []
    with ThreadPoolExecutor(max_workers=min(max_workers, len(actions))) as pool:
        futures = [pool.submit(action) for action in actions]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]
    return [f.result() for f in futures]
