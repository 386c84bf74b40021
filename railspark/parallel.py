"""Submit independent Spark actions together.

Spark schedules jobs from several driver threads at once, so writes that do
not depend on each other (the tables of one import, the outputs of one
decision log) share the cluster instead of queueing one after another.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor


def run_all(actions: list[Callable[[], object]], max_workers: int = 4) -> list:
    """Run the actions concurrently; re-raise the first failure."""
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
