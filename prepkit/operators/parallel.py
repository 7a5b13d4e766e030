"""Running independent Spark jobs concurrently from driver threads.

Fitting several small models (folds, classifier types) one after another leaves most of the
cluster idle while each waits on its own short jobs. Submitting them from separate threads
lets the scheduler interleave their tasks, as MLlib's cross-validator does with its
``parallelism`` setting. Results keep the order of the inputs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")
R = TypeVar("R")


def run_parallel(task: Callable[[T], R], items: Iterable[T], parallelism: int = 1) -> list[R]:
    """``[task(item) for item in items]``, with up to ``parallelism`` tasks running at once."""
    items = list(items)
    if parallelism <= 1 or len(items) <= 1:
        return [task(item) for item in items]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(items))) as pool:
        return list(pool.map(task, items))
