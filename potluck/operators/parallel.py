"""Submit independent Spark jobs from several driver threads.

Fitting several models (variants, a sweep over k) issues many small jobs
one after another; submitted from a few threads, their tasks share the
cluster's cores instead of waiting in line.  Each model keeps its own seed
and input layout, so results do not depend on the order of execution.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")
R = TypeVar("R")

MAX_CONCURRENT_FITS = 4


def map_concurrently(fn: Callable[[T], R], items: Iterable[T], max_workers: int = MAX_CONCURRENT_FITS) -> list[R]:
    """`fn` applied to every item, at most `max_workers` at a time; results in item order."""
    items = list(items)
    if len(items) <= 1 or max_workers <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(items))) as pool:
        return list(pool.map(fn, items))
