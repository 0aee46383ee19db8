"""Cache that a Python worker keeps between tasks.

Spark reuses its workers, so vocabularies and word caches can be shared by tasks of the same step.
The cache is cleared for each new step to keep memory from accumulating over a pipeline.
"""

import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from typing import TypeVar

import pyarrow as pa

Built = TypeVar("Built")

_worker_cache: dict[object, object] = {}


def once_per_step(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize a function until the worker starts a different step."""

    @wraps(build)
    def wrapper(*args: object, **kwargs: object) -> Built:
        key = (build, args, *kwargs.items())
        if key not in _worker_cache:
            _worker_cache[key] = build(*args, **kwargs)
        return _worker_cache[key]

    return wrapper


@contextmanager
def working_on(step: object) -> Iterator[None]:
    """Wrap a task: clear the cache if ``step`` changed, and release unused Arrow memory on exit."""
    if _worker_cache.get("step") != step:
        _worker_cache.clear()
        _worker_cache["step"] = step
        gc.collect()
    try:
        yield
    finally:
        pa.default_memory_pool().release_unused()
