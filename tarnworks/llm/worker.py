"""Object caching and memory management for Python workers, which Spark reuses across tasks."""

import ctypes
import platform
import time
from collections.abc import Callable, Hashable
from functools import cache
from typing import TypeVar

import pyarrow as pa

# Cached objects idle for longer than this are evicted when a task starts.
IDLE_SECONDS = 30

Kept = TypeVar("Kept")

_worker_cache: dict[tuple[Callable, Hashable], tuple[object, float]] = {}


def kept(factory: Callable[[Hashable], Kept], argument: Hashable) -> Kept:
    """Return `factory(argument)`, cached across this worker's tasks until evicted as idle."""
    key = factory, argument
    value = _worker_cache[key][0] if key in _worker_cache else factory(argument)
    _worker_cache[key] = value, time.monotonic()
    return value


def begin_task() -> None:
    """Configure malloc, evict idle cache entries and release unused Arrow memory."""
    _configure_malloc()
    for key, (_, last_access) in list(_worker_cache.items()):
        if time.monotonic() - last_access > IDLE_SECONDS:
            del _worker_cache[key]
    pa.default_memory_pool().release_unused()


@cache
def _configure_malloc() -> None:
    """Tune glibc to retain freed buffers between slices, avoiding repeated page faults."""
    if platform.libc_ver()[0] == "glibc":
        trim_threshold, mmap_threshold = -1, -3
        ctypes.CDLL(None).mallopt(trim_threshold, 128 * 2**20)
        ctypes.CDLL(None).mallopt(mmap_threshold, 16 * 2**20)
