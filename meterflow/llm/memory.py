"""Giving memory back in Python workers, which Spark keeps for later tasks beside those at work."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def release_memory() -> None:
    """Return what is freed, but still held by the allocators, to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def leaves_no_memory(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``work`` on a task's batches; once they are done, the worker keeps none of their memory."""

    @wraps(work)
    def done(batches: Iterator) -> Iterator:
        yield from work(batches)
        release_memory()

    return done
