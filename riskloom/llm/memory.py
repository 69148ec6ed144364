"""Reduce the memory footprint of reused Python workers between tasks."""

import ctypes
import sys

import pyarrow as pa


def release_memory() -> None:
    """Return freed memory to the operating system.

    Arrow and NumPy each cache freed memory for their own reuse. Without this call, a worker would retain
    the peak allocation of both across all of its tasks.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
