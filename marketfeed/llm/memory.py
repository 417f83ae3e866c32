"""Memory of the Python workers, which Spark keeps from one stage to the next."""

from __future__ import annotations

import ctypes
import gc

import pyarrow as pa


def give_back_memory() -> None:
    """Return to the system what this process has freed but still holds.

    Large arrays of one stage would else add to those of the next one that the same worker runs.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
    if trim:
        trim(0)
