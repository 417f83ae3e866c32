"""Marks the functions of the plan modules that are runnable jobs."""

from __future__ import annotations

from typing import Callable, TypeVar

F = TypeVar("F", bound=Callable)


def job(fn: F) -> F:
    """Mark ``fn(spark, tables, **params)`` as a job the command line can run."""
    fn.is_job = True
    return fn
