"""Registry of runnable jobs for the CLI, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from crowdtone.plans import (
    daily_totals,
    estimates,
    feed,
    lexicons,
    models,
    networks,
    quality,
    ratings,
    reports,
    result_log,
    stages,
)
from crowdtone.streaming import activity, lexicon_refresh, results, routing, topics

JobRegistry = dict[str, Callable[..., DataFrame]]

_JOB_MODULES = (
    results,
    routing,
    topics,
    activity,
    lexicon_refresh,
    lexicons,
    ratings,
    feed,
    result_log,
    daily_totals,
    reports,
    networks,
    quality,
    estimates,
    models,
    stages,
)


def discover_jobs(*modules: ModuleType) -> JobRegistry:
    """Return the jobs in ``modules`` by name. A job is a function whose first parameters are ``(spark, data)``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data"]
    }


JOBS = discover_jobs(*_JOB_MODULES)
