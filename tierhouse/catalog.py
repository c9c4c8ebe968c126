"""Registry of the library's named queries, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tierhouse.analytics import queries as analytics
from tierhouse.marts import queries as marts
from tierhouse.models import queries as models
from tierhouse.plans import queries as loads
from tierhouse.quality import queries as quality
from tierhouse.quality import single_checks
from tierhouse.recipes import cleansing, tables
from tierhouse.streaming import queries as streams
from tierhouse.upkeep import queries as upkeep

Query = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (
    loads,
    quality,
    single_checks,
    upkeep,
    marts,
    analytics,
    models,
    streams,
)
_MODULES = (*_JOB_MODULES, cleansing, tables)


def all_queries() -> dict[str, Query]:
    """Return the query modules' public functions by name. Each takes (spark, data_dir)."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
