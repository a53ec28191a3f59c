"""Registry of named queries. Each takes a SparkSession and a directory of input tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyweave.incremental import queries as incremental
from tallyweave.jobs import queries as jobs
from tallyweave.matching import queries as matching
from tallyweave.models import queries as models
from tallyweave.plans import queries as plans
from tallyweave.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (jobs, plans, matching, incremental, streaming, models)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
