"""Registry of all queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stockgap.audits import queries as audits
from stockgap.jobs import queries as jobs
from stockgap.models import queries as models
from stockgap.plans import queries as plans
from stockgap.reports import queries as reports
from stockgap.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (jobs, plans, reports, audits, streaming, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
