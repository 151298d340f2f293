"""Registry of queries by name, built from the public functions of each package's `queries` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from footfall.ingest import queries as ingest
from footfall.models import queries as models
from footfall.plans import queries as plans
from footfall.prediction import queries as prediction
from footfall.quality import queries as quality
from footfall.reports import queries as reports
from footfall.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (ingest, models, plans, quality, reports, streaming, prediction)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_query_description(name: str) -> str:
    return inspect.getdoc(QUERIES[name]).splitlines()[0]


def accepts_parameter(name: str, parameter: str) -> bool:
    return parameter in inspect.signature(QUERIES[name]).parameters
