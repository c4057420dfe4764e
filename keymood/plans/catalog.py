"""Registry of predefined jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from keymood.plans import (
    application,
    counters,
    enrichment,
    ingest,
    keywords,
    modelling,
    predictions,
    reports,
    serving,
    sketches,
    steps,
    text,
)

_MODULES = (
    ingest,
    text,
    enrichment,
    keywords,
    counters,
    serving,
    reports,
    sketches,
    modelling,
    predictions,
    application,
    steps,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
