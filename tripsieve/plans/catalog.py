"""Registry of predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripsieve.plans.fitting import queries as fitting
from tripsieve.plans.intake import queries as intake
from tripsieve.plans.lake import queries as lake
from tripsieve.plans.models import queries as models
from tripsieve.plans.monitoring import queries as monitoring
from tripsieve.plans.streams import queries as streams

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (intake, fitting, models, lake, monitoring, streams)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
