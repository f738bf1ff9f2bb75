"""Registry of named queries. Each takes a session and a table directory and returns a DataFrame.

Queries that persist files also take ``store``, the directory to write them to. It defaults to a
new directory in the shared workspace.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from starsift.analytics import queries as analytics
from starsift.deliveries import queries as deliveries
from starsift.maintenance import queries as maintenance
from starsift.models import queries as models
from starsift.plans import queries as plans
from starsift.quality import queries as quality
from starsift.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        plans,
        quality,
        deliveries,
        analytics,
        maintenance,
        streaming,
        models,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
