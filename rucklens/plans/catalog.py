"""Registry of all named queries, used by the CLI and by tests that cover each query."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rucklens.plans.dashboard import queries as dashboard
from rucklens.plans.feed import queries as feed
from rucklens.plans.live import queries as live
from rucklens.plans.marts import queries as marts
from rucklens.plans.models import queries as models
from rucklens.plans.monitoring import queries as monitoring
from rucklens.plans.performance import queries as performance
from rucklens.plans.possessions import queries as possessions
from rucklens.plans.quality import queries as quality
from rucklens.plans.store import queries as store

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    store,
    feed,
    marts,
    dashboard,
    performance,
    possessions,
    quality,
    monitoring,
    models,
    live,
)

#: Every public function defined in a ``queries`` module, keyed by name.
QUERIES: dict[str, Query] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
