"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rimeforge.queries import (
    audits,
    books,
    build,
    criticism,
    entries,
    lookups,
    maintenance,
    sounds,
    spellers,
    steps,
    views,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    build,
    views,
    audits,
    maintenance,
    books,
    lookups,
    entries,
    sounds,
    spellers,
    criticism,
    steps,
)

# Every public function defined in a topic module is registered as a query.
QUERIES: dict[str, Query] = {
    name: member
    for module in TOPICS
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
