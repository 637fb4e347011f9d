"""All named queries. Each is a function of a session and the root of a warehouse."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.audit import queries as audit
from ledgerloom.graph import queries as graph
from ledgerloom.learning import queries as learning
from ledgerloom.ledger import queries as ledger
from ledgerloom.plans import queries as plans
from ledgerloom.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (ledger, graph, audit, plans, streaming, learning)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
