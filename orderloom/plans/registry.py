"""Registry of plans by name. Every public function in the modules below is a plan."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from orderloom.plans import (
    audits,
    envelopes,
    loadtests,
    outbox,
    payments,
    predictions,
    sales,
    topics,
    views,
)

Plan = Callable[..., DataFrame]

_MODULES = (
    outbox,
    envelopes,
    payments,
    audits,
    topics,
    views,
    loadtests,
    sales,
    predictions,
)

PLANS: dict[str, Plan] = {
    name: plan
    for module in _MODULES
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and name[0] != "_"
}
