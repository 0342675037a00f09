"""Registry of all jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ratewright import streaming
from ratewright.plans import (
    audits,
    billing,
    intake,
    maintenance,
    models,
    network,
    pricing,
    rate_cards,
    reporting,
    sellers,
)

JOB_MODULES = (
    billing,
    maintenance,
    intake,
    pricing,
    reporting,
    rate_cards,
    audits,
    network,
    sellers,
    models,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
