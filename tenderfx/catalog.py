"""Registry of named queries and streaming jobs, used by the CLI and for discovery."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from tenderfx import plans, streaming
from tenderfx.streaming import rates, tenders
from tenderfx.streaming.live_conversion import start_live_conversion

Query = Callable[[SparkSession, str], DataFrame]

# Each entry starts a job from an ``Inputs`` instance, an output ``folder`` and any other options.
STREAM_JOBS = {
    "tender_files": lambda inputs, **options: tenders.ingest_deliveries(
        inputs.stream("tender_files"), inputs.legend, **options
    ),
    "value_by_country": lambda inputs, **options: tenders.maintain_country_value_stats(
        inputs.stream("tenders"), inputs.legend, inputs.rates, **options
    ),
    "rate_requests": lambda inputs, **options: tenders.request_missing_rates(
        inputs.stream("tenders"), inputs.rates, **options
    ),
    "release_dedup": lambda inputs, **options: tenders.deduplicate_releases(
        inputs.stream("tenders"), **options
    ),
    "weekly_arrivals": lambda inputs, **options: tenders.maintain_weekly_arrival_counts(
        inputs.stream("tenders"), **options
    ),
    "monthly_rates": lambda inputs, **options: rates.start_monthly_rates_stream(
        inputs.stream("fx_quotes"), inputs.ticker_map, **options
    ),
    "latest_rates": lambda inputs, **options: rates.start_latest_rates_stream(
        inputs.stream("fx_quotes"), inputs.ticker_map, **options
    ),
    "live_conversion": lambda inputs, **options: start_live_conversion(
        inputs.stream("tenders"),
        inputs.stream("fx_quotes"),
        inputs.ticker_map,
        **options,
    ),
}


def get_named_queries() -> dict[str, Query]:
    """Return the public functions of the tender ``queries`` and ``steps`` modules by name."""
    queries = {}
    walkers = (
        pkgutil.walk_packages(p.__path__, f"{p.__name__}.") for p in (plans, streaming)
    )
    for module_info in chain.from_iterable(walkers):
        if module_info.name.endswith((".queries", ".steps")):
            for name, member in vars(import_module(module_info.name)).items():
                is_local = (
                    inspect.isfunction(member) and member.__module__ == module_info.name
                )
                if is_local and not name.startswith("_"):
                    queries[name] = member
    return queries


def get_query_summary(query: Query) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).splitlines()[0]
