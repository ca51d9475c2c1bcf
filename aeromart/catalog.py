"""Every query of the library by name.

A query is a function of a session and a folder of raw tables. Those that store something also take
an ``output`` folder; without one, what they store lasts only as long as the application.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "inputs",
    "ingest",
    "quality",
    "incremental",
    "reports",
    "trips",
    "network",
    "identity",
    "estimates",
    "models",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of each package's ``queries`` module."""
    modules = [import_module(f"aeromart.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
