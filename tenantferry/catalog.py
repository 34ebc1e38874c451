"""Finding the ready-made queries, which take a session and a data folder, by name."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction, signature

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "audits",
    "sizing",
    "streaming",
    "operators",
    "functions",
    "sources",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of every package's ``queries`` module that take a data folder."""
    modules = [import_module(f"tenantferry.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and not name.startswith("_")
        and "data_dir" in signature(member).parameters
    }
