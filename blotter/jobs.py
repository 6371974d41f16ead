"""Discovery of built-in jobs. Each takes a session and a data directory and returns a DataFrame."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = (
    "cleaning",
    "plans",
    "offences",
    "reports",
    "spatial",
    "quality",
    "warehouse",
    "keystore",
    "streaming",
    "estimates",
    "models",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"blotter.{package}.queries") for package in PACKAGES
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }
