"""Discovery of built-in jobs by name for the CLI."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from wakeline import plans


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    modules = (
        import_module(f"{plans.__name__}.{module.name}")
        for module in iter_modules(plans.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
