"""Discovery of built-in queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def find_queries(
    package: str = "starclean.plans",
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions defined in the package's modules that are annotated to return a DataFrame."""
    modules = pkgutil.iter_modules(
        importlib.import_module(package).__path__, f"{package}."
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name
        and function.__annotations__.get("return") is DataFrame
        and not name.startswith("_")
    }
