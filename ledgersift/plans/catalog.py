"""Catalog of the built-in jobs, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgersift import plans


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover every public function in this package whose first two parameters are ``spark`` and ``data_dir``."""
    module_names = [
        info.name
        for info in pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    ]
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
