"""Query discovery and lookup by name."""

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = ("streaming", "batch", "audits", "reports", "models")


@cache
def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function whose parameters begin with ``spark, data_dir``."""
    registry = {}
    for package in (import_module(f"tillhouse.{name}") for name in _PACKAGES):
        for info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(info.name), inspect.isfunction
            ):
                leading_params = list(inspect.signature(function).parameters)[:2]
                if leading_params == ["spark", "data_dir"] and not name.startswith("_"):
                    registry.setdefault(name, function)
    return registry
