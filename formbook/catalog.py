"""Job discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from formbook import plans, streaming


def jobs() -> dict[str, Callable]:
    return {
        name: job
        for module in iter_job_modules()
        for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``module`` whose first parameter is ``spark``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def iter_job_modules() -> Iterator[ModuleType]:
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(package.__path__):
            yield importlib.import_module(f"{package.__name__}.{module_info.name}")
