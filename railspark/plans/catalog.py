"""Discovery of the jobs that carry result SQL."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

import railspark.plans as plans_pkg


def jobs_with_sql() -> dict[str, tuple[Callable, str]]:
    """``{job name: (job function, result SQL)}`` over all plan modules."""
    found = {}
    for info in pkgutil.iter_modules(plans_pkg.__path__):
        module = importlib.import_module(f"{plans_pkg.__name__}.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if fn.__module__ == module.__name__ and isinstance(sql, str):
                found[name] = (fn, sql)
    return found
