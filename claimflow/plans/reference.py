"""Reference SQL kept beside the queries it states.

A query function ``f`` of module ``m`` may have ``sql/<f>.sql`` next to
``m``: plain SQL over the tables, registered as views under their names,
that states what the query returns. Tests run both and compare.
"""

from __future__ import annotations

import os
from collections.abc import Callable


def sql_path(fn: Callable) -> str:
    import importlib
    module = importlib.import_module(fn.__module__)
    return os.path.join(os.path.dirname(module.__file__), "sql", f"{fn.__name__}.sql")


def reference_sql(fn: Callable) -> str | None:
    """The reference SQL text for a query function, or None."""
    path = sql_path(fn)
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as f:
        return f.read()


def functions_with_sql(module) -> dict[str, Callable]:
    """Query functions of ``module`` that have reference SQL."""
    folder = os.path.join(os.path.dirname(module.__file__), "sql")
    names = sorted(n[:-4] for n in os.listdir(folder) if n.endswith(".sql"))
    return {n: getattr(module, n) for n in names if hasattr(module, n)}
