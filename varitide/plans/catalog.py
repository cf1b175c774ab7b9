"""Discovery and lookup of standing queries by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from varitide import plans


class StandingQuery(NamedTuple):
    run: Callable[..., DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]

    @property
    def writes(self) -> bool:
        return "output" in inspect.signature(self.run).parameters


def standing_queries() -> dict[str, StandingQuery]:
    """Discover public query functions whose first parameters are ``spark`` and ``data_dir``."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.name == "inputs":
            continue
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_definition = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_public_definition and list(inspect.signature(function).parameters)[
                :2
            ] == ["spark", "data_dir"]:
                queries[name] = StandingQuery(
                    function, getattr(module, f"{name.upper()}_SQL", None)
                )
    return queries
