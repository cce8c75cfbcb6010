"""Predefined queries over a dataset directory, each a function of ``(spark, data_dir)``.

A plan only connects tables to operators and jobs. Plans that write output use a new directory
under ``spark.checkpoint.dir`` and read the result back, so the dataset is never modified.

Most plans have a ``.sql`` file of the same name in their package. It is a reference implementation
in DuckDB SQL, written for clarity rather than scale, that the tests compare the plan against.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

_PLANS_DIR = Path(__file__).parent


def discover_plans() -> dict[str, Plan]:
    """Return the public functions defined in all subpackages, keyed by name."""
    module_infos = pkgutil.iter_modules(__path__, prefix=f"{__name__}.")
    modules = [importlib.import_module(info.name) for info in module_infos]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_plan_sql(plan: Plan) -> str | None:
    """Return the plan's DuckDB reference query, or ``None`` if it has no ``.sql`` file."""
    path = Path(inspect.getfile(plan)).with_name(f"{plan.__name__}.sql")
    return (
        with_shared_relations(path.read_text(encoding="utf-8"))
        if path.exists()
        else None
    )


def with_shared_relations(query: str) -> str:
    """Prepend the CTEs in ``shared_relations.sql`` to ``query`` and expand ``$change_pct``."""
    shared_ctes = (_PLANS_DIR / "shared_relations.sql").read_text(encoding="utf-8")
    change_pct = (_PLANS_DIR / "change_pct.sql").read_text(encoding="utf-8")
    template = Template(f"WITH\n{shared_ctes}SELECT * FROM (\n{query})")
    return template.safe_substitute(change_pct=f"(\n{change_pct})")
