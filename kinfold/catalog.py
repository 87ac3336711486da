"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from kinfold import plans, streaming


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions taking ``(spark, input_dir, ...)``, except readers."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                first_params = list(inspect.signature(function).parameters)[:2]
                if first_params == ["spark", "input_dir"] and not name.startswith(
                    ("_", "read_")
                ):
                    jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))
