"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from topuplens import models, plans, streaming


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    jobs = {}
    for package in (streaming, plans, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the module's public functions whose first two parameters are `spark` and `data_dir`."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }


def _is_job(function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters)
    return parameters[:2] == ["spark", "data_dir"] and not function.__name__.startswith(
        "_"
    )
