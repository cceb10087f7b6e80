"""Job registry, built from every public function in the job packages that takes ``(spark, source)``."""

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from revpulse import models, plans, streaming

Job = Callable[..., DataFrame]


def _discover_jobs(package: ModuleType) -> Iterator[Job]:
    for module_info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
        for name, member in vars(import_module(module_info.name)).items():
            is_own_func = (
                inspect.isfunction(member) and member.__module__ == module_info.name
            )
            if (
                is_own_func
                and not name.startswith("_")
                and inspect.getfullargspec(member).args == ["spark", "source"]
            ):
                yield member


JOBS: dict[str, Job] = {
    job.__name__: job
    for package in (plans, streaming, models)
    for job in _discover_jobs(package)
}
