"""Discovery of the predefined jobs by name, for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from daypanel import plans

Job = Callable[..., DataFrame]


def _is_job(function: Job) -> bool:
    signature = inspect.signature(function, eval_str=True)
    required_params = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def jobs() -> dict[str, Job]:
    """Return this package's public ``(spark, data_dir) -> DataFrame`` functions, keyed by name."""
    modules = (
        import_module(m.name)
        for m in iter_modules(plans.__path__, f"{plans.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_") and _is_job(function)
    }


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def takes(job: Job, param_name: str) -> bool:
    """Return whether the job accepts the given parameter, such as ``output`` or ``sections``."""
    return param_name in inspect.signature(job).parameters
