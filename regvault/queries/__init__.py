"""Built-in queries. Each takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` is a folder of tables or a `Tables` instance. Queries that write also accept an
`output_dir`, which defaults to scratch space.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable


def get_standalone_queries() -> dict[str, Callable]:
    """Return the queries that require only `spark` and `data_dir`, keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(__path__, f"{__name__}."):
        for name, member in inspect.getmembers(importlib.import_module(module.name)):
            if inspect.isfunction(member) and member.__module__ == module.name:
                parameters = inspect.signature(member).parameters.values()
                if [p.name for p in parameters if p.default is p.empty] == [
                    "spark",
                    "data_dir",
                ]:
                    queries[name] = member
    return queries
