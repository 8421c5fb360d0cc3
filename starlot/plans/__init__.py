"""Predefined jobs, each a function of `(spark, data_dir)` that returns a DataFrame.

`data_dir` holds the tables defined in `starlot.sources.inputs`. Jobs never modify them: all output
goes to a new workspace under `spark.checkpoint.dir`, so it is always safe to dry-run a load or
inspect its result. For persistent tables, pass your own location to the classes in
`starlot.warehouse`, using the jobs as examples.

Unless a job documents otherwise:

- Sales are deduplicated to their current version: the row with the latest `modified_at`, with ties
  broken by the highest `batch_no`. All stored fact rows are counted, including duplicates.
- A grain is one combination of the fact table's four keys, compared with null-safe equality.
- Strings are compared exactly and sorted by code point.
- Sums ignore nulls, and are null if there are no non-null values.

Where a job can be expressed in plain SQL, `<job>.sql` in the same package holds the equivalent
DuckDB query, and the tests check that both give the same result.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of each subpackage's `jobs` module, keyed by name."""
    modules = [
        import_module(f"{__name__}.{pkg.name}.jobs")
        for pkg in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_equivalent_sql(job: Job) -> str | None:
    """Return the job's equivalent SQL, if any, which queries views named after the input tables."""
    sql_file = (
        resources.files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
