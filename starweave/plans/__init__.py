"""Jobs: operators and models wired from the input tables to published output.

Every job is a function of a session and the folder of the input tables, and returns its main result
as a DataFrame. Jobs that also write files take an `out_dir`; see `starweave.sources.releases`.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def read_reference_sql(job: Callable) -> str | None:
    """The job's result stated independently in DuckDB SQL, where SQL can state it.

    The statements lie beside the jobs, as `<job>.sql`, and the tests compare the two.
    """
    statement = resources.files(job.__module__) / f"{job.__name__}.sql"
    return statement.read_text() if statement.is_file() else None
