"""Reference implementations of the jobs in plain DuckDB SQL.

The queries favour obvious correctness over speed, and the tests compare job output against them.
They read the input tables as views with the same names. Columns with arbitrary values, such as new
surrogate keys, are omitted.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_DEFINITIONS = Path(__file__).with_name("shared_definitions.sql")


def has_plain_sql(job: Callable) -> bool:
    """Check whether a job has a reference query that specifies its exact output."""
    return _get_sql_path(job).exists()


def load_plain_sql(job: Callable) -> str:
    """Load a job's reference query and the shared definitions as one self-contained statement."""
    statement = _get_sql_path(job).read_text(encoding="utf-8")
    return f"{_SHARED_DEFINITIONS.read_text(encoding='utf-8')}\nSELECT * FROM (\n{statement})"


def _get_sql_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).with_name("sql") / f"{job.__name__}.sql"
