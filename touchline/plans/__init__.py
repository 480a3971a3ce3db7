"""Reports: each a function of input DataFrames returning a lazy result DataFrame.

Reference SQL for a report, where one exists, lies beside its module as ``<report>.sql``
(DuckDB dialect, over views named like the input tables) and is read with
:func:`reference_sql`.  Tests run both and compare.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    """Text of the reference SQL of report ``name``."""
    with open(os.path.join(_HERE, "sql", f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    """Reports that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(os.path.join(_HERE, "sql")) if f.endswith(".sql"))
