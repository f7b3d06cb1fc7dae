"""Job plans, one subpackage per business area.

Each job exists twice: as a pure function from DataFrames to a DataFrame, and as
a function of ``(spark, base_dir)`` that reads the tables under ``base_dir``
and returns the lazy result. Where a job's result can be stated in SQL, the SQL
sits beside the code in a ``.sql`` file named for what it computes.
"""

from __future__ import annotations

import os


def sql_text(package_file: str, name: str) -> str:
    """The text of ``<name>.sql`` stored beside a plan module."""
    with open(os.path.join(os.path.dirname(package_file), f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
