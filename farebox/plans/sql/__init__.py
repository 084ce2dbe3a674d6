"""Reference SQL (DuckDB dialect) stating what each job returns.

Each file is named for the job whose result it computes and reads the tables
as views under their table names (``hv_trips``, ``lake_files``, ...). Tests run
a job on Spark and the file on DuckDB over the same tables and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
