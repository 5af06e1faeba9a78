"""Reference SQL of the jobs, for checking results with an independent engine.

Each ``sql/<job>.sql`` states in plain SQL (DuckDB dialect, tables as views
under their names) what the job of the same name returns.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of job ``name``."""
    return resources.files("candleworks.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("candleworks.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
