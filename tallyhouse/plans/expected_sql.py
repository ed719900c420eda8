"""Expected results, as SQL, of the jobs whose result plain SQL can state.

Each ``sql/<name>.sql`` file is a DuckDB query over the source tables
registered as views under their own names; the test-suite compares each job
with it. Where a job takes the run time by default, the SQL uses the same rule:
the latest extraction time of the purchases feed.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files("tallyhouse.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def sql_for(name: str) -> str:
    return (resources.files("tallyhouse.plans") / "sql" / f"{name}.sql").read_text("utf-8")
