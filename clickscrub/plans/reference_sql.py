"""Load the DuckDB reference SQL stored beside the plan modules.

Each ``<query>.sql`` file states, in plain SQL over the shop tables registered
as views, what the query of the same name returns with its default
parameters.  The test suite compares the Spark results with them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("clickscrub.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files("clickscrub.plans").iterdir()
        if p.name.endswith(".sql")
    )
