"""Reference SQL (DuckDB dialect) stating what each exact query returns.

``prelude.sql`` defines the fact table, daily series, feature matrix and RFM
tables as common table expressions over the raw tables; each ``<query>.sql``
is the final SELECT of one query. ``reference_sql(name)`` joins the two. The
test suite runs these in DuckDB and compares them with the Spark results.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def query_names() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != "prelude.sql"
    )


def prelude() -> str:
    """The shared common table expressions; append one SELECT to make a statement."""
    return _read("prelude")


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    return _read("prelude") + "\n" + _read(name)


def oracle_queries() -> dict[str, str]:
    return {name: reference_sql(name) for name in query_names()}
