"""Result SQL kept beside each query's code, as an independent statement of its result.

Each ``<query>.sql`` file is plain DuckDB SQL over the tables registered as
views under their own names; the test suite runs it and compares the result
with the Spark job's.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("voxtally.operators", "voxtally.sources", "voxtally.plans", "voxtally.streaming")


def result_sql(name: str) -> str:
    """The result SQL of query ``name``."""
    for package in _PACKAGES:
        candidate = resources.files(package).joinpath(f"{name}.sql")
        if candidate.is_file():
            return candidate.read_text(encoding="utf-8")
    raise KeyError(name)


def all_result_sql() -> dict[str, str]:
    """Every query that has result SQL, by name."""
    out = {}
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
