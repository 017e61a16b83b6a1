"""Reference implementations of the jobs in DuckDB SQL, with one directory per job module.

The queries are written for clarity, not speed, and share no code with the jobs; the tests compare their results.
A query may select from an input table or reference another query by its file name. The age-period-cohort model
can't be fitted in SQL, so queries that depend on it select from ``apc_effects`` or
``portfolio_apc_effects``, which the caller must supply as tables.
"""

import re
from importlib.resources import files

_STATEMENTS = {
    path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
    for folder in files(__name__).iterdir()
    if folder.is_dir()
    for path in folder.iterdir()
    if path.name.endswith(".sql")
}


def build_standalone_sql(name: str) -> str:
    """Return the named query with its dependencies included as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_STATEMENTS[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        source
        for source in re.findall(r"\b(?:FROM|JOIN) (\w+)", _STATEMENTS[name])
        if source in _STATEMENTS
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    dep
                    for source in direct_deps
                    for dep in _resolve_dependencies(source)
                ),
                name,
            ]
        )
    )
