"""DuckDB SQL that states what some queries return, used to check the Spark jobs.

Each ``<query>.sql`` file here is a standalone query over the tables
registered as views under their names.  ``message_decoding.sql`` is the
shared decoding of the click messages; files that start with
``-- uses decoding`` get its CTEs ``decoded`` and ``accepted`` prepended.
"""

from __future__ import annotations

from importlib import resources

_PREFIX_MARK = "-- uses decoding"
_PREFIX_FILE = "message_decoding"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def oracle(name: str) -> str:
    """The complete SQL of one query's oracle."""
    body = _read(name)
    if body.startswith(_PREFIX_MARK):
        ctes = "\n".join(line for line in _read(_PREFIX_FILE).splitlines()
                          if not line.startswith("--")).strip()
        body = body[len(_PREFIX_MARK):].lstrip()
        if body.upper().startswith("WITH "):
            return f"WITH {ctes},\n{body[5:]}"
        return f"WITH {ctes}\n{body}"
    return body


def oracle_queries() -> dict[str, str]:
    """All query oracles by query name."""
    names = sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                   if p.name.endswith(".sql") and p.name != f"{_PREFIX_FILE}.sql")
    return {name: oracle(name) for name in names}
