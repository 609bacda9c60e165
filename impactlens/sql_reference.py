"""Reference SQL for the jobs, used to test them against an independent engine.

Each ``<job>.sql`` file beside the job's code states in plain SQL (DuckDB
dialect, over views named after the corpus tables) what the job returns.
The tests run both and compare. A few rule expressions shared by many
files are written once here and spliced in where a file says
``@NAME:column@`` (or ``@NAME@`` for the ML term list); their values come
from :mod:`impactlens.functions.rules`, the same tables the jobs use.
"""

from __future__ import annotations

import re
from pathlib import Path

from impactlens.functions import rules

_PACKAGE = Path(__file__).resolve().parent
_SQL_DIRS = [_PACKAGE / "operators", _PACKAGE / "plans"]
# Shared pieces included by other files with ``@QUERY:name@``; not jobs themselves.
_FRAGMENT_DIR = _PACKAGE / "plans" / "sql_fragments"


def _quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _publication_date(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({x} || '-01', '%Y-%m-%d') AS DATE) END)"
    )


def _lenient_date(x: str) -> str:
    t = f"trim({x})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({t} || '-01', '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}') "
        f"THEN CAST(try_strptime({t} || '-01-01', '%Y-%m-%d') AS DATE) END)"
    )


def _licence_rank(x: str) -> str:
    norm = f"replace(upper({x}), '-', ' ')"
    arms = []
    for rank, patterns in rules.LICENCE_RULES:
        cond = " OR ".join(f"{norm} LIKE '{p}'" for p in patterns)
        arms.append(f"WHEN {cond} THEN {rank}")
    return f"(CASE WHEN {x} IS NULL THEN NULL {' '.join(arms)} ELSE {rules.UNRECOGNISED_LICENCE} END)"


def _accessibility(x: str) -> str:
    arms = " ".join(f"WHEN {x} <= {hi} THEN {score}" for hi, score in rules.ACCESSIBILITY_BANDS)
    return f"(CASE {arms} END)"


def _status_group(x: str) -> str:
    arms = " ".join(f"WHEN {x} IN ({_quoted(m)}) THEN '{g}'" for g, m in rules.STATUS_GROUPS)
    return f"(CASE {arms} ELSE '{rules.UNKNOWN_STATUS}' END)"


def _jurisdiction(x: str) -> str:
    arms = " ".join(f"WHEN {x} = '{code}' THEN '{g}'" for code, g in rules.JURISDICTION_GROUPS)
    return f"(CASE {arms} ELSE '{rules.OTHER_JURISDICTION}' END)"


def _cpc_name(x: str) -> str:
    arms = " ".join(f"WHEN {x} = '{code}' THEN '{name}'" for code, name in rules.CPC_SECTIONS)
    return f"(CASE {arms} END)"


_MACROS = {
    "PUBLICATION_DATE": _publication_date,
    "LENIENT_DATE": _lenient_date,
    "LICENCE_RANK": _licence_rank,
    "ACCESSIBILITY": _accessibility,
    "STATUS_GROUP": _status_group,
    "JURISDICTION": _jurisdiction,
    "CPC_NAME": _cpc_name,
}


def _source(name: str) -> str | None:
    for d in [*_SQL_DIRS, _FRAGMENT_DIR]:
        path = d / f"{name}.sql"
        if path.exists():
            return path.read_text()
    return None


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def expand(sql: str) -> str:
    """Splice included queries and the shared rule expressions into ``sql``."""

    def include(m: re.Match) -> str:
        text = _source(m.group(1))
        if text is None:
            raise KeyError(f"no reference SQL named {m.group(1)}")
        return _strip_comments(text)

    while "@QUERY:" in sql:
        sql = re.sub(r"@QUERY:(\w+)@", include, sql)
    sql = sql.replace("@ML_TERMS@", _quoted(rules.ML_VOCABULARY))
    return re.sub(r"@(\w+):([\w.]+)@", lambda m: _MACROS[m.group(1)](m.group(2)), sql)


def reference_sql(name: str) -> str | None:
    """The expanded reference SQL of job ``name``, or None when it has none."""
    for d in _SQL_DIRS:
        path = d / f"{name}.sql"
        if path.exists():
            return expand(path.read_text())
    return None


def all_reference_sql() -> dict[str, str]:
    """Every job's reference SQL, by job name."""
    out = {}
    for d in _SQL_DIRS:
        for path in sorted(d.glob("*.sql")):
            out[path.stem] = expand(path.read_text())
    return out
