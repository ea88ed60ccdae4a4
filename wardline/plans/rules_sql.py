"""Reference SQL (DuckDB) for the rule stages: each stage as a CASE chain per row.

Used to state what the term dictionaries return without the Spark
dictionary path: DuckDB evaluates every rule on every distinct term.
"""

from __future__ import annotations

from wardline.functions.rules import Stage


def _quote(text: str | None) -> str:
    return "NULL" if text is None else "'" + text.replace("'", "''") + "'"


def stage_case(col: str, stage: Stage) -> str:
    """One stage as a SQL CASE chain over ``col``."""
    arms = []
    for target, kind, pattern in stage:
        cond = (f"{col} = {_quote(pattern)}" if kind == "="
                else f"regexp_matches({col}, {_quote(pattern)})")
        arms.append(f"WHEN {cond} THEN {_quote(target)}")
    return f"CASE {' '.join(arms)} ELSE {col} END"


def stages_ctes(source: str, col: str, stages: list[Stage]) -> tuple[str, str]:
    """CTEs applying ``stages`` to ``col`` of ``source``; returns (ctes, last name)."""
    ctes = []
    prev = source
    for i, stage in enumerate(stages):
        name = f"stage{i + 1}"
        ctes.append(f"{name} AS (SELECT * REPLACE ({stage_case(col, stage)} AS {col}) FROM {prev})")
        prev = name
    return ",\n".join(ctes), prev


def slug_sql(col: str, replace_dash: bool) -> str:
    """The slug steps as nested SQL string functions."""
    out = f"lower(strip_accents({col}))"
    out = f"regexp_replace({out}, '\\s*\\([^)]*\\)', '', 'g')"
    out = f"replace({out}, ' - ', '_')"
    if replace_dash:
        out = f"replace({out}, '-', '_')"
    out = f"regexp_replace({out}, '/| / ', '_', 'g')"
    return f"replace({out}, ' ', '_')"
