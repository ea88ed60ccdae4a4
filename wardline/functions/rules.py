"""Ordered recode rules held as data and compiled to ``Column`` expressions.

A rule set is a list of stages. Each stage is a list of ``(target, kind,
pattern)`` rules: ``kind`` is ``"="`` for an exact match or ``"~"`` for a
case-sensitive, unanchored regular expression. Within a stage the first
matching rule wins; unmatched values (and nulls) pass through unchanged, and
each stage's result feeds the next.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions.text import as_col

Rule = tuple[str | None, str, str]
Stage = list[Rule]


def rules(target: str | None, *patterns: str) -> list[Rule]:
    """Rules sending each pattern to ``target``; ``=x`` exact, ``~x`` regex."""
    out = []
    for p in patterns:
        kind, text = p[0], p[1:]
        if kind not in "=~":
            raise ValueError(f"pattern must start with = or ~: {p!r}")
        out.append((target, kind, text))
    return out


def stage_expr(c: Column, stage: Stage) -> Column:
    """One stage as a ``when`` chain: first match wins, otherwise unchanged."""
    out = None
    for target, kind, pattern in stage:
        cond = (c == F.lit(pattern)) if kind == "=" else c.rlike(pattern)
        value = F.lit(target).cast("string")
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return c if out is None else out.otherwise(c)


def matches_any(c: Column, stages: list[Stage]) -> Column:
    """Whether any rule of any stage matches the value as it stands."""
    exact = sorted({pattern for stage in stages for _, kind, pattern in stage if kind == "="})
    patterns = sorted({pattern for stage in stages for _, kind, pattern in stage if kind == "~"})
    return c.isin(exact) | F.exists(F.array(*map(F.lit, patterns)), lambda pattern: F.regexp(c, pattern))


def apply_stages(df, column: str, stages: list[Stage], out: str):
    """Add ``out``: ``column`` passed through all stages, one projection each.

    A single nested expression would reference each stage once per rule of
    the next and grow exponentially, so every stage is its own projection
    (Catalyst keeps non-trivial projections apart when inlining would repeat
    them). Apply it to a table of distinct terms and cut the lineage before
    filtering on the result (see ``wardline.operators.dictionary``).
    """
    df = df.withColumn(out, as_col(column))
    for stage in stages:
        df = df.withColumn(out, stage_expr(F.col(out), stage))
    return df


def with_word_boundaries(stages: list[Stage], only: Collection[str] | None = None) -> list[Stage]:
    """The same stages with pattern rules, or ``only`` the given ones, matching whole words.

    Unanchored patterns also match inside longer words (``ACE`` inside
    ``REPLACEMENT``, ``HIV`` inside ``SHIVERING``); this variant requires the
    match to have no letter or digit directly before or after it. Exact rules are
    unchanged.
    """
    edge = r"[\p{L}\p{N}]"
    return [[(t, k, f"(?<!{edge})(?:{p})(?!{edge})" if k == "~" and (only is None or p in only) else p)
             for t, k, p in stage] for stage in stages]
