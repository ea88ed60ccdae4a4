"""Odds ratios of death per comorbidity, adjusted for age and sex by logistic regression.

One model per comorbidity, all fitted side by side: each Newton step is one
aggregate over the weighted rows, of which only a score and an information
matrix per comorbidity reach the driver.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.session import materialise

TERMS = ("intercept", "comorbidity", "age", "male")
AGE_SCALE = 100.0
MAX_STEPS = 50
CLOSE_ENOUGH = 1e-10
RESULT_SCHEMA = ("variable string, n_subjects bigint, n_deaths bigint, odds_ratio double, "
                 "ci_low double, ci_high double")


def has_finite_maximum(corners: np.ndarray) -> bool:
    """Whether the likelihood has one finite maximum.

    ``corners`` holds the terms of dead subjects and the negated terms of the
    others. There is none if some direction keeps every product with them at
    zero or above: it separates the dead from the living, or changes nothing.
    If such directions exist, one of them is orthogonal to three independent
    corners, so trying all triples settles it.
    """
    if len(corners) < 4 or np.linalg.matrix_rank(corners, tol=1e-10) < 4:
        return False
    triples = corners[np.array(list(combinations(range(len(corners)), 3)))]
    minor = lambda column: np.linalg.det(np.delete(triples, column, axis=2)) * (-1) ** column
    directions = np.stack([minor(column) for column in range(4)], axis=1)
    length = np.linalg.norm(directions, axis=1)
    directions = directions[length > 1e-12] / length[length > 1e-12, None]
    sides = directions @ corners.T
    return not (np.all(sides >= -1e-10, axis=1) | np.all(sides <= 1e-10, axis=1)).any()


def _corners(cells: DataFrame) -> dict[str, np.ndarray]:
    """Per variable the youngest and oldest of each outcome, answer and sex: at most 16 rows decide separation."""
    found = cells.groupBy("variable", "died", "comorbidity", "male").agg(F.min("age"), F.max("age")).collect()
    rows: dict[str, list] = {}
    for variable, died, comorbidity, male, *ages in found:
        sign = 1 if died else -1
        rows.setdefault(variable, []).extend([sign, sign * comorbidity, sign * age, sign * male] for age in set(ages))
    return {variable: np.array(points) for variable, points in rows.items()}


def _evaluate(cells: DataFrame, coefficients: dict[str, np.ndarray]) -> dict[str, tuple]:
    """Log-likelihood, score and information matrix per variable at the given coefficients."""
    known = F.create_map(*[x for variable, b in coefficients.items()
                           for x in (F.lit(variable), F.array(*map(F.lit, b.tolist())))])
    x = [F.lit(1.0), F.col("comorbidity"), F.col("age"), F.col("male")]
    b = F.element_at(known, F.col("variable"))
    predictor = sum((x[i] * b[i] for i in range(1, 4)), b[0])
    rows = cells.where(F.col("variable").isin(list(coefficients))).withColumn("eta", predictor)
    rows = rows.withColumn("risk", 1 / (1 + F.exp(-F.col("eta"))))
    softplus = F.greatest("eta", F.lit(0.0)) + F.log1p(F.exp(-F.abs("eta")))
    likelihood = F.sum(F.col("n") * (F.col("died") * F.col("eta") - softplus))
    score = [F.sum(F.col("n") * (F.col("died") - F.col("risk")) * x[i]) for i in range(4)]
    weight = F.col("n") * F.col("risk") * (1 - F.col("risk"))
    information = [F.sum(weight * x[i] * x[j]) for i in range(4) for j in range(4)]
    sums = rows.groupBy("variable").agg(likelihood, F.array(*score), F.array(*information)).collect()
    return {variable: (value, np.array(s), np.array(m).reshape(4, 4)) for variable, value, s, m in sums}


def fit(cells: DataFrame, variables: list[str]) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Maximum-likelihood coefficients and their covariance per variable; steps that overshoot are halved."""
    fitted = {}
    best = {variable: (-np.inf, np.zeros(4)) for variable in variables}
    trial = {variable: np.zeros(4) for variable in variables}
    for _ in range(MAX_STEPS):
        if not trial:
            break
        for variable, (value, score, information) in _evaluate(cells, trial).items():
            reached, at = best[variable]
            if value < reached - 1e-9 * abs(reached):
                trial[variable] = (at + trial[variable]) / 2
                continue
            covariance = np.linalg.inv(information)
            step = covariance @ score
            best[variable] = (value, trial[variable])
            if np.abs(step).max() < CLOSE_ENOUGH * (1 + np.abs(trial[variable]).max()):
                fitted[variable] = (trial.pop(variable), covariance)
            else:
                trial[variable] = trial[variable] + step
    if trial:
        raise ArithmeticError(f"no maximum found within {MAX_STEPS} steps for {sorted(trial)}")
    return fitted


def comorbidity_death_odds(flags: DataFrame, names: list[str], spine: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Adjusted odds ratio of death with its 95% interval for each comorbidity in ``names``.

    Uses subjects who died or were discharged, with known age and sex and an
    answer for the comorbidity. The ratio is null without a unique finite
    maximum, for example when nobody with the comorbidity died.
    """
    people = (spine.where(F.col("sex").isNotNull() & F.col("age").isNotNull())
              .join(outcomes.where(F.col("outcome").isin("death", "discharge")), "usubjid")
              .select("usubjid", (F.col("outcome") == "death").cast("int").alias("died"),
                      (F.col("age") / AGE_SCALE).alias("age"), (F.col("sex") == "Male").cast("int").alias("male")))
    cells = materialise(flags.where(F.col("value").isNotNull()).join(people, "usubjid")
                        .groupBy("variable", F.col("value").cast("int").alias("comorbidity"), "age", "male", "died")
                        .agg(F.count(F.lit(1)).alias("n")), "comorbidity_cells")
    totals = {variable: counts for variable, *counts in cells.groupBy("variable").agg(
        F.sum("n"), F.sum(F.col("n") * F.col("died"))).collect()}
    fitted = fit(cells, [variable for variable, points in _corners(cells).items() if has_finite_maximum(points)])
    rows = []
    for variable in names:
        ratio = (None, None, None)
        if variable in fitted:
            b, error = fitted[variable][0][1], np.sqrt(fitted[variable][1][1, 1])
            ratio = tuple(float(np.exp(b + z * error)) for z in (0, -1.96, 1.96))
        rows.append((variable, *totals.get(variable, (0, 0)), *ratio))
    return flags.sparkSession.createDataFrame(rows, RESULT_SCHEMA)
