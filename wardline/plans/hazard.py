"""Daily risk of dying in hospital by a proportional-hazards model."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.session import materialise

COVARIATES = ("age", "male", "n_comorbidities")
MAX_STEPS = 40
CLOSE_ENOUGH = 1e-9
# Share of the information at the start below which the data no longer hold the model: it drifts to infinity.
LEAST_INFORMATION = 1e-6
RESULT_SCHEMA = "variable string, n_subjects long, n_deaths long, hazard_ratio double, ci_low double, ci_high double"


def _evaluate(cells: DataFrame, b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log partial likelihood, score and information at coefficients ``b``.

    Spark adds up the cells of each exit day. Who is at risk on a day is who
    leaves on it or later, so the sums of the risk sets are running totals from the last day
    back. There are as many rows as days on which somebody left.
    """
    size = len(b)
    x = [F.col(f"x{i}") for i in range(size)]
    eta = sum((x[i] * float(b[i]) for i in range(1, size)), x[0] * float(b[0]))
    risk = F.col("n") * F.exp(eta)
    days = cells.groupBy("day").agg(
        F.sum("died"), F.sum(F.col("died") * eta), F.array(*[F.sum(F.col("died") * v) for v in x]), F.sum(risk),
        F.array(*[F.sum(risk * v) for v in x]), F.array(*[F.sum(risk * u * v) for u in x for v in x])).collect()
    days.sort(key=lambda r: -r[0])
    _, died, died_eta, died_x, risks, risks_x, risks_xx = (np.array(c, float) for c in zip(*days))
    total, first, second = (np.cumsum(c, axis=0) for c in (risks, risks_x, risks_xx.reshape(-1, size, size)))
    mean = first / total[:, None]
    spread = second / total[:, None, None] - mean[:, :, None] * mean[:, None, :]
    return (float(died_eta.sum() - (died * np.log(total)).sum()), (died_x - died[:, None] * mean).sum(axis=0),
            (died[:, None, None] * spread).sum(axis=0))


def fit(cells: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients and covariance at the maximum of the partial likelihood; None without a unique finite one.

    ``cells`` holds counts ``n`` and ``died`` per ``day`` and covariates ``x0``, ``x1`` and so on, of
    mean zero and similar spread.
    """
    b, step, reached, least = np.zeros(size), np.zeros(size), -np.inf, None
    for _ in range(MAX_STEPS):
        value, score, information = _evaluate(cells, b + step)
        if value < reached - 1e-9 * abs(reached):
            step = step / 2
            continue
        b, reached = b + step, value
        smallest = np.linalg.eigvalsh(information)[0]
        least = LEAST_INFORMATION * np.trace(information) if least is None else least
        if smallest <= least:
            return None
        step = np.linalg.solve(information, score)
        if np.abs(step).max() < CLOSE_ENOUGH * (1 + np.abs(b).max()):
            return b, np.linalg.inv(information)
    return None


def death_hazard_model(spine: DataFrame, outcomes: DataFrame, history: DataFrame) -> DataFrame:
    """Hazard ratios of death with 95% intervals for age, male sex and the number of comorbidities.

    Patients are at risk up to their exit day; all who did not die are
    censored then. ``history`` has one row per subject and comorbidity. Ties follow Breslow.
    """
    counts = history.groupBy("usubjid").agg(F.count(F.lit(1)).alias("n_comorbidities"))
    people = (spine.where(F.col("age").isNotNull() & F.col("sex").isNotNull())
              .join(outcomes.where(F.col("dsstdy").isNotNull()), "usubjid").join(counts, "usubjid", "left")
              .select(F.col("dsstdy").alias("day"), F.col("outcome").eqNullSafe("death").cast("int").alias("dead"),
                      F.col("age").cast("double").alias("age"), (F.col("sex") == "Male").cast("double").alias("male"),
                      F.coalesce("n_comorbidities", F.lit(0)).cast("double").alias("n_comorbidities")))
    cells = materialise(people.groupBy("day", *COVARIATES).agg(
        F.count(F.lit(1)).alias("n"), F.sum("dead").alias("died")), "hazard_cells")
    moments = cells.agg(F.sum("n"), F.sum("died"), *[F.sum(F.col("n") * F.col(c)) for c in COVARIATES],
                        *[F.sum(F.col("n") * F.col(c) * F.col(c)) for c in COVARIATES]).first()
    subjects, deaths = moments[0] or 0, moments[1] or 0
    fitted, scale = None, np.ones(len(COVARIATES))
    if deaths:
        mean = np.array(moments[2:5]) / subjects
        scale = np.sqrt(np.maximum(np.array(moments[5:8]) / subjects - mean ** 2, 0))
        if (scale > 1e-9).all():
            scaled = cells.select("day", "n", "died", *[((F.col(c) - float(m)) / float(s)).alias(f"x{i}")
                                                        for i, (c, m, s) in enumerate(zip(COVARIATES, mean, scale))])
            fitted = fit(scaled, len(COVARIATES))
    rows = []
    for i, name in enumerate(COVARIATES):
        ratio = (None, None, None)
        if fitted:
            b, error = fitted[0][i] / scale[i], np.sqrt(fitted[1][i, i]) / scale[i]
            ratio = tuple(float(np.exp(b + z * error)) for z in (0, -1.96, 1.96))
        rows.append((name, subjects, deaths, *ratio))
    return spine.sparkSession.createDataFrame(rows, RESULT_SCHEMA)
