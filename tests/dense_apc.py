"""A brute-force reference implementation of the age-period-cohort fit.

It is independent of the library's method: the constraints are built into a dense design matrix, and the fit uses
textbook iteratively reweighted least squares.
"""

import numpy as np
import pandas as pd

Z_95 = 1.959963984540054
JANUARY_2008 = 2008 * 12


def add_axis_indices(cells):
    """Add integer age, period and cohort indices."""
    month = pd.to_datetime(cells.month).dt
    cohort = pd.to_datetime(cells.cohort).dt
    return cells.assign(
        age=cells.mob,
        period=month.year * 12 + month.month - 1,
        cohort=cohort.year * 12 + cohort.month - 1,
    )


def filter_levels_with_events(cells):
    """Return the indexed cells whose age, period and cohort levels all have events."""
    totals = [
        cells.groupby(axis).events.transform("sum")
        for axis in ("age", "period", "cohort")
    ]
    return cells[(totals[0] > 0) & (totals[1] > 0) & (totals[2] > 0)]


def one_hot_encode(values):
    return (np.asarray(values)[:, None] == np.unique(values)).astype(float)


def poisson(design, cells):
    """Fit a Poisson GLM. Return coefficients, covariance and fitted events, or ``None`` if it doesn't converge."""
    events = cells.events.to_numpy(float)
    offset = np.log(cells.exposure.to_numpy(float))
    fitted = events + 0.1 * np.exp(offset)
    for _ in range(40):
        working_response = np.log(fitted) - offset + (events - fitted) / fitted
        covariance = np.linalg.pinv(
            design.T @ (design * fitted[:, None]), rcond=1e-13, hermitian=True
        )
        coefficients = covariance @ design.T @ (fitted * working_response)
        previous = fitted
        fitted = np.exp(design @ coefficients + offset)
        if (fitted / np.exp(offset)).min() < 1e-10:
            return None
        if np.abs(np.log(fitted / previous)).max() < 1e-8:
            return coefficients, covariance, fitted
    return None


def estimate_effects(cells, trend_in="cohort", base_period=JANUARY_2008):
    """Return ``(effect, level, estimate, lo, up)`` for every level, with nulls where there is no estimate."""
    cells = add_axis_indices(cells)
    estimates = _compute_estimates(
        filter_levels_with_events(cells), trend_in, base_period
    )
    rows = [
        (
            effect,
            idx if effect == "age" else idx // 12 * 100 + idx % 12 + 1,
            *estimates.get((effect, idx), [np.nan] * 3),
        )
        for effect in ("age", "period", "cohort")
        for idx in np.unique(cells[effect])
    ]
    return pd.DataFrame(rows, columns=["effect", "level", "estimate", "lo", "up"])


def _compute_estimates(cells, trend_in, base_period):
    if base_period not in set(cells.period):
        return {}
    bases = constrained_bases(cells, trend_in, base_period)
    design = np.hstack(
        [one_hot_encode(cells[effect]) @ basis for effect, basis in bases.items()]
    )
    if (
        np.linalg.matrix_rank(design) < design.shape[1]
        or (fit := poisson(design, cells)) is None
    ):
        return {}
    coefficients, covariance, _ = fit
    estimates, start = {}, 0
    for effect, basis in bases.items():
        block = slice(start, start := start + basis.shape[1])
        log_effect = basis @ coefficients[block]
        margin = Z_95 * np.sqrt(
            np.abs(np.diag(basis @ covariance[block, block] @ basis.T))
        )
        bounds = np.exp([log_effect, log_effect - margin, log_effect + margin]).T * (
            100 if effect == "age" else 1
        )
        estimates |= {
            (effect, idx): values
            for idx, values in zip(np.unique(cells[effect]), bounds)
        }
    return estimates


def constrained_bases(cells, trend_in, base_period):
    """Return a basis matrix per effect, whose columns span the level values that satisfy its constraints."""
    cumulative_share = (
        cells.groupby("cohort").events.sum().cumsum() / cells.events.sum()
    )
    median_cohort = cumulative_share.index[cumulative_share > 0.5][0]
    period_at_base = (np.unique(cells.period) == base_period).astype(float)
    _, period_slope = line_weights(cells.period, base_period)
    cohort_at_median, cohort_slope = line_weights(cells.cohort, median_cohort)
    if trend_in == "cohort":
        constraints = {
            "period": [period_at_base, period_slope],
            "cohort": [cohort_at_median],
        }
    else:
        constraints = {
            "period": [period_at_base],
            "cohort": [cohort_at_median, cohort_slope],
        }
    null_spaces = {
        effect: np.linalg.svd(np.array(rows))[2][len(rows) :].T
        for effect, rows in constraints.items()
    }
    return {"age": np.eye(cells.age.nunique()), **null_spaces}


def line_weights(axis, origin):
    """Return weights that map level values to their regression line's intercept at ``origin`` and its slope."""
    design = np.column_stack([np.ones(len(axis)), axis - origin])
    return np.linalg.pinv(design) @ one_hot_encode(axis)
