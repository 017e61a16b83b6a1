"""Poisson regression on the cells of a single segment, run inside a Spark task.

A segment has at most one cell per period and cohort, and one parameter per age, period and cohort level, so the
cost depends only on the number of months: fourteen years give about 500 parameters.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

NO_EVENTS = "no events"
NO_BASE_EVENTS = "no events in the base month"
NOT_FINITE = "no finite fit"
NOT_UNIQUE = "no unique fit"

LEVEL_SCHEMA = pa.schema(
    {
        "effect": pa.string(),
        "position": pa.int32(),
        "coefficient": pa.float64(),
        "variance": pa.float64(),
        "drift_covariance": pa.float64(),
    }
)
FIT_SCHEMA = pa.schema(
    {
        "failure": pa.string(),
        "n_cells": pa.int32(),
        "resid_df": pa.int32(),
        "deviance": pa.float64(),
        "log_drift": pa.float64(),
        "drift_variance": pa.float64(),
        "base_period": pa.int32(),
        "base_cohort": pa.int32(),
    }
)

_EFFECTS = ("age", "period", "cohort")

# A segment's cells as arrays keyed by column name, sorted by cohort.
_Cells = dict[str, np.ndarray]

# A fit with a finite optimum converges in about ten iterations.
_MAX_ITERATIONS = 100
_STEP_TOLERANCE = 1e-7
_MAX_CONDITION = 1e14


@dataclass(frozen=True)
class _Design:
    """A sparse design matrix: cell ``i`` holds ``values[i, t]`` in column ``columns[i, t]`` for each term ``t``."""

    columns: np.ndarray
    values: np.ndarray
    effect: np.ndarray
    position: np.ndarray

    @classmethod
    def of(cls, cells: _Cells, terms: Sequence[str]) -> "_Design":
        """Build the design matrix, with one column per level of each effect and a single column for the drift."""
        columns, values, effect, position = [], [], [], []
        for term in terms:
            is_drift = term == "drift"
            levels, column = np.unique(
                np.zeros_like(cells["period"]) if is_drift else cells[term],
                return_inverse=True,
            )
            columns.append(column + len(effect))
            values.append(
                cells["period"] - cells["period"].mean()
                if is_drift
                else np.ones(len(column))
            )
            effect += [term] * len(levels)
            position += list(levels)
        return cls(
            np.column_stack(columns),
            np.column_stack(values),
            np.array(effect),
            np.array(position),
        )

    def predictor(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the linear predictor ``X @ coefficients``, which is each cell's log rate."""
        return (self.values * coefficients[self.columns]).sum(axis=1)

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Return ``X.T @ weights``."""
        return np.bincount(
            self.columns.ravel(),
            (self.values * weights[:, None]).ravel(),
            len(self.effect),
        )

    def cross_products(self, weights: np.ndarray) -> np.ndarray:
        """Return ``X.T @ diag(weights) @ X``."""
        n_params = len(self.effect)
        flat_indices = self.columns[:, :, None] * n_params + self.columns[:, None, :]
        products = (
            self.values[:, :, None] * self.values[:, None, :] * weights[:, None, None]
        )
        return np.bincount(
            flat_indices.ravel(), products.ravel(), n_params * n_params
        ).reshape(n_params, n_params)

    @cached_property
    def aliased(self) -> np.ndarray:
        """A basis of the null space: each column is a change in coefficients that affects no fitted value."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.cross_products(np.ones(len(self.columns)))
        )
        return eigenvectors[:, eigenvalues < 1e-12 * eigenvalues[-1]]

    def line(self, effect: str) -> tuple[np.ndarray, np.ndarray]:
        """Return weights that map coefficients to an effect's least-squares mean and slope, weighting cells equally."""
        cell_counts = np.bincount(self.columns.ravel()) * (self.effect == effect)
        centred = self.position - np.average(self.position, weights=cell_counts)
        return cell_counts / cell_counts.sum(), cell_counts * centred / (
            cell_counts @ centred**2
        )


def fit_segment(
    table: pa.Table, terms: Sequence[str], base_period: int | None
) -> pa.Table:
    """Fit ``terms`` to cells of ``age, period, cohort, events, exposure``; return one row per level.

    The maximum-likelihood estimate for a level without events is minus infinity, so its cells are excluded and
    its estimates are null. A segment that can't be fitted still returns its rows, with the reason in ``failure``.
    """
    table = table.sort_by([("cohort", "ascending"), ("period", "ascending")])
    cells = {name: table[name].to_numpy() for name in (*_EFFECTS, "events", "exposure")}
    has_events = cells["events"] > 0
    fit_mask = np.logical_and.reduce(
        [np.isin(cells[effect], cells[effect][has_events]) for effect in _EFFECTS]
    )
    summary, estimates = _fit(
        {name: values[fit_mask] for name, values in cells.items()}, terms, base_period
    )
    levels = [
        (effect, int(position))
        for effect in _EFFECTS
        for position in np.unique(cells[effect])
    ]
    rows = [
        dict(zip(LEVEL_SCHEMA.names, level + estimates.get(level, ()))) | summary
        for level in levels
    ]
    return pa.Table.from_pylist(rows, pa.unify_schemas([LEVEL_SCHEMA, FIT_SCHEMA]))


def _fit(
    cells: _Cells, terms: Sequence[str], base_period: int | None
) -> tuple[dict, dict]:
    """Return the fit summary (``FIT_SCHEMA``) and the estimates (``LEVEL_SCHEMA``) keyed by ``(effect, position)``."""
    events = cells["events"]
    exposure = cells["exposure"]
    if base_period is not None and base_period not in cells["period"]:
        return {"failure": NO_BASE_EVENTS}, {}
    if not len(events):
        return {"failure": NO_EVENTS}, {}

    design = _Design.of(cells, terms)
    optimum = _maximise_likelihood(design, events, exposure)
    if optimum is None:
        return {"failure": NOT_FINITE}, {}

    coefficients, covariance = optimum
    expected = exposure * np.exp(design.predictor(coefficients))
    log_ratio = np.log(events / expected, out=np.zeros_like(expected), where=events > 0)
    rank_deficiency = design.aliased.shape[1]
    summary = {
        "n_cells": len(events),
        "resid_df": len(events) - len(coefficients) + rank_deficiency,
        "deviance": 2 * (events * log_ratio - (events - expected)).sum(),
    }
    if terms[-1] == "drift" and not rank_deficiency:
        return (
            summary
            | {"log_drift": coefficients[-1], "drift_variance": covariance[-1, -1]},
            {},
        )
    if tuple(terms) != _EFFECTS:
        return summary, {}
    # Two intercepts and one slope are inherently unidentifiable. Any further rank deficiency comes from the data.
    if rank_deficiency != 3 or not (
        np.ptp(cells["period"]) and np.ptp(cells["cohort"])
    ):
        return summary | {"failure": NOT_UNIQUE}, {}
    trend, estimates = _apply_identifiability_constraints(
        cells,
        design,
        coefficients,
        covariance,
        base_period or int(cells["period"].min()),
    )
    return summary | trend, estimates


def _apply_identifiability_constraints(
    cells: _Cells,
    design: _Design,
    coefficients: np.ndarray,
    covariance: np.ndarray,
    base_period: int,
) -> tuple[dict, dict]:
    """Project along the null space so that the base period effect and the cohort effects' mean and slope are 0.

    The remaining slope of the period effects is the drift.
    """
    is_base = (design.effect == "period") & (design.position == base_period)
    constraints = np.vstack([is_base, *design.line("cohort")])
    projection = np.eye(len(coefficients)) - design.aliased @ np.linalg.solve(
        constraints @ design.aliased, constraints
    )
    projection[is_base] = 0
    coefficients = projection @ coefficients
    covariance = projection @ covariance @ projection.T

    _, drift_weights = design.line("period")
    past_median = 2 * cells["events"].cumsum() > cells["events"].sum()
    trend = {
        "log_drift": drift_weights @ coefficients,
        "drift_variance": drift_weights @ covariance @ drift_weights,
        "base_period": base_period,
        "base_cohort": int(cells["cohort"][past_median][0]),
    }
    levels = zip(design.effect.tolist(), design.position.tolist())
    return trend, dict(
        zip(
            levels, zip(coefficients, covariance.diagonal(), covariance @ drift_weights)
        )
    )


def _maximise_likelihood(
    design: _Design, events: np.ndarray, exposure: np.ndarray
) -> tuple[np.ndarray, np.ndarray] | None:
    """Estimate the coefficients and their covariance by Newton's method; return ``None`` if no finite maximum exists.

    That happens under separation: the fitted rate of some zero-event cells can approach 0 without affecting the
    other cells. The steps then never shrink, or do so only once the information matrix has become singular.
    """
    coefficients = np.log(events.sum() / exposure.sum()) * (design.effect == "age")
    # Scale each parameter by its own events, so that rounding error from large levels doesn't swamp rare ones.
    scale = np.sqrt(design.cross_products(events).diagonal())
    scale[scale == 0] = 1
    scale_matrix = np.outer(scale, scale)
    # Make the information matrix invertible. The added term acts only in the null space, so no fitted value changes.
    null_basis, _ = np.linalg.qr(design.aliased * scale[:, None])
    null_projection = null_basis @ null_basis.T
    for _ in range(_MAX_ITERATIONS):
        expected = exposure * np.exp(design.predictor(coefficients))
        information = design.cross_products(expected) / scale_matrix + null_projection
        try:
            step = (
                np.linalg.solve(information, design.totals(events - expected) / scale)
                / scale
            )
        except np.linalg.LinAlgError:
            return None
        log_rate_change = design.predictor(step)
        # Damp the step: the likelihood is guaranteed to increase if no log rate increases by more than 1.
        coefficients = coefficients + step / max(1.0, log_rate_change.max())
        if np.abs(log_rate_change).max() < _STEP_TOLERANCE:
            inverse = np.linalg.inv(information)
            well_conditioned = (
                np.linalg.norm(information, 1) * np.linalg.norm(inverse, 1)
                < _MAX_CONDITION
            )
            return (coefficients, inverse / scale_matrix) if well_conditioned else None
    return None
