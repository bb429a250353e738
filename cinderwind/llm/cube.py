"""The cube method of balanced sampling (Deville and Tille, "Efficient balanced sampling: the cube method").

Inclusion probabilities are randomly rounded to 0 or 1, preserving each one's expectation, while the sample's
unit count and total size both stay at their expected values.
"""

from __future__ import annotations

import numpy as np

LANDING_UNITS = 10

_JOINT_UNITS = 400
_EPSILON = 1e-9
# In the landing phase, one extra unit costs as much as missing the total size by this fraction of the mean size.
_UNIT_WEIGHT = 0.05
_MAX_PIVOTS = 500


def run_flight_phase(
    probabilities: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Run a random walk in the constraints' null space until at most ``LANDING_UNITS`` probabilities are fractional.

    Every step ends on a face of the cube, fixing a unit at 0 or 1. While many are undecided, triples of similar size
    are updated at once. After that, the largest moves first and the rest compensate, leaving small units for landing.
    """
    probabilities = _snap_to_bounds(probabilities.astype(float))
    undecided = np.argsort(-sizes, kind="stable")
    while (
        len(undecided := undecided[_is_fractional(probabilities[undecided])])
        > LANDING_UNITS
    ):
        if len(undecided) > _JOINT_UNITS:
            active = undecided[: len(undecided) // 3 * 3].reshape(-1, 3)
            direction = np.cross(np.ones(3), sizes[active])
            direction[~direction.any(axis=1)] = (1, -1, 0)
        else:
            active = undecided[None]
            direction = _joint_direction(probabilities[undecided], sizes[undecided])[
                None
            ]
        active_probs = probabilities[active]
        max_forward = _max_step_size(active_probs, direction)
        max_backward = _max_step_size(active_probs, -direction)
        step = np.where(
            rng.random(len(active)) * (max_forward + max_backward) < max_backward,
            max_forward,
            -max_backward,
        )
        probabilities[active] = _snap_to_bounds(
            active_probs + step[:, None] * direction
        )
    return probabilities


def run_landing_phase(
    probabilities: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Randomly round the remaining fractional probabilities, preserving expectations and minimizing imbalance."""
    probabilities = probabilities.copy()
    undecided = np.flatnonzero(_is_fractional(probabilities))
    if len(undecided):
        inclusion_probs = probabilities[undecided]
        weights = sizes[undecided] / max(sizes[undecided].mean(), 1)
        samples = (
            np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided)) & 1
        )
        deviations = samples - inclusion_probs
        imbalance = (deviations @ weights) ** 2 + (
            _UNIT_WEIGHT * deviations.sum(axis=1)
        ) ** 2
        support, sample_probs = _solve_min_cost_design(
            samples, inclusion_probs, imbalance
        )
        probabilities[undecided] = samples[rng.choice(support, p=sample_probs)]
    return probabilities


def _solve_min_cost_design(
    samples: np.ndarray, inclusion_probs: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the distribution over ``samples`` that matches ``inclusion_probs`` at minimum expected cost.

    Solves the linear program by the simplex method, starting from nested samples in descending probability order.
    Every intermediate basis is a feasible design, so the pivot limit, which guards against cycling, can only
    affect optimality.
    """
    constraints = np.column_stack([np.ones(len(samples)), samples])
    targets = np.append(1, inclusion_probs)
    basis = np.append(0, np.cumsum(1 << np.argsort(-inclusion_probs)))
    for _ in range(_MAX_PIVOTS):
        basis_inverse = np.linalg.inv(constraints[basis])
        gains = constraints @ (basis_inverse @ costs[basis]) - costs
        if gains.max() < _EPSILON:
            break
        sample_probs = targets @ basis_inverse
        pivot_column = constraints[gains.argmax()] @ basis_inverse
        candidates = np.flatnonzero(pivot_column > _EPSILON)
        basis[
            candidates[np.argmin(sample_probs[candidates] / pivot_column[candidates])]
        ] = gains.argmax()
    sample_probs = np.linalg.solve(constraints[basis].T, targets).clip(min=0)
    return basis, sample_probs / sample_probs.sum()


def _joint_direction(probabilities: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Project a step for the first unit onto the null space, using the last unit if the constraints fix the first."""
    weights = probabilities * (1 - probabilities)
    weights /= weights.sum()
    centred_sizes = sizes - sizes[-1] - weights @ (sizes - sizes[-1])
    size_correction = weights * centred_sizes / (weights @ centred_sizes**2 or 1)
    unit = -1 if sizes[0] > sizes[1] == sizes[-1] else 0
    direction = -weights - centred_sizes[unit] * size_correction
    direction[unit] += 1
    return direction


def _max_step_size(probabilities: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return each row's largest step along ``direction`` before a probability reaches 0 or 1."""
    distance = np.where(direction > 0, 1 - probabilities, probabilities)
    return np.divide(
        distance,
        np.abs(direction),
        out=np.full_like(probabilities, np.inf),
        where=direction != 0,
    ).min(axis=1)


def _snap_to_bounds(probabilities: np.ndarray) -> np.ndarray:
    rounded = np.round(probabilities)
    return np.where(np.abs(probabilities - rounded) < _EPSILON, rounded, probabilities)


def _is_fractional(probabilities: np.ndarray) -> np.ndarray:
    return (probabilities > 0) & (probabilities < 1)
