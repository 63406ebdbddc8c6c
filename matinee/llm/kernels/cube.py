"""Flight and landing phases of the cube method (Deville and Tillé, 2004), balanced on unit count and total size."""

from __future__ import annotations

import numpy as np

MAX_LANDING_UNITS = 12

_ROUNDING_TOLERANCE = 1e-9
_FLIGHT_WINDOW_SIZE = 24
_MAX_FLIGHTS = 12


def is_fractional(chances: np.ndarray) -> np.ndarray:
    return (chances > 0) & (chances < 1)


def fly(
    chances: np.ndarray,
    sizes: np.ndarray,
    random: np.random.Generator,
    by_count: bool = True,
) -> np.ndarray:
    """Run the flight phase until at most ``MAX_LANDING_UNITS`` inclusion probabilities are still fractional.

    ``sizes`` must be sorted in ascending order. Each step moves to the boundary of the cube along a direction that
    preserves the expected count and total size. The sign of the step is randomized so that every unit's expected
    inclusion probability is unchanged. If ``by_count`` is false, only the total size is balanced.
    """
    chances, undecided = chances.copy(), np.flatnonzero(is_fractional(chances))
    while len(undecided) > MAX_LANDING_UNITS:
        window = (
            undecided
            if len(undecided) <= 2 * _FLIGHT_WINDOW_SIZE
            else np.concatenate(
                [undecided[:_FLIGHT_WINDOW_SIZE], undecided[-_FLIGHT_WINDOW_SIZE:]]
            )
        )
        probs = chances[window]
        direction = _null_space_direction(sizes[window], by_count)
        upper_ratios = direction / (1 - probs)
        lower_ratios = direction / probs
        forward_step = 1 / max(upper_ratios.max(), -lower_ratios.min())
        backward_step = 1 / max(lower_ratios.max(), -upper_ratios.min())
        probs += direction * (
            forward_step
            if random.random() * (forward_step + backward_step) < backward_step
            else -backward_step
        )
        chances[window] = np.where(
            np.abs(probs - 0.5) > 0.5 - _ROUNDING_TOLERANCE, np.rint(probs), probs
        )
        undecided = undecided[is_fractional(chances[undecided])]
    return chances


def run_landing_phase(
    chances: np.ndarray,
    sizes: np.ndarray,
    random: np.random.Generator,
    by_count: bool = True,
) -> np.ndarray:
    """Round the remaining probabilities to minimize the size error. With ``by_count``, keep the count error below 2."""
    chances, undecided = chances.copy(), np.flatnonzero(is_fractional(chances))
    roundings = (
        random.permutation(1 << len(undecided))[:, None] >> np.arange(len(undecided))
        & 1
    )
    errors = roundings - chances[undecided]
    count_error = np.abs(errors.sum(axis=1)).round(6)
    size_error = np.abs(errors @ sizes[undecided]).round(6)
    chances[undecided] = roundings[
        np.lexsort([count_error, size_error, by_count & (count_error >= 2)])[0]
    ]
    return chances


def draw(
    chances: np.ndarray, sizes: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Draw a balanced sample by running both phases, retrying if the error in total size is too large.

    Large errors occur when the flight phase leaves a very large unit undecided. Such a unit may be larger than many
    others combined, so later attempts drop the constraint on unit count.
    """
    samples, size_errors = [], []
    while (
        not samples
        or len(samples) < _MAX_FLIGHTS
        and size_errors[-1] > sizes.mean() / 2 + _ROUNDING_TOLERANCE
    ):
        by_count = len(samples) < _MAX_FLIGHTS // 2
        samples.append(
            run_landing_phase(
                fly(chances, sizes, random, by_count), sizes, random, by_count
            )
        )
        size_errors.append(abs((samples[-1] - chances) @ sizes))
    return samples[np.argmin(size_errors)]


def _null_space_direction(sizes: np.ndarray, by_count: bool) -> np.ndarray:
    """Project the largest unit's basis vector onto the null space of the balancing constraints.

    Pivoting on the largest unit keeps large units out of the landing phase. If the other units cannot offset any
    change in its probability, the second largest is used instead.
    """
    count_projection = by_count / len(sizes)
    centered = sizes - by_count * sizes.mean()
    squared_norm = centered @ centered or 1.0
    pivot = (
        -1
        if count_projection + centered[-1] ** 2 / squared_norm < 1 - _ROUNDING_TOLERANCE
        else -2
    )
    direction = -count_projection - centered * (centered[pivot] / squared_norm)
    direction[pivot] += 1
    return direction
