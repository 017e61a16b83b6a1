"""Critical values for two-sided confidence intervals."""

import math
from statistics import NormalDist


def normal_critical_value(confidence: float) -> float:
    """Return the two-sided standard normal critical value for the given confidence level."""
    return NormalDist().inv_cdf((1 + confidence) / 2)


def student_critical_value(confidence: float, degrees_of_freedom: int) -> float:
    """Return the two-sided Student's t critical value for the given confidence level, using bisection."""
    if not 0 < confidence < 1 or degrees_of_freedom < 1:
        raise ValueError(
            "an interval needs a confidence between 0 and 1 and at least one degree of freedom"
        )
    # With t = sqrt(df) * tan(angle), the density of the angle is proportional to cos(angle) ** (df - 1).
    low, high = 0.0, math.pi / 2
    target = confidence * _cosine_power_integral(degrees_of_freedom - 1, high)
    while low < (mid := (low + high) / 2) < high:
        if _cosine_power_integral(degrees_of_freedom - 1, mid) < target:
            low = mid
        else:
            high = mid
    return math.sqrt(degrees_of_freedom) * math.tan(mid)


def _cosine_power_integral(power: int, angle: float) -> float:
    """Integrate ``cos(x) ** power`` from 0 to ``angle`` using the reduction formula."""
    integral = math.sin(angle) if power % 2 else angle
    for n in range(2 + power % 2, power + 1, 2):
        integral = (
            math.cos(angle) ** (n - 1) * math.sin(angle) + (n - 1) * integral
        ) / n
    return integral
