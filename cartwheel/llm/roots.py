"""Roots of polynomials whose roots are all real and not negative.

For such polynomials the number of roots above a point is exactly the number of
sign changes in the coefficients of the polynomial shifted to that point
(Budan-Fourier). Halving intervals by that count separates the roots, repeated
ones included, in whole numbers throughout.
"""

from __future__ import annotations

from dataclasses import dataclass

PRECISION = 96  # bits of a root that are exact


@dataclass(frozen=True)
class Root:
    """A root as ``scaled`` / 2 ** ``shift``, and how often it occurs."""

    scaled: int
    shift: int
    multiplicity: int

    @property
    def value(self) -> float:
        return self.scaled / (1 << self.shift)


def roots_above(coefficients: list[int], point: int) -> int:
    """How many roots, repeated ones counted each time, exceed ``point``."""
    power, shifted = 1, []
    for c in coefficients:
        shifted.append(c * power)
        power *= point
    if point:
        for last in range(len(shifted) - 1):
            for i in range(len(shifted) - 2, last - 1, -1):
                shifted[i] += shifted[i + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _value(coefficients: list[int], point: int) -> int:
    total = 0
    for c in reversed(coefficients):
        total = total * point + c
    return total


def _narrow(coefficients: list[int], low: int, high: int) -> int:
    """The upper end of the unit interval that holds the only root in (low, high], a simple one."""
    above = _value(coefficients, high)
    if not above:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        value = _value(coefficients, middle)
        if value and (value > 0) == (above > 0):
            high = middle
        elif value:
            low = middle
        else:
            return middle
    return high


def real_roots(coefficients: list[int], largest: int) -> list[Root]:
    """The positive roots in falling order until ``largest`` are found, repeats counted.

    ``coefficients`` are whole numbers, constant first. Roots that agree in
    their first ``PRECISION`` bits, as seen from the smallest, count as one.
    """
    while coefficients and not coefficients[0]:
        coefficients = coefficients[1:]
    degree = len(coefficients) - 1
    if degree < 1:
        return []
    # The reciprocals of the roots add up to this quotient, so no root is smaller than its inverse.
    least = abs(coefficients[0]).bit_length() - abs(coefficients[1]).bit_length() - 1
    shift = max(0, PRECISION - least)
    scaled = [c << shift * (degree - i) for i, c in enumerate(coefficients)]
    top = 1 << (abs(scaled[-2]) // abs(scaled[-1])).bit_length()  # above the sum of all roots
    found: list[Root] = []
    waiting = [(0, top, degree, 0)]  # low, high, roots above low, roots above high
    while waiting and sum(r.multiplicity for r in found) < largest:
        low, high, more, fewer = waiting.pop()
        if more - fewer == 1:
            found.append(Root(_narrow(scaled, low, high), shift, 1))
        elif more > fewer and high - low == 1:
            found.append(Root(high, shift, more - fewer))
        elif more > fewer:
            middle = (low + high) // 2
            between = roots_above(scaled, middle)
            waiting += [(low, middle, more, between), (middle, high, between, fewer)]
    return found
