"""The result comparator tolerates summation-order noise but not real differences."""

import datetime as dt
from decimal import Decimal

from cartwheel.testing.compare import diff


def test_equal_multisets_in_any_order():
    rows = [("a", Decimal("1.50"), dt.date(2024, 1, 1)), ("b", None, None)]
    assert diff(["k", "v", "d"], rows, ["k", "v", "d"], list(reversed(rows))) is None


def test_last_digit_float_noise_is_equal():
    assert diff(["k", "x"], [("a", 251.88521835794822)],
                ["k", "x"], [("a", 251.88521835794734)]) is None


def test_real_differences_are_reported():
    assert diff(["k", "x"], [("a", 1.0)], ["k", "x"], [("a", 1.001)]) is not None
    assert diff(["k"], [("a",), ("a",)], ["k"], [("a",)]) is not None
    assert diff(["k"], [("a",)], ["j"], [("a",)]) is not None
    assert diff(["k", "v"], [("a", None)], ["k", "v"], [("a", 0)]) is not None
