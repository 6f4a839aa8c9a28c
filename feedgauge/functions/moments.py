"""Statistics for the sigma test, computed from exact fixed-point sums.

Floating-point means depend on row order: 96 values of 0.1 can average to 0.10000000000000003 with a standard
deviation of 0, which triggers a false alert. Metrics are counts or rates with three decimals, so they are summed as
integer thousandths. These sums are independent of partitioning and can be subtracted without catastrophic
cancellation, so sliding-window baselines can be computed as differences of cumulative sums.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, sqrt, try_divide

from feedgauge.functions.columns import ColumnOrName, column
from feedgauge.functions.numbers import safe_divide

FIXED_POINT_SCALE = 1000

# The final comparison multiplies exact integers as doubles. A tolerance of a few ULPs prevents rounding error from
# pushing a value that is exactly on the threshold over it.
_TOLERANCE_FACTOR = 1 + 2e-15


def to_fixed_point(value: ColumnOrName) -> Column:
    """Convert a value to fixed point, as an integer number of thousandths."""
    return rint(column(value) * float(FIXED_POINT_SCALE)).cast("long")


def _square_as_decimal(value: Column) -> Column:
    return value.cast("decimal(19,0)") * value.cast("decimal(19,0)")


@dataclass(frozen=True, eq=False)
class Moments:
    """The count, sum and sum of squares of a baseline's non-null values."""

    n: Column
    total: Column
    squares: Column

    @classmethod
    def summed(
        cls, value: ColumnOrName, sum_fn: Callable[[Column], Column] = F.sum
    ) -> Self:
        """Compute the moments of `value` using `sum_fn`, which defaults to a grouped sum."""
        scaled_value = to_fixed_point(value)
        terms = (
            scaled_value.isNotNull().cast("long"),
            scaled_value,
            _square_as_decimal(scaled_value),
        )
        return cls(*(coalesce(sum_fn(term), lit(0)) for term in terms))

    @classmethod
    def over(cls, value: ColumnOrName, window: WindowSpec) -> Self:
        """Compute the moments of `value` over a window frame."""
        return cls.summed(value, lambda term: F.sum(term).over(window))

    @classmethod
    def stored(cls) -> Self:
        """Reference the moment columns that an earlier step selected with `columns`."""
        return cls(col("n"), col("total"), col("squares"))

    def columns(self) -> list[Column]:
        """Return the three sums, aliased to the column names that `stored` expects."""
        return [
            self.n.alias("n"),
            self.total.alias("total"),
            self.squares.alias("squares"),
        ]

    @property
    def mean(self) -> Column:
        """The mean, or null if there are no values."""
        return safe_divide(self.total, self.n * FIXED_POINT_SCALE)

    @property
    def std(self) -> Column:
        """The sample standard deviation: null for fewer than two values and exactly 0 if all values are equal."""
        return (
            sqrt(safe_divide(self._spread, self.n * (self.n - 1))) / FIXED_POINT_SCALE
        )

    def excludes(self, value: ColumnOrName, sigmas: float | Column) -> Column:
        """Return whether `value` is strictly more than `sigmas` standard deviations from the mean.

        Never returns null: the result is false for a null value, an empty baseline or a zero-variance baseline.
        """
        scaled_deviation = (
            self.n.cast("decimal(19,0)") * to_fixed_point(value) - self.total
        ).cast("double")
        squared_z_score = try_divide(
            scaled_deviation * scaled_deviation * (self.n - 1), self.n * self._spread
        )
        return coalesce(
            squared_z_score > sigmas * sigmas * _TOLERANCE_FACTOR, lit(False)
        )

    @property
    def _spread(self) -> Column:
        """The sample variance multiplied by n * (n - 1)."""
        return (self.n * self.squares - _square_as_decimal(self.total)).cast("double")
