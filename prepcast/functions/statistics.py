"""Statistical expressions that return null instead of raising when the result is undefined."""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    atan,
    exp,
    least,
    lit,
    log1p,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    tan,
    try_divide,
    when,
)

from prepcast.functions.values import as_column, complex_literal, finite_or_null

_QUADRATURE_POINTS = 64


def is_non_constant(column: Column | str) -> Column:
    """Check whether a group's values differ. Unlike a variance check, this is unaffected by rounding error."""
    return F.min(column) < F.max(column)


def correlation(x_col: Column | str, y_col: Column | str) -> Column:
    """Compute the Pearson correlation over rows where both columns are non-null, or null if either is constant."""
    x, y = as_column(x_col), as_column(y_col)
    is_defined = is_non_constant(when(y.isNotNull(), x)) & is_non_constant(
        when(x.isNotNull(), y)
    )
    denominator = sqrt(regr_sxx(y, x) * regr_syy(y, x))
    return when(is_defined, finite_or_null(try_divide(regr_sxy(y, x), denominator)))


def two_sided_p_value(t: Column, degrees_of_freedom: Column) -> Column:
    """Compute the two-sided p-value of ``t`` under Student's t-distribution.

    Substituting t = sqrt(df) * tan(a) makes the density proportional to cos(a) ** (df - 1). This is smooth and
    becomes negligible within a few multiples of 1 / sqrt(df), so Gauss-Legendre quadrature gives the tail and
    total integrals to nearly full precision, from one to trillions of degrees of freedom.
    """
    nodes, weights = np.polynomial.legendre.leggauss(_QUADRATURE_POINTS)
    points = complex_literal(
        np.column_stack([(nodes + 1) / 2, weights]).tolist(), "array<array<double>>"
    )

    def density(angle: Column) -> Column:
        return exp((1 - degrees_of_freedom) / 2 * log1p(tan(angle) ** 2))

    def integrate_tail(start: Column) -> Column:
        width = least(math.pi / 2 - start, 12 / sqrt(degrees_of_freedom))
        return width * aggregate(
            points,
            lit(0.0),
            lambda acc, point: acc + point[1] * density(start + width * point[0]),
        )

    return integrate_tail(atan(F.abs(t) / sqrt(degrees_of_freedom))) / integrate_tail(
        lit(0.0)
    )
