"""Column expressions shared by every operator.

All helpers return ``pyspark.sql.Column`` objects built from built-in Spark
functions, so they stay inside whole-stage code generation.  Rounding and
division are written so that results are reproducible across engines:

* ``rnd`` rounds the *double* value half away from zero at ``n`` places by
  scaling, rounding to an integer and scaling back.  This is the usual
  analytical-database definition (``round(x * 10^n) / 10^n``) and differs from
  ``F.round(x, n)``, which rounds the shortest decimal text of the double
  (``F.round(1.005, 2)`` is 1.01, the scaled form gives 1.0).
* ``pct`` guards its divisor: a zero or null denominator gives null instead of
  an ANSI division error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode space separators (general category Zs): space, no-break space,
# ogham space mark, en quad .. hair space (U+2000-U+200A), narrow no-break
# space, medium mathematical space, ideographic space.  Tabs and line breaks
# are not in Zs and are kept by ``trim_spaces``.
SPACE_SEPARATORS = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing Unicode space separators, keeping tabs.

    ``btrim`` with a character set runs in generated code without a regular
    expression per value.
    """
    return F.btrim(col_of(c), F.lit(SPACE_SEPARATORS))


def rnd(c: Column | str, n: int = 0) -> Column:
    """Round a double half away from zero at ``n`` decimal places."""
    x = col_of(c).cast("double")
    if n == 0:
        return F.round(x, 0)
    scale = float(10**n)
    return F.round(x * F.lit(scale), 0) / F.lit(scale)


def safe_div(a: Column | str, b: Column | str) -> Column:
    """``a / b`` as a double, null when ``b`` is zero or null."""
    return F.try_divide(col_of(a).cast("double"), col_of(b).cast("double"))


def pct(a: Column | str, b: Column | str, n: int = 1) -> Column:
    """``100 * a / b`` rounded to ``n`` places; null when ``b`` is 0 or null."""
    return rnd(F.try_divide(F.lit(100.0) * col_of(a).cast("double"), col_of(b).cast("double")), n)


def to_money(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Double to ``decimal(precision, scale)``, rounding half away from zero first."""
    return rnd(c, scale).cast(f"decimal({precision},{scale})")


def decimal_mean(c: Column | str, n: int) -> Column:
    """Mean of a decimal column as a double rounded to ``n`` places.

    Summing in exact decimal arithmetic and dividing once as a double avoids
    the extra-digit decimal result type of ``avg`` on decimals.  Null when
    there is nothing to average.
    """
    x = col_of(c)
    return rnd(F.try_divide(F.sum(x).cast("double"), F.count(x).cast("double")), n)


def double_mean(c: Column | str, n: int) -> Column:
    """Mean of a numeric column as a double rounded to ``n`` places."""
    return rnd(F.avg(col_of(c).cast("double")), n)


def money_sum(c: Column | str) -> Column:
    """Exact sum of a decimal column widened to decimal(38,2), 0 when empty."""
    return F.coalesce(F.sum(col_of(c)), F.lit(0)).cast("decimal(38,2)")


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as a bigint (0 when none)."""
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


def month_of(c: Column | str) -> Column:
    """``yyyy-MM`` text of a date; null stays null."""
    return F.date_format(col_of(c), "yyyy-MM")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def first_band(value: Column, bands: list[tuple[float, str]], otherwise: str) -> Column:
    """Label of the first ``(upper_bound, label)`` band with ``value <= bound``.

    A null value matches no band and falls to ``otherwise``.
    """
    expr = None
    for bound, label in bands:
        cond = value <= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))
