"""Column expressions for prices and report measures.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def nan_to_null(c) -> Column:
    """NaN becomes SQL null; other values pass through."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def traded_value(open_col="open", volume_col="volume") -> Column:
    """Open times volume, truncated toward zero; null when either input is null.

    The warehouse keeps the historical name ``market_cap`` for this value.
    """
    product = F.col(open_col) * F.col(volume_col)
    # Casting a double to bigint truncates toward zero; try_cast gives null
    # rather than failing the job on a product beyond the bigint range.
    return product.try_cast("bigint")


def ratio_change(current: str, window) -> Column:
    """current / previous - 1 over the window; null on the first row, when
    either value is null, or when the previous value is 0."""
    previous = F.lag(current).over(window)
    return F.when(previous != 0, F.col(current) / previous - 1)


def round_half_up(c, scale: int = 2) -> Column:
    """Round to 6 decimals, then to ``scale``, halves away from zero, as a double.

    Going through a decimal avoids binary-fraction surprises such as
    ``round(2.675, 2) == 2.67``.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c.cast("decimal(38,6)"), scale).cast("double")


def day_first_date(text: str) -> Column:
    """Parse dd/MM/yyyy text into a date; bad text fails the job, whether or
    not the session runs in ANSI mode (where parsing would already raise)."""
    parsed = F.try_to_timestamp(F.lit(text), F.lit("dd/MM/yyyy")).cast("date")
    return F.coalesce(parsed, F.raise_error(F.lit(f"not a dd/MM/yyyy date: {text!r}")).cast("date"))
