"""Column expressions for money and validated numbers.

Revenue is summed in decimal, never in double: a double sum depends on the
order in which partitions are merged, so the same query could give different
cents on different cluster layouts. Prices are read as exact two-decimal
amounts and only the final total is turned into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type of a price read as an exact two-decimal amount; an int quantity times
# it is decimal(28,2).
PRICE_TYPE = "decimal(17,2)"

# A number written as digits with an optional leading '-' and an optional
# fraction, once leading and trailing spaces are removed.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# Numbers of this size, nearly all there are, are multiplied as decimals directly.
SHORT_PATTERN = r"^-?0*[0-9]{1,9}(\.[0-9]{1,9}0*)?\z"
SHORT_TYPE = "decimal(18,9)"
# Exact amounts are kept as a whole number and a fraction, which are summed apart.
WHOLE_TYPE = "decimal(38,0)"
FRACTION_TYPE = "decimal(29,28)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(quantity: Column | str = "quantity", price: Column | str = "price") -> Column:
    """quantity × price with the price as an exact two-decimal amount.

    Null when either input is null; the result type is decimal(28,2).
    """
    return _col(quantity).cast("decimal(10,0)") * _col(price).cast(PRICE_TYPE)


def revenue_sum(revenue: Column | str = "line_revenue") -> Column:
    """Exact sum of line revenue, reported as double (0.0 for no rows)."""
    return F.coalesce(F.sum(_col(revenue)), F.lit(0).cast("decimal(38,2)")).cast("double")


def is_number_text(text: Column | str) -> Column:
    """True when trimmed text is a plain decimal number (see NUMBER_PATTERN)."""
    return F.coalesce(F.trim(_col(text)).rlike(NUMBER_PATTERN), F.lit(False))


def _whole_and_fraction(number: Column) -> tuple[Column, Column]:
    whole = F.floor(number).cast(WHOLE_TYPE)
    return whole, (number - F.floor(number)).cast(FRACTION_TYPE)


def exact_product(a: Column | str, b: Column | str) -> Column:
    """The product of two number texts as a struct of ``whole`` and ``fraction``.

    Texts must be trimmed and match ``NUMBER_PATTERN``. Short numbers are
    multiplied as decimals. Longer ones are multiplied without their points,
    which is exact while they have up to 38 digits between them; the point is
    put back into the digits. Beyond that the product is exact to six places.
    ``whole`` is null where the product has more digits than any decimal.
    """
    a, b = _col(a), _col(b)
    short = _whole_and_fraction(a.try_cast(SHORT_TYPE) * b.try_cast(SHORT_TYPE))
    digits = F.try_multiply(*(F.replace(x, F.lit("."), F.lit("")).try_cast(WHOLE_TYPE) for x in (a, b)))
    places = sum((F.length(x) - F.coalesce(F.nullif(F.instr(x, "."), F.lit(0)), F.length(x)) for x in (a, b)), F.lit(0))
    text = F.abs(digits).cast("string")
    text = F.concat(F.repeat(F.lit("0"), F.greatest(places + 1 - F.length(text), F.lit(0))), text)
    sign = F.when(digits < 0, -1).otherwise(1).cast("decimal(1,0)")
    long_whole = F.substring(text, F.lit(1), F.length(text) - places).try_cast(WHOLE_TYPE)
    long_fraction = F.concat(F.lit("0."), F.substring(text, F.length(text) - places + 1, places), F.lit("0")).try_cast(FRACTION_TYPE)
    rest = _whole_and_fraction(F.try_multiply(a.try_cast("decimal(38,18)"), b.try_cast("decimal(38,18)")))

    def amount(whole: Column, fraction: Column) -> Column:
        return F.struct(whole.cast(WHOLE_TYPE).alias("whole"), fraction.cast(FRACTION_TYPE).alias("fraction"))

    usual = a.rlike(SHORT_PATTERN) & b.rlike(SHORT_PATTERN)
    return F.when(usual, amount(*short)).when(digits.isNotNull(), amount(sign * long_whole, sign * long_fraction)).otherwise(amount(*rest))


def exact_sum(amount: Column | str, places: int) -> Column:
    """Sum structs of ``whole`` and ``fraction``, rounded half-up to ``places``, as decimal(38, places).

    Null when the total, or any amount in it, has too many digits for that.
    """
    amount = _col(amount)
    whole, part = F.try_sum(amount["whole"]), F.try_sum(amount["fraction"])
    whole, part = F.try_add(whole, F.floor(part).cast("decimal(20,0)")), part - F.floor(part)
    # Rounding away from zero needs a fraction with the sign of the total.
    below = (whole < 0) & (part > 0)
    whole = F.when(below, F.try_add(whole, F.lit(1).cast("decimal(1,0)"))).otherwise(whole)
    part = F.round(F.when(below, part - 1).otherwise(part), places).cast(f"decimal({places + 1},{places})")
    total = F.try_add(whole.try_cast(f"decimal({38 - places},0)"), part).try_cast(f"decimal(38,{places})")
    return F.when(F.count(amount["whole"]) == F.count(F.lit(1)), total)
