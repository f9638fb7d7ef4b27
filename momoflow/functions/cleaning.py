"""Column rules of the cleaning step.

Every rule is a built-in expression, so the whole cleaning step compiles into
one code-generated stage with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from momoflow import schema as S

# Amount: integer text, optionally ending ".0".
AMOUNT_PATTERN = r"^-?[0-9]+(\.0)?\z"
# Fee: integer or decimal text.
FEE_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# Event time: 'yyyy-MM-dd HH:mm:ss', 'yyyy-MM-ddTHH:mm:ss' or 'yyyy-MM-dd HH:mm'.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}| [0-9]{2}:[0-9]{2})\z"


def null_token(c: Column) -> Column:
    """The value, or null when it is empty or a missing-value token."""
    return F.when(~(c.isin("", *S.NULL_TOKENS)), c)


def amount_text_ok(c: Column) -> Column:
    return c.rlike(AMOUNT_PATTERN)


def amount_value(c: Column) -> Column:
    """Parsed amount, or null when the text is not integer text or overflows."""
    digits = F.regexp_replace(c, r"\.0$", "")
    return F.when(amount_text_ok(c), digits.try_cast("long"))


def fee_value(c: Column) -> Column:
    """Fee truncated toward zero; missing or non-numeric text becomes 0."""
    whole = F.regexp_extract(c, r"^(-?[0-9]+)", 1).try_cast("long")
    return F.coalesce(F.when(c.rlike(FEE_PATTERN), whole), F.lit(0).cast("long"))


def timestamp_value(c: Column) -> Column:
    """Zone-less event time, or null when the text is not a valid time in one
    of the accepted layouts."""
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def is_weekend(ts: Column) -> Column:
    """True on Saturday and Sunday (Monday = 0), false for a null time."""
    return F.coalesce(F.weekday(ts) >= 5, F.lit(False))
