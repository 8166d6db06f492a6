"""Column functions for text rules, dates and search patterns.

All of them but ``comparable`` build JVM-side expressions from ``pyspark.sql.functions``,
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_MICROS_PER_DAY = 86_400_000_000


def fits(col: Column, limit: int) -> Column:
    """True when ``col`` fits a ``VARCHAR(limit)``; null passes.

    Length counts Unicode code points. Excess made only of trailing blanks is cut
    on store rather than rejected, so the test is on the value without them.
    """
    return col.isNull() | (F.char_length(F.rtrim(col)) <= limit)


def cut(col: Column, limit: int) -> Column:
    """The value a ``VARCHAR(limit)`` stores for ``col`` that :func:`fits`."""
    return F.when(F.char_length(col) > limit, F.substring(col, 1, limit)).otherwise(col)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def contains_pattern(term: str) -> str:
    """The LIKE pattern ``'%' || term || '%'`` with the term's escapes made explicit.

    ``%`` and ``_`` are wildcards and a backslash makes the next character literal; one that
    ends the term so makes the closing ``%`` literal. A backslash before an ordinary character
    is dropped (that character is literal anyway). The result uses ``\\`` as escape character,
    Spark's default.
    """
    return re.sub(r"\\(.)", lambda m: m[0] if m[1] in "%_\\" else m[1], f"%{term}%", flags=re.DOTALL)


@F.pandas_udf(StringType())
def _composed(text: pd.Series) -> pd.Series:
    """Text in composed Unicode form, for which Spark has no function."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def comparable(text: str) -> Column:
    """Lower case, composed, without outer spaces and with runs of spaces as one."""
    return F.trim(F.regexp_replace(_composed(F.lower(text)), " +", " "))
