"""Character-share features of free text, as JVM expressions.

Lengths are counted in Unicode code points, which is how Spark counts string length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 ASCII punctuation characters, in code-point order, each taken literally.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _ratio(count: Column, text: Column) -> Column:
    length = F.char_length(text)
    return F.when(text.isNull(), F.lit(None).cast("double")).when(
        length == 0, F.lit(0.0)
    ).otherwise(count.cast("double") / length)


def digit_ratio(text: Column) -> Column:
    """Share of characters that are decimal digits of any script (Unicode class Nd).

    Java's ``\\d`` only matches ASCII digits; ``\\p{Nd}`` also matches Arabic-Indic,
    full-width and other decimal digits, but not superscripts or other numerals.
    Empty text gives 0 and NULL stays NULL.
    """
    return _ratio(F.regexp_count(text, F.lit(r"\p{Nd}")), text)


def punctuation_ratio(text: Column, chars: str = ASCII_PUNCTUATION) -> Column:
    """Share of characters found in ``chars`` (by default the 32 ASCII punctuation marks).

    ``translate`` deletes every listed character literally, so no character needs regex
    escaping (the backslash counts like any other). Empty text gives 0 and NULL stays NULL.
    """
    kept = F.translate(text, chars, "")
    return _ratio(F.char_length(text) - F.char_length(kept), text)
