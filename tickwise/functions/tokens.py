"""Word tokens of a text line.

The token rule splits at every single space (U+0020) and nothing else: tabs,
no-break spaces, punctuation, case and Unicode forms stay inside tokens as
written. Empty tokens at the end of a line are dropped and inner ones kept, an
empty line gives one empty token and a line of spaces gives none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(text: Column) -> Column:
    """Array of the line's tokens under the single-space rule; null stays null.

    Spark's ``rtrim`` removes trailing U+0020 only, which is exactly the set of
    trailing empty tokens to drop.
    """
    trimmed = F.rtrim(text)
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )
