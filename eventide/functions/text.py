"""Column functions for text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(line: Column) -> Column:
    """Tokens of a line as an array, split on single spaces.

    Trailing spaces are removed first; leading and doubled spaces give empty
    tokens.  An empty line gives one empty token, an all-space line none, a
    null line none.  Tabs and other characters stay inside tokens.
    """
    trimmed = F.rtrim(line)
    empty = F.array().cast("array<string>")
    return (F.when(line.isNull(), empty)
            .when(line == "", F.array(F.lit("")))
            .when(trimmed == "", empty)
            .otherwise(F.split(trimmed, " ")))
