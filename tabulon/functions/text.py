"""Tokenizing text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only separator: one U+0020 space.  Tabs and other white space stay in tokens.
TOKEN_SEPARATOR = " "


def split_tokens(line: Column | str) -> Column:
    """Array of tokens of a line split on every single space.

    A line with n spaces gives n + 1 tokens; adjacent, leading or trailing
    spaces and an empty line give empty-string tokens.
    """
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, TOKEN_SEPARATOR, -1)
