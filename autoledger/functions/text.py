"""Text folding used to report spelling variants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_spelling(col: Column | str) -> Column:
    """Lower case, runs of white space made one space, outer white space removed.

    A capital sigma and a dotted capital I are mapped first: lower-casing would make them depend on
    their place in the word, or two characters.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.regexp_replace(F.lower(F.translate(c, "İΣ", "iσ")), r"\s+", " "))
