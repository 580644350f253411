"""Sale-date parsing over the five date layouts the source systems produce.

The layouts are tried in a fixed order and the first that reads the whole text
as a real calendar date wins, so slash dates are month-first whenever that is
possible (``03/04/2018`` is 4 March) while dash dates are day-first
(``03-04-2018`` is 3 April). A regular expression first pins the shape (one or
two digits for month, day and time fields, a four-digit year, nothing else);
``try_to_date`` then rejects impossible dates such as 30 February.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from autoledger.functions.nulls import ident, null_if_token_sql, text_literal

# Accepted layouts in priority order: (Spark datetime pattern, whole-text shape).
DATE_FORMATS: tuple[tuple[str, str], ...] = (
    ("M/d/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
    ("yyyy-M-d H:m:s", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"),
    ("yyyy-M-d", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"),
    ("d-M-yyyy", r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"),
    ("d/M/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
)


def _attempts_sql(name: str) -> list[tuple[str, str]]:
    """Per layout, SQL for the date it reads from the trimmed, token-cleaned text (else NULL)."""
    text = f"trim({null_if_token_sql(ident(name))})"
    attempts = []
    for pattern, shape in DATE_FORMATS:
        parsed = f"try_to_date({text}, {text_literal(pattern)})"
        # Year 0000 parses in Spark's proleptic calendar but is not a calendar year.
        attempts.append((pattern, f"CASE WHEN {text} RLIKE {text_literal(shape)} AND year({parsed}) >= 1 THEN {parsed} END"))
    return attempts


def parse_sale_date(name: str) -> Column:
    """Date of the first accepted layout that reads the trimmed text, else NULL."""
    return F.expr("coalesce(" + ", ".join(sql for _, sql in _attempts_sql(name)) + ")")


def matched_date_format(name: str) -> Column:
    """Pattern (as in ``DATE_FORMATS``) of the layout that ``parse_sale_date`` used, else NULL."""
    branches = " ".join(f"WHEN ({sql}) IS NOT NULL THEN {text_literal(p)}" for p, sql in _attempts_sql(name))
    return F.expr(f"CASE {branches} END")
