"""Missing-value tokens of the landing files.

The expressions here and in the other landing-text helpers are written as one
SQL expression each (``F.expr``), which the session parses in a single call
however many branches it has; the column is named by the caller.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that the CSV landing step reads as a missing value (in addition to an empty field).
NULL_TOKENS: tuple[str, ...] = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")


def ident(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(value: str) -> str:
    """A string quoted as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def missing_sql(operand: str) -> str:
    """SQL: the operand is NULL, empty or exactly one of ``NULL_TOKENS``."""
    tokens = ", ".join(text_literal(t) for t in ("",) + NULL_TOKENS)
    return f"({operand} IS NULL OR {operand} IN ({tokens}))"


def null_if_token_sql(operand: str) -> str:
    """SQL: the operand, or NULL when it is missing (see ``missing_sql``)."""
    return f"CASE WHEN NOT {missing_sql(operand)} THEN {operand} END"


def is_missing(name: str) -> Column:
    """True when the text column is NULL, empty or exactly one of ``NULL_TOKENS``."""
    return F.expr(missing_sql(ident(name)))


def null_if_token(name: str) -> Column:
    """The text column, or NULL when it is empty or a missing-value token (compared exactly)."""
    return F.expr(null_if_token_sql(ident(name)))
