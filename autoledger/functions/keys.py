"""Deterministic hash keys of ordered column lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from autoledger.functions.nulls import ident, text_literal

# Text that stands for a NULL part inside a key, so that NULLs still hash deterministically.
KEY_NULL_SENTINEL = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*names: str) -> Column:
    """Lower-case hex MD5 of the named columns as text joined by ``-``, a NULL part written as the sentinel.

    Dates hash as ``yyyy-MM-dd``, decimals with their scale (``48314.00``) and
    integers plainly, i.e. Spark's own string casts of the typed values.
    """
    parts = [f"coalesce(CAST({ident(n)} AS STRING), {text_literal(KEY_NULL_SENTINEL)})" for n in names]
    return F.expr(f"md5(concat_ws('-', {', '.join(parts)}))")
