"""Comparison helpers for DataFrame results."""

from __future__ import annotations




def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def as_bag(rows) -> list[tuple]:
    """Rows as a sorted list of tuples, floats rounded, so two results compare as multisets."""
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


