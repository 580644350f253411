"""Stored check failures agree, check by check, with the quality report's failure counts."""

from __future__ import annotations

from collections import defaultdict

from autoledger.jobs import quality as jobs
from autoledger.operators import quality as Q


def test_stored_failures_agree_with_the_report(spark, odd_dir):
    frames = jobs.check_frames(spark, odd_dir)
    report = {(r.relation, r.column_name, r.check): r.failures for r in Q.quality_report(frames).collect()}
    stored = defaultdict(list)
    for r in Q.all_check_failures(frames).collect():
        stored[(r.relation, r.column_name, r["check"])].append(r)
    assert len(report) == 27
    for key, failures in report.items():
        rows = stored.get(key, [])
        kind = key[2]
        if kind in ("not_null", "relationships"):
            assert sum(r.n_records for r in rows) == failures, key
        else:
            assert len(rows) == failures, key
        if kind == "not_null":
            assert all(r.value is None for r in rows)
        if kind == "unique":
            assert all(r.n_records >= 2 for r in rows)
        assert all(r.check_table == f"{key[0]}__{kind}__{key[1]}" for r in rows)
    assert sum(1 for f in report.values() if f) >= 5  # the odd rows fail several checks
