"""The corpus jobs over the generated tables: one row per document or page, and the columns that readers rely on."""

from __future__ import annotations

import pytest

from autoledger.llm import jobs

COLUMNS = {
    jobs.document_toxicity: "doc_id bigint, held_out boolean, score double, predicted int",
    jobs.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    jobs.exact_duplicate_groups: "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    jobs.near_duplicate_groups: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    jobs.secret_spans: "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string",
    jobs.personal_data_spans: "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string",
    jobs.benchmark_overlap: "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean",
    jobs.aligned_tokens: "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string",
}


@pytest.mark.parametrize("job", COLUMNS, ids=[j.__name__ for j in COLUMNS])
def test_every_document_has_its_row(spark, small_dir, job):
    result = job(spark, small_dir)
    assert ", ".join(f"{n} {t}" for n, t in result.dtypes).startswith(COLUMNS[job])
    ids = [r.doc_id for r in result.select("doc_id").collect()]
    assert sorted(ids) == sorted(r.doc_id for r in jobs.documents(spark, small_dir).select("doc_id").collect())


def test_items_have_at_most_twenty_ranked_documents(spark, small_dir):
    result = jobs.ranked_documents(spark, small_dir)
    assert result.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    items: dict[int, list] = {}
    for r in result.orderBy("item_id", "rank").collect():
        items.setdefault(r.item_id, []).append((-r.score, r.doc_id))
    assert items and all(len(rows) <= 20 and rows == sorted(rows) for rows in items.values())
