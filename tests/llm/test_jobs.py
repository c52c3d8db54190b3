"""The jobs' digests on the sample tables with odd rows, computed in full."""

import hashlib

from tablegraph.llm import jobs


def test_personal_data_digests(spark, odd_dir):
    rows = jobs.personal_data(spark, odd_dir).collect()
    empty = hashlib.sha256(b"").hexdigest()
    for r in rows:
        n = r.n_email + r.n_ip + r.n_card + r.n_phone
        assert (r.base_sha256 == empty) == (n == 0)
        assert len([s for s in r.spans.split(",") if s]) >= n
    assert any(r.n_email for r in rows)


def test_exact_groups_keep_one_id_each(spark, odd_dir):
    rows = jobs.exact_duplicate_groups(spark, odd_dir).collect()
    kept = {}
    for r in rows:
        kept.setdefault(r.text_sha256, set()).add(r.keep_id)
    assert all(len(ids) == 1 for ids in kept.values())
