"""Whole tables against plain Python: credentials and exact copies."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from cartwheel.llm import exact_dedup, secrets

KINDS = {
    "assign": (re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A), 6),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]+)"), 24),
}


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, test_data_dir):
    return f"{test_data_dir}/{request.param}"


def test_pattern_matches_of_every_document(spark, data_dir):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    rows = secrets.secret_scan(spark, data_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        found = {kind: [m for m in p.finditer(texts[r["doc_id"]]) if len(m[1]) >= least] for kind, (p, least) in KINDS.items()}
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == list(map(len, found.values()))
        spans = sorted((m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, own) in enumerate(found.items()) for m in own)
        assert r["base_sha256"] == hashlib.sha256(",".join(s for _, _, s in spans).encode()).hexdigest()
        assert {s for _, _, s in spans} <= set(r["spans"].split(","))


def test_copies_of_every_document(spark, data_dir):
    groups, digests = defaultdict(list), {}
    for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect():
        text = (r["text"] or "").encode().lower()  # bytes lower-case A-Z only
        digests[r["doc_id"]] = hashlib.sha256(text).hexdigest()
        groups[digests[r["doc_id"]]].append(r["doc_id"])
    found = {tuple(r) for r in exact_dedup.exact_duplicates(spark, data_dir).collect()}
    assert found == {(i, max(groups[d]), len(groups[d]), i == max(groups[d]), d) for i, d in digests.items()}
