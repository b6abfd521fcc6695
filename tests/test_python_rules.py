"""Text rules checked against plain Python on the real odd-row tables: the
white space the jobs strip is exactly what ``str.strip`` removes."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from conftest import data_dir
from postreel.plans import harvest_jobs

ALIASES = {"youtu.be": "youtube.com", "m.youtube.com": "youtube.com", "music.youtube.com": "youtube.com",
           "m.soundcloud.com": "soundcloud.com", "on.soundcloud.com": "soundcloud.com", "x.com": "twitter.com"}


def python_unify(domain):
    if domain is None:
        return "N/A"
    d = domain.lower().strip()
    if d in ("", "n/a"):
        return "N/A"
    return ALIASES.get(d, d)


def test_unified_domains_match_python(spark):
    base = data_dir("odd")
    t = pq.read_table(os.path.join(base, "posts.parquet"), columns=["seq", "domain"]).to_pydict()
    want = {s: python_unify(d) for s, d in zip(t["seq"], t["domain"])}
    got = {r.seq: r.domain_unified for r in harvest_jobs.unify_domains(spark, base).collect()}
    assert got == want


def test_url_list_lines_match_python(spark):
    base = data_dir("odd")
    t = pq.read_table(os.path.join(base, "url_lines.parquet")).to_pydict()
    want = {i: line.strip() for i, line in zip(t["line_id"], t["line"]) if line.strip()}
    got = {r.line_id: r.url for r in harvest_jobs.read_url_list(spark, base).collect()}
    assert got == want
