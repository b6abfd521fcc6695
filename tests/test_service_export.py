"""Exports from the archive service's saved answers, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pytest

from conftest import data_dir
from postreel.__main__ import main, parser, run_export
from postreel.sources import tables

DAY_MS = 86_400_000


def rows(spark, folder, table):
    return [r.asDict() for r in tables.load(spark, data_dir(folder), table).collect()]


def usable(answer):
    """The body of a usable answer, else None."""
    try:
        body = json.loads(answer["body"]) if answer["http_status"] == 200 else None
    except ValueError:
        return None
    return body if isinstance(body, dict) and body.get("error") in (None, "") else None


def day_ms(text):
    if text is None:
        return None
    day = dt.date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text) else None
    if day is None:
        raise ValueError(text)
    return (day - dt.date(1970, 1, 1)).days * DAY_MS


def expected_check(request, lookups):
    name, kind = request["name"], request["entity_type"]
    if kind not in ("subreddit", "author"):
        return ("invalid_type",) + (None,) * 5
    if len(name) < 2:
        return ("too_short",) + (None,) * 5
    about = [(a["lookup_id"], a["lookup"], usable(a)) for a in lookups if (a["entity_type"], a["name"]) == (kind, name)]
    first = [b for _, q, b in about if q == "earliest" and b is not None]
    info = sorted((i, b) for i, q, b in about if q == "info" and b is not None) if about else []
    if not first:
        return ("no_answer",) + (None,) * 5
    times = [dt.datetime.fromisoformat(b["data"]) for b in first if isinstance(b.get("data"), str)]
    if not times:
        return ("not_found",) + (None,) * 5
    if not info:
        return ("no_answer",) + (None,) * 5
    try:
        start, end = day_ms(request["start_date"]), day_ms(request["end_date"])
    except ValueError:
        return ("bad_date",) + (None,) * 5
    earliest = int(min(times).timestamp() * 1000)
    meta = (info[-1][1].get("data") or [{}])[0].get("_meta")
    counts = (None, None) if meta is None else (meta.get("num_posts") or 0, meta.get("num_comments") or 0)
    return ("ok", earliest, earliest // DAY_MS * DAY_MS if start is None else start, end) + counts


PAGE = ("page_id bigint, entity_type string, name string, kind string, after_ms bigint, before_ms bigint, "
        "http_status int, body string")
REQUEST = ("request_id bigint, entity_type string, name string, take_posts boolean, take_comments boolean, "
           "start_date string, end_date string")
LOOKUP = "lookup_id bigint, lookup string, entity_type string, name string, http_status int, body string"


def made_up_answers(spark, pages):
    """Saved answers about one made-up user whose first record is of 1970-01-01."""
    requests = spark.createDataFrame([(1, "author", "someone", True, None, None, "1970-01-02")], REQUEST)
    lookups = spark.createDataFrame(
        [(1, "earliest", "author", "someone", 200, '{"data": "1970-01-01T00:00:10Z"}'),
         (2, "info", "author", "someone", 200, '{"data": []}')], LOOKUP)
    table = spark.createDataFrame(
        [(i, "author", "someone", "posts", after * 1000, before and before * 1000, status,
          json.dumps({"data": [{"id": f"p{s}", "created_utc": s} for s in seconds]}))
         for i, (after, before, status, seconds) in enumerate(pages)], PAGE)
    return requests, lookups, table


def test_a_kind_not_asked_for_keeps_its_files_and_a_rerun_fetches_nothing_again(spark, scratch_dir):
    base, folder = data_dir("sf0.01"), os.path.join(scratch_dir, "out")
    common = ["export", "aitunesmith", "--answers", base, "--output-dir", folder]
    run_export(spark, parser().parse_args(common + ["--comments"]))
    archive = os.path.join(folder, "archive", "entity_type=subreddit", "name=aitunesmith")
    before = sorted(os.listdir(os.path.join(archive, "kind=comments")))
    first = run_export(spark, parser().parse_args(common + ["--posts", "--harvest"]))
    assert sorted(os.listdir(os.path.join(archive, "kind=comments"))) == before
    fetched = spark.read.parquet(os.path.join(first.run, "harvest", "outcomes"))
    n_ok = fetched.filter("ok").count()
    assert n_ok > 0
    again = run_export(spark, parser().parse_args(common + ["--posts", "--harvest"]))
    second = spark.read.parquet(os.path.join(again.run, "harvest", "outcomes"))
    assert second.count() == fetched.count() - n_ok and second.filter("ok").count() == 0


def test_command_line_needs_a_source():
    with pytest.raises(SystemExit):
        main(["export", "someone", "--output-dir", "x"])
