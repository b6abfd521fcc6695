"""The live archive source's paging, slicing and retry rules, against a
made-up in-memory archive service (no network)."""

from __future__ import annotations

import json

import pytest

from postreel.sources.archive_api import ArchiveSearchReader, ArchiveSearchStreamReader, slice_range


class FakeService:
    """Answers like the archive: records with time > after and < before, oldest
    first, at most ``page`` per answer; the first ``fail_first`` calls fail."""

    def __init__(self, records, page=3, fail_first=0):
        self.records = sorted(records, key=lambda r: (r["created_utc"], r["id"]))
        self.page, self.fail_left, self.calls = page, fail_first, 0

    def get(self, req, after_ms):
        self.calls += 1
        if self.fail_left:
            self.fail_left -= 1
            return 502, "<html>bad gateway</html>"
        hi = req.hi_ms if req.hi_ms is not None else float("inf")
        out = [r for r in self.records if after_ms < r["created_utc"] * 1000 < hi][: self.page]
        return 200, json.dumps({"data": out})

    def get_newest(self, req, second):
        out = [r for r in reversed(self.records) if r["created_utc"] == second][: self.page]
        return 200, json.dumps({"data": out})


def run(service, requests, slices=1, max_retries=10, **options):
    reader = ArchiveSearchReader({"requests": json.dumps(requests), "slices": str(slices),
                                  "max_retries": str(max_retries), "retry_pause": "0", **options})
    reader.settings.open = lambda req: service
    rows = []
    for part in reader.partitions():
        rows.extend(reader.read(part))
    return rows


def made_up_records():
    # Two records share second 105 and will straddle a page break.
    secs = [100, 101, 103, 105, 105, 107, 110, 111, 111, 115, 120, 130]
    return [{"id": f"r{i}", "created_utc": s} for i, s in enumerate(secs)]


@pytest.mark.parametrize("page", [2, 3, 5, 100])
@pytest.mark.parametrize("slices", [1, 2, 4, 7])
def test_every_record_once_whatever_the_slicing(slices, page):
    recs = made_up_records()
    req = [{"entity_type": "subreddit", "name": "c", "kind": "posts", "start_ms": 100_000, "end_ms": 131_000}]
    rows = run(FakeService(recs, page=page), req, slices)
    assert sorted(r[5] for r in rows) == sorted(r["id"] for r in recs)


def test_range_is_clipped():
    req = [{"entity_type": "subreddit", "name": "c", "kind": "posts", "start_ms": 103_000, "end_ms": 111_000}]
    rows = run(FakeService(made_up_records()), req, 3)
    assert sorted(r[6] for r in rows) == [103, 105, 105, 107, 110]


def test_retries_then_success():
    req = [{"entity_type": "subreddit", "name": "c", "kind": "posts", "start_ms": 0, "end_ms": None}]
    rows = run(FakeService(made_up_records(), fail_first=10), req)
    assert len(rows) == 12


def test_eleventh_failure_in_a_row_fails_the_task():
    req = [{"entity_type": "subreddit", "name": "c", "kind": "posts", "start_ms": 0, "end_ms": None}]
    with pytest.raises(RuntimeError, match="retry budget"):
        run(FakeService(made_up_records(), fail_first=11), req)


def test_a_second_with_more_records_than_a_page_is_never_skipped_silently():
    recs = [{"id": f"d{i}", "created_utc": 200} for i in range(7)] + [{"id": "after", "created_utc": 201}]
    req = [{"entity_type": "author", "name": "u", "kind": "comments", "start_ms": 0, "end_ms": None}]
    with pytest.raises(RuntimeError, match="second 200 of author/u/comments"):
        run(FakeService(recs, page=3), req)
    rows = run(FakeService(recs, page=3), req, dense="report")
    assert [r[5] for r in rows] == ["d0", "d1", "d2", None, "after"]
    assert json.loads(rows[3][7]) == {"dense_second": 200}
    assert len(run(FakeService(recs, page=10), req)) == 8


def test_a_dense_second_is_read_from_both_ends():
    recs = [{"id": f"d{i}", "created_utc": 200} for i in range(5)] + [{"id": "after", "created_utc": 201}]
    req = [{"entity_type": "author", "name": "u", "kind": "comments", "start_ms": 0, "end_ms": None}]
    rows = run(FakeService(recs, page=3), req)
    assert sorted(r[5] for r in rows) == ["after", "d0", "d1", "d2", "d3", "d4"]


def test_a_service_that_only_answers_in_one_order_never_loses_records_silently():
    class OneOrder(FakeService):
        def get_newest(self, req, second):
            return 200, json.dumps({"data": [r for r in self.records if r["created_utc"] == second][: self.page]})

    recs = [{"id": f"d{i}", "created_utc": 200} for i in range(4)]
    req = [{"entity_type": "author", "name": "u", "kind": "posts", "start_ms": 0, "end_ms": None}]
    with pytest.raises(RuntimeError, match="second 200"):
        run(OneOrder(recs, page=3), req)
    assert [r[5] for r in run(OneOrder(recs[:1], page=3), req)] == ["d0"]


def test_a_request_added_at_a_restart_gets_its_whole_history():
    old = {"entity_type": "author", "name": "u", "kind": "posts", "start_ms": 5000}
    new = {"entity_type": "author", "name": "v", "kind": "posts", "start_ms": 1000}
    first = ArchiveSearchStreamReader({"requests": json.dumps([old]), "until_ms": "9000"})
    reached = first.latestOffset()
    second = ArchiveSearchStreamReader({"requests": json.dumps([old, new]), "until_ms": "12000"})
    parts = [s for g in second.partitions(reached, second.latestOffset()) for s in g.slices]
    assert [(s.name, s.lo_ms, s.hi_ms) for s in parts] == [("u", 9000, 12000), ("v", 1000, 12000)]


def test_an_open_request_is_cut_into_several_tasks():
    req = {"entity_type": "author", "name": "u", "kind": "posts", "start_ms": 0, "end_ms": None}
    parts = ArchiveSearchReader({"requests": json.dumps([req]), "slices": "4"}).partitions()
    assert len(parts) == 4 and parts[-1].slices[0].hi_ms is None


def test_slice_range_covers_exactly():
    parts = slice_range(0, 1000, 3)
    assert parts[0][0] == 0 and parts[-1][1] == 1000
    assert all(a[1] == b[0] for a, b in zip(parts, parts[1:]))
    assert slice_range(5, None, 4) == [(5, None)]


def test_page_without_times_moves_on():
    recs = [{"id": "a", "created_utc": 10}, {"id": "b", "created_utc": 20}]

    class NoTimePage(FakeService):
        def get(self, req, after_ms):
            self.calls += 1
            if self.calls == 1:
                return 200, json.dumps({"data": [{"id": "t1"}, {"id": "t2", "created_utc": "soon"}]})
            return super().get(req, after_ms)

    req = [{"entity_type": "subreddit", "name": "c", "kind": "posts", "start_ms": 0, "end_ms": None}]
    rows = run(NoTimePage(recs), req)
    assert sorted(r[5] for r in rows) == ["a", "b", "t1", "t2"]
    assert [r[6] for r in rows if r[5].startswith("t")] == [None, None]


def test_grouped_slices_give_the_same_records():
    recs = made_up_records()
    reqs = [{"entity_type": "subreddit", "name": "c", "kind": "posts", "start_ms": 100_000, "end_ms": 131_000}]
    one_each = sorted(r[5] for r in run(FakeService(recs), reqs, slices=5))
    reader = ArchiveSearchReader({"requests": json.dumps(reqs), "slices": "5", "tasks": "2", "retry_pause": "0"})
    reader.settings.open = lambda req: FakeService(recs)
    parts = reader.partitions()
    assert len(parts) == 2
    grouped = sorted(r[5] for p in parts for r in reader.read(p))
    assert grouped == one_each
