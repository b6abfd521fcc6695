"""The archive search service as a Spark data source, ``archive_search``.

Each export request (entity, kind, time range) is cut into time slices, and
every slice is one input partition: executors page through their slices in
parallel, oldest first, and the driver only plans. A task asks for records
after a cursor, yields the page, and moves the cursor to the last second it
saw, asking that second again so records sharing it across a page break are
neither lost nor repeated (ids already yielded at the boundary are dropped).
A time cursor cannot page within a second, and the service chooses the page
size. So a page that lies in one second is only taken as whole if this slice had
a longer page. If not, the second is asked for again from its end: pages that
meet hold all of it. Pages that don't meet leave records between them, so the
task fails and names the request and the second; with ``dense=report`` it goes
on and yields a row without an id whose ``record`` is ``{"dense_second":
<second>}``.
Records past the slice end are clipped. A failed request (HTTP status other
than 200, a body that is not JSON, or a non-empty ``error``) is retried after
a pause that grows by one step per failure; after ``max_retries`` retries in a
row the task fails, so a broken stream stops the job instead of ending it
short.

The transport is pluggable. ``http`` asks the service at ``base_url``
(``<base_url>/api/<kind>/search`` with ``<entity_type>=<name>``, ``after``,
``before``, ``sort=asc``, ``limit=auto``). ``recorded`` replays saved
responses (a table shaped like ``search_pages``) in receive order, which is
how the source is tested without a network.

Options:

* ``requests``: JSON list of ``{entity_type, name, kind, start_ms, end_ms}``,
  plus ``first_page`` and ``last_page`` of a recorded run to replay;
* ``slices``: time slices per request (default 1);
* ``tasks``: slices are dealt into at most this many tasks (0, the default,
  gives one task per slice);
* ``transport``: ``http`` or ``recorded``, with ``base_url`` or
  ``recorded_path``;
* ``max_retries`` (default 10), ``retry_pause`` (seconds per step, default
  1.0), ``timeout`` (seconds);
* ``dense``: ``fail`` (default) or ``report``;
* as a stream: ``lag_ms`` (default five minutes) and ``until_ms``.
"""

from __future__ import annotations

import json
import sys
import time
from collections.abc import Callable, Iterator
from decimal import Decimal, InvalidOperation

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

SCHEMA = ("entity_type string, name string, kind string, page_no int, pos int, "
          "id string, created_s bigint, record string")
EMPTY_PAGE = '{"data": []}'


class SliceRequest(InputPartition):
    def __init__(self, entity_type: str, name: str, kind: str, lo_ms: int, hi_ms: int | None,
                 pages: tuple[int, int] | None = None):
        super().__init__((entity_type, name, kind, lo_ms, hi_ms, pages))
        self.entity_type, self.name, self.kind = entity_type, name, kind
        self.lo_ms, self.hi_ms = lo_ms, hi_ms
        # For replays: the first and last saved page of the recorded run.
        self.pages = pages


def slice_range(lo_ms: int, hi_ms: int | None, slices: int) -> list[tuple[int, int | None]]:
    """Cut ``[lo_ms, hi_ms)`` into ``slices`` contiguous ranges; an open end
    keeps the last range open."""
    if hi_ms is None or slices <= 1 or hi_ms <= lo_ms:
        return [(lo_ms, hi_ms)]
    step = max(1, -(-(hi_ms - lo_ms) // slices))
    cuts = list(range(lo_ms, hi_ms, step)) + [hi_ms]
    return list(zip(cuts[:-1], cuts[1:]))


def record_seconds(value) -> int | None:
    """A JSON number truncated toward zero; anything else is no time."""
    if isinstance(value, bool) or not isinstance(value, (int, float, Decimal)):
        return None
    try:
        return int(Decimal(str(value)))
    except (InvalidOperation, ValueError, OverflowError):
        return None


class HttpArchiveTransport:
    def __init__(self, base_url: str, timeout: float = 60.0):
        import requests

        self.base_url = base_url.rstrip("/")
        self.timeout = timeout
        self.session = requests.Session()

    def get(self, req: SliceRequest, after_ms: int) -> tuple[int, str]:
        return self._ask(f"{req.kind}/search", _search(req, after_ms, req.hi_ms, "asc"))

    def get_newest(self, req: SliceRequest, second: int) -> tuple[int, str]:
        """A page of one second's records, newest first."""
        return self._ask(f"{req.kind}/search", _search(req, second * 1000 - 1, (second + 1) * 1000, "desc"))

    def lookup(self, question: str, entity_type: str, name: str) -> tuple[int, str]:
        """The time of a name's first record (``earliest``) or facts about it (``info``)."""
        path = "utils/min" if question == "earliest" else LOOKUP_PATHS[entity_type]
        return self._ask(path, {entity_type: name})

    def _ask(self, path: str, params: dict) -> tuple[int, str]:
        try:
            r = self.session.get(f"{self.base_url}/api/{path}", params=params, timeout=self.timeout)
        except Exception as exc:  # a broken connection is a failed attempt
            return 0, f"connection: {type(exc).__name__}"
        return r.status_code, r.text


# Where the service describes a community or a user.
LOOKUP_PATHS = {"subreddit": "subreddits/search", "author": "users/search"}


def _search(req: SliceRequest, after_ms: int, before_ms: int | None, sort: str) -> dict:
    params = {req.entity_type: req.name, "limit": "auto", "sort": sort, "after": str(after_ms)}
    return params if before_ms is None else {**params, "before": str(before_ms)}


class RecordedArchiveTransport:
    """Replays the saved responses of one request chain in receive order.

    Nothing further can be asked, so its pages count as whole."""

    replays = True

    def __init__(self, path: str, req: SliceRequest):
        import pyarrow.dataset as ds

        cond = ((ds.field("entity_type") == req.entity_type) & (ds.field("name") == req.name)
                & (ds.field("kind") == req.kind))
        if req.pages is not None:
            cond = cond & (ds.field("page_id") >= req.pages[0]) & (ds.field("page_id") <= req.pages[1])
        table = ds.dataset(path, format="parquet").to_table(columns=["page_id", "http_status", "body"],
                                                            filter=cond)
        rows = sorted(zip(table.column("page_id").to_pylist(), table.column("http_status").to_pylist(),
                          table.column("body").to_pylist()))
        self._answers = iter([(status, body) for _, status, body in rows])

    def get(self, req: SliceRequest, after_ms: int) -> tuple[int, str]:
        return next(self._answers, (200, EMPTY_PAGE))


def _page_records(status: int, text: str) -> list | None:
    """The records of a usable answer, or None for a failed attempt."""
    if status != 200:
        return None
    try:
        body = json.loads(text, parse_float=Decimal)
    except (ValueError, TypeError):
        return None
    if not isinstance(body, dict) or body.get("error") not in (None, ""):
        return None
    data = body.get("data")
    return data if isinstance(data, list) else []


class SourceSettings:
    """Transport and retry settings shared by the batch and stream readers."""

    def __init__(self, options: dict):
        self.transport = options.get("transport", "http")
        self.base_url = options.get("base_url", "")
        self.recorded_path = options.get("recorded_path", "")
        self.max_retries = int(options.get("max_retries", "10"))
        self.retry_pause = float(options.get("retry_pause", "1.0"))
        self.timeout = float(options.get("timeout", "60"))
        self.report_dense = options.get("dense", "fail") == "report"

    def open(self, req: SliceRequest):
        if self.transport == "recorded":
            return RecordedArchiveTransport(self.recorded_path, req)
        return HttpArchiveTransport(self.base_url, self.timeout)


def _fetch(settings: SourceSettings, ask: Callable[[SliceRequest, int], tuple[int, str]], req: SliceRequest,
           after_ms: int) -> list:
    failures = 0
    while True:
        status, text = ask(req, after_ms)
        records = _page_records(status, text)
        if records is not None:
            return records
        failures += 1
        if failures > settings.max_retries:
            raise RuntimeError(
                f"retry budget exhausted for {req.entity_type}/{req.name}/{req.kind} after {after_ms}: "
                f"status {status}")
        time.sleep(settings.retry_pause * failures)


def _neighbour_time(secs_of: list, pos: int) -> int | None:
    for i in range(pos - 1, -1, -1):
        if secs_of[i] is not None:
            return secs_of[i]
    for i in range(pos + 1, len(secs_of)):
        if secs_of[i] is not None:
            return secs_of[i]
    return None


def _record_id(record) -> str | None:
    rid = record.get("id") if isinstance(record, dict) else None
    return None if rid is None else str(rid)


def rest_of_second(settings: SourceSettings, transport, req: SliceRequest, second: int,
                   page: list) -> list | None:
    """The records of ``second`` that ``page``, read from its start, lacks.

    None if records may lie between the pages from either end, or if the service
    gives both in the same order, which tells nothing about the rest."""
    if getattr(transport, "replays", False):
        return []
    if not hasattr(transport, "get_newest"):
        return None
    oldest = [_record_id(r) for r in page]
    newest = [r for r in _fetch(settings, transport.get_newest, req, second)
              if isinstance(r, dict) and record_seconds(r.get("created_utc")) == second]
    ids = [_record_id(r) for r in newest]
    if not set(ids) & set(oldest) or (len(ids) > 1 and ids == oldest):
        return None
    return [r for r in newest if _record_id(r) not in set(oldest)]


def page_slice(settings: SourceSettings, req: SliceRequest, transport=None) -> Iterator[tuple]:
    """Page through one slice, oldest first, yielding each record once."""
    transport = transport or settings.open(req)
    after = req.lo_ms - 1
    boundary: set[str] = set()
    page_no = 0
    longest = 0
    while True:
        records = _fetch(settings, transport.get, req, after)
        if not records:
            return
        secs_of = [record_seconds(r.get("created_utc")) if isinstance(r, dict) else None for r in records]
        times = [t for t in secs_of if t is not None]
        done = False
        fresh: set[str] = set()
        for pos, rec in enumerate(records):
            if not isinstance(rec, dict):
                continue
            rid = _record_id(rec)
            secs = secs_of[pos]
            # A record without a time is placed by its nearest timed neighbour
            # on the page, so it falls into exactly one slice or window.
            at = secs if secs is not None else _neighbour_time(secs_of, pos)
            if at is not None:
                if at * 1000 < req.lo_ms:
                    continue
                if req.hi_ms is not None and at * 1000 >= req.hi_ms:
                    done = done or secs is not None
                    continue
            if rid is not None and rid in boundary:
                continue
            if rid is not None:
                fresh.add(rid)
            yield (req.entity_type, req.name, req.kind, page_no, pos, rid, secs,
                   json.dumps(rec, ensure_ascii=False, default=str))
        if done:
            return
        if not times:
            # No record on the page has a time to move the cursor to: step one
            # second on (its records go to the quarantine downstream).
            boundary = fresh
            after += 1000
            page_no += 1
            continue
        last = max(times)
        next_after = last * 1000 - 1
        if next_after <= after:
            # The page asked for this second and holds nothing later.
            rest = [] if len(records) < longest else rest_of_second(settings, transport, req, last, records)
            if rest is None:
                if not settings.report_dense:
                    raise RuntimeError(f"second {last} of {req.entity_type}/{req.name}/{req.kind} may hold more "
                                       f"records than a page ({len(records)})")
                yield (req.entity_type, req.name, req.kind, page_no, len(records), None, last,
                       json.dumps({"dense_second": last}))
            for pos, rec in enumerate(rest or [], len(records)):
                yield (req.entity_type, req.name, req.kind, page_no, pos, _record_id(rec), last,
                       json.dumps(rec, ensure_ascii=False, default=str))
            next_after = last * 1000 + 999
        boundary = {str(r.get("id")) for r in records
                    if isinstance(r, dict) and record_seconds(r.get("created_utc")) == last} | fresh
        after = next_after
        longest = max(longest, len(records))
        page_no += 1


class SliceGroup(InputPartition):
    """Several slices paged one after the other by one task."""

    def __init__(self, slices: list[SliceRequest]):
        super().__init__(len(slices))
        self.slices = slices


def group_slices(slices: list[SliceRequest], tasks: int) -> list[SliceGroup]:
    """Deal slices round-robin into at most ``tasks`` groups (0: one each), so
    the slices of one large request still land in different tasks."""
    if tasks <= 0 or tasks >= len(slices):
        return [SliceGroup([s]) for s in slices]
    return [SliceGroup(slices[i::tasks]) for i in range(tasks)]


def read_group(settings: SourceSettings, group: SliceGroup) -> Iterator[tuple]:
    for req in group.slices:
        yield from page_slice(settings, req)


class ArchiveSearchReader(DataSourceReader):
    def __init__(self, options: dict):
        self.requests = json.loads(options.get("requests", "[]"))
        self.slices = int(options.get("slices", "1"))
        self.tasks = int(options.get("tasks", "0"))
        self.settings = SourceSettings(options)

    def partitions(self) -> list[SliceGroup]:
        parts = []
        for r in self.requests:
            pages = (int(r["first_page"]), int(r["last_page"])) if "first_page" in r else None
            first, end = int(r.get("start_ms") or 0), r.get("end_ms")
            # An open request is cut up to now; its last slice stays open.
            cuts = slice_range(first, int(time.time() * 1000) if end is None else end, self.slices)
            if end is None:
                cuts[-1] = (cuts[-1][0], None)
            parts.extend(SliceRequest(r["entity_type"], r["name"], r["kind"], lo, hi, pages) for lo, hi in cuts)
        return group_slices(parts, self.tasks)

    def read(self, partition: SliceGroup) -> Iterator[tuple]:
        return read_group(self.settings, partition)


class ArchiveSearchStreamReader(DataSourceStreamReader):
    """Incremental ingestion by event-time cursor.

    The offset holds one time in epoch milliseconds per request. Each
    micro-batch covers the window from a request's last time to its new one,
    cut into ``slices`` and paged as in the batch reader, so windows never
    overlap and a record belongs to exactly one batch. A request that joins at
    a restart is not in the last offset and begins at its own ``start_ms``.
    The newest offset stays ``lag_ms`` behind the clock so late
    records can still arrive, and never passes ``until_ms`` when that is set;
    with ``trigger(availableNow=True)`` the stream stops once caught up, and a
    restart resumes from the offset in its checkpoint.
    """

    def __init__(self, options: dict):
        self.requests = json.loads(options.get("requests", "[]"))
        self.settings = SourceSettings(options)
        self.tasks = int(options.get("tasks", "0"))
        self.slices = int(options.get("slices", "1"))
        self.lag_ms = int(options.get("lag_ms", "300000"))
        self.until_ms = int(options["until_ms"]) if options.get("until_ms") else None

    @staticmethod
    def key(request: dict) -> str:
        parts = [request["entity_type"], request["name"], request["kind"], request.get("first_page")]
        return json.dumps([p for p in parts if p is not None])

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        now = int(time.time() * 1000) - self.lag_ms
        if self.until_ms is not None:
            now = min(now, self.until_ms)
        return {self.key(r): max(now, int(r.get("start_ms") or 0)) for r in self.requests}

    def partitions(self, start: dict, end: dict) -> list[SliceGroup]:
        parts = []
        for r in self.requests:
            key, first = self.key(r), int(r.get("start_ms") or 0)
            lo = max(int(start.get(key, first)), first)
            # A request missing from a replayed batch's end joins in a later one.
            hi = int(end.get(key, lo))
            hi = hi if r.get("end_ms") is None else min(hi, int(r["end_ms"]))
            if hi > lo:
                pages = (int(r["first_page"]), int(r["last_page"])) if "first_page" in r else None
                parts.extend(SliceRequest(r["entity_type"], r["name"], r["kind"], a, b, pages)
                             for a, b in slice_range(lo, hi, self.slices))
        return group_slices(parts, self.tasks)

    def read(self, partition: SliceGroup) -> Iterator[tuple]:
        return read_group(self.settings, partition)

    def commit(self, end: dict) -> None:
        pass


class ArchiveSearchSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "archive_search"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> ArchiveSearchReader:
        return ArchiveSearchReader(self.options)

    def streamReader(self, schema) -> ArchiveSearchStreamReader:
        return ArchiveSearchStreamReader(self.options)


def register_source(spark: SparkSession) -> None:
    """Make the ``archive_search`` format known to a session.

    The process that plans a streaming source may start in any folder and does
    not see files added to the session, so the class travels by value.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(ArchiveSearchSource)
