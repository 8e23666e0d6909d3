"""A Spark data source that reads a provider table through its paged HTTP API.

``spark.read.format("tidemark_pages")`` plans one partition per group of page requests and
fetches the pages on the executors, in parallel. It yields raw page responses with the
columns of the recorded ``page_bodies`` table, so the same Spark jobs unnest, conform and
type them (:func:`tidemark.sources.pages.unnest_pages`). Parsing stays in Spark: the source
only fetches.

Options:

* ``url``: request template with ``{table}``, ``{offset}``, ``{limit}``, ``{order}`` (the
  ``order_by`` option, default ``ctid``) and ``{since}`` (``yyyyMMdd``, empty without a
  delta), e.g.
  ``https://api.example/v1/data?nom={table}&f=json&skip={offset}&top={limit}``.
* ``table``, ``dialect`` (``offset`` or ``ordered``), ``page_size`` (default 99).
* ``count``: rows the status report announces. Without it, the offset dialect fetches the
  first page on the driver and uses its ``data.count``; the ordered dialect reads in one
  partition, page after page, until a page comes back short.
* ``pages_per_partition`` (default 1), ``headers`` (JSON object of request headers),
  ``timeout`` seconds (default 60), ``fetch_id`` (default 0).

Parallel offset paging is only correct while the source holds still: read after the
provider's report says the extraction finished, and compare the rows received with the count
(:func:`tidemark.sources.pages.page_count_check`). A page that can't be read fails its task, which fetches its pages again.
"""

from __future__ import annotations

import datetime as _dt
import json
import time
import urllib.error
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = (
    "fetch_id long, page_id long, table_name string, dialect string, page_no int, request_offset long, "
    "page_size int, http_status int, fetched_at timestamp_ntz, body string"
)


def _fetch(url: str, headers: dict, timeout: float, tries: int = 3, wait: float = 1.0) -> tuple[int, str]:
    """A page's status and body. A page that fails ``tries`` times fails the task, which Spark
    runs again; a read never goes on without one of its pages."""
    req = urllib.request.Request(url, headers=headers)
    for left in reversed(range(tries)):
        try:
            with urllib.request.urlopen(req, timeout=timeout) as r:
                return int(getattr(r, "status", None) or 200), r.read().decode("utf-8")
        except (urllib.error.URLError, TimeoutError, ConnectionError) as e:
            if not left:
                raise RuntimeError(f"page {url} could not be read: {e}") from e
            time.sleep(wait)
    raise AssertionError("unreachable")


#: Tasks of one read at most; a table with more pages gives each task more of them.
MOST_PARTITIONS = 10_000


class _Pages(InputPartition):
    def __init__(self, pages: range):
        self.pages = pages


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.table = options["table"]
        self.dialect = options.get("dialect", "offset")
        self.page_size = int(options.get("page_size", 99))
        self.per_partition = max(1, int(options.get("pages_per_partition", 1)))
        self.headers = json.loads(options.get("headers", "{}"))
        self.timeout = float(options.get("timeout", 60))
        self.fetch_id = int(options.get("fetch_id", 0))
        self.since = (options.get("since") or "").replace("-", "")[:8]
        self.count = int(options["count"]) if options.get("count") not in (None, "") else None
        self.order_by = options.get("order_by", "ctid")

    def _url(self, offset: int) -> str:
        return self.url.format(table=self.table, offset=offset, limit=self.page_size, since=self.since,
                               order=self.order_by)

    def _announced(self) -> int:
        status, body = _fetch(self._url(0), self.headers, self.timeout)
        if status != 200:
            raise RuntimeError(f"first page of {self.table} answered {status}")
        data = json.loads(body).get("data") or {}
        return int(data.get("count") or 0)

    def partitions(self):
        if self.count is None and self.dialect == "ordered":
            return [_Pages(range(0))]
        count = self.count if self.count is not None else self._announced()
        pages = max(1, -(-count // self.page_size))
        each = max(self.per_partition, -(-pages // MOST_PARTITIONS))
        return [_Pages(range(first, min(first + each, pages))) for first in range(0, pages, each)]

    def _sequential(self):
        page_no, offset = 0, 0
        while True:
            status, body = _fetch(self._url(offset), self.headers, self.timeout)
            now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
            yield (self.fetch_id, (self.fetch_id << 32) + page_no, self.table, self.dialect, page_no, offset,
                   self.page_size, status, now, body)
            rows = json.loads(body)
            if not isinstance(rows, list):
                raise RuntimeError(f"page {page_no} of {self.table} is not a JSON array")
            if len(rows) < self.page_size:
                return
            page_no, offset = page_no + 1, offset + self.page_size

    def read(self, partition: _Pages):
        if not partition.pages and self.count is None and self.dialect == "ordered":
            yield from self._sequential()
            return
        for page_no in partition.pages:
            offset = page_no * self.page_size
            status, body = _fetch(self._url(offset), self.headers, self.timeout)
            now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
            yield (self.fetch_id, (self.fetch_id << 32) + page_no, self.table, self.dialect, page_no, offset,
                   self.page_size, status, now, body)


class PagedApiSource(DataSource):
    """Reads one provider table through its paged API (see the module documentation)."""

    @classmethod
    def name(cls) -> str:
        return "tidemark_pages"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return PagedApiReader(self.options)


def register(spark) -> None:
    """Make ``spark.read.format("tidemark_pages")`` available in this session."""
    spark.dataSource.register(PagedApiSource)


def read_pages(spark, url: str, table: str, dialect: str = "offset", page_size: int = 99,
               count: int | None = None, since: str | None = None, **options):
    """The raw page responses of one table read through its paged API."""
    register(spark)
    r = spark.read.format("tidemark_pages").option("url", url).option("table", table).option(
        "dialect", dialect).option("page_size", page_size)
    if count is not None:
        r = r.option("count", count)
    if since:
        r = r.option("since", since)
    for k, v in options.items():
        r = r.option(k, v)
    return r.load()
