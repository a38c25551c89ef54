"""A paged REST API as a Spark data source.

The delivery API serves sorted lists with ``limit`` and ``offset`` and no
total count; the end is the first empty page.  The source splits the page
sequence into ``partitions`` stripes — stripe ``i`` of ``n`` reads pages
``i, i + n, i + 2n, ...`` until it meets an empty page — so pages are fetched
in parallel on executors.  Each row is one API object as the JSON text the API
returned (``page``, ``position``, ``object_value``); typed columns are then
read with ``from_json`` and a declared schema.  If pages shift between reads
an object may repeat, which the staging upsert absorbs.

Fetching is pluggable: option ``fetcher`` names a ``module:function`` taking
``(options, page_number)`` and returning a list of JSON texts.  The default
fetches over HTTP(S) and fails on any non-200 answer, so a broken read never
advances a cursor.  ``saved_pages`` replays responses stored as files.

Options: ``url``, ``page_size`` (50), ``partitions`` (4), ``sort_field``,
``sort_direction`` (asc), ``from`` (optional lower bound, passed through),
``headers`` (JSON object of request headers), ``fetcher``, ``pages_dir``.
"""

from __future__ import annotations

import importlib
import json
import os
import urllib.parse
import urllib.request
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "page int, position int, object_value string"


class PageStripe(InputPartition):
    def __init__(self, first: int, stride: int):
        super().__init__((first, stride))
        self.first = first
        self.stride = stride


def http_pages(options: dict, page: int) -> list[str]:
    """GET one page; raises on a non-200 status or a body that is not a JSON list."""
    size = int(options.get("page_size", 50))
    query = {"limit": size, "offset": page * size}
    if options.get("sort_field"):
        query["sort_field"] = options["sort_field"]
        query["sort_direction"] = options.get("sort_direction", "asc")
    if options.get("from"):
        query["from"] = options["from"]
    url = f"{options['url']}?{urllib.parse.urlencode(query)}"
    headers = json.loads(options.get("headers", "{}"))
    with urllib.request.urlopen(urllib.request.Request(url, headers=headers), timeout=60) as resp:
        if resp.status != 200:
            raise OSError(f"page {page}: HTTP {resp.status}")
        body = json.loads(resp.read().decode("utf-8"))
    if not isinstance(body, list):
        raise ValueError(f"page {page}: expected a JSON list")
    return [json.dumps(obj, ensure_ascii=False) for obj in body]


def saved_pages(options: dict, page: int) -> list[str]:
    """One saved response ``page-<n>.json`` of folder ``pages_dir``; a missing file is an empty page,
    a missing folder an error."""
    folder = options["pages_dir"]
    if not os.path.isdir(folder):
        raise FileNotFoundError(f"no saved pages in {folder}")
    path = os.path.join(folder, f"page-{page}.json")
    if not os.path.exists(path):
        return []
    with open(path, encoding="utf-8") as f:
        body = json.load(f)
    return [json.dumps(obj, ensure_ascii=False) for obj in body]


def _fetcher(options: dict):
    spec = options.get("fetcher")
    if not spec:
        return http_pages
    module, _, func = spec.partition(":")
    return getattr(importlib.import_module(module), func)


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)

    def partitions(self) -> list[InputPartition]:
        n = int(self.options.get("partitions", 4))
        return [PageStripe(i, n) for i in range(n)]

    def read(self, partition: PageStripe) -> Iterator[tuple]:
        fetch = _fetcher(self.options)
        page = partition.first
        while True:
            objects = fetch(self.options, page)
            if not objects:
                return
            for pos, text in enumerate(objects):
                yield (page, pos, text)
            page += partition.stride


class PagedApiDataSource(DataSource):
    """``spark.read.format("paged_api")``: objects of a limit/offset paged JSON API."""

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedApiReader(self.options)


def read_paged_api(spark: SparkSession, **options: str) -> DataFrame:
    """Register the source if needed and read every page of the API."""
    spark.dataSource.register(PagedApiDataSource)
    reader = spark.read.format("paged_api")
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()
