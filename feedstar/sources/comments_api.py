"""The comments REST API as a Spark data source, fetched on the executors.

Each endpoint is one input partition: an executor performs one GET (with a
timeout and a user agent) and emits one raw response row -- endpoint,
request time, HTTP status and body -- exactly the shape of a stored response
log.  Nothing is decoded here; ``operators.comments`` decodes bodies strictly
afterwards.  A request without an answer gives status 0 and no body, an answer
that is not UTF-8 no body; ``request_error`` keeps the message of either, so
that one endpoint never fails the others.  There is no paging, retry or
authentication.

Usage::

    spark.dataSource.register(CommentsApiSource)
    raw = (spark.read.format("comments_api")
           .option("base_url", "https://api.example.test/")
           .option("endpoints", '["comments?postId=1", "comments?postId=2"]')
           .load())
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import urllib.error
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "response_id bigint, endpoint string, requested_at timestamp, http_status int, body string, request_error string"
TIMEOUT_SECONDS = 30
USER_AGENT = "feedstar-comments/1.0"


class EndpointPartition(InputPartition):
    def __init__(self, index: int, endpoint: str):
        super().__init__(index)
        self.index = index
        self.endpoint = endpoint


class CommentsApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.base_url = options.get("base_url", "")
        self.endpoints = json.loads(options.get("endpoints", "[]"))
        self.timeout = float(options.get("timeout_seconds", TIMEOUT_SECONDS))

    def partitions(self):
        return [EndpointPartition(i, e) for i, e in enumerate(self.endpoints)]

    def read(self, partition: EndpointPartition):
        requested = dt.datetime.now(dt.timezone.utc)
        status, body, error = 0, None, None
        try:
            url = self.base_url + partition.endpoint
            request = urllib.request.Request(url, headers={"User-Agent": USER_AGENT, "Accept": "application/json"})
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                status = getattr(response, "status", None) or 200
                body = response.read().decode("utf-8")
        except urllib.error.HTTPError as failure:
            status, error = failure.code, f"HTTP status {failure.code}: {failure.reason}"
        except (OSError, ValueError, http.client.HTTPException) as failure:
            error = f"{type(failure).__name__}: {failure}"
        yield (partition.index + 1, partition.endpoint, requested, status, body, error)


class CommentsApiSource(DataSource):
    """``format("comments_api")``: one raw response row per endpoint."""

    @classmethod
    def name(cls) -> str:
        return "comments_api"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return CommentsApiReader(self.options)
