"""Clients for paginated JSON APIs, called over HTTP or replayed from recorded responses.

Each request is a DataFrame row, so fetching thousands of sites is distributed across the cluster.
"""

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, min_by, when

from siftmill.functions.web import is_error
from siftmill.operators.custom import apply_row_udf, register_module_by_value
from siftmill.operators.dedup import top_n_per_key
from siftmill.operators.joins import lookup_join
from siftmill.operators.nested import with_parsed_json
from siftmill.operators.reshape import explode_range, union_by_name
from siftmill.sources.tables import Table
from siftmill.workspace import materialize_with_metrics

SITE_DIRECTORY = Table("site_directory", "site_id BIGINT, base_url STRING")


@dataclass(frozen=True)
class Endpoint:
    """An API path served by every site, and the schema of a valid response.

    An unpaginated endpoint is called without pagination parameters and treated as page 1.
    """

    path: str
    schema: str
    is_paged: bool = True


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of attempts per request, including the first, and the retry delay."""

    attempts: int = 3
    pause_seconds: float = 1.0

    def __post_init__(self):
        if self.attempts < 1 or self.pause_seconds < 0:
            raise ValueError(
                "a request needs at least one attempt, and a pause cannot be negative"
            )


class PagedService(Protocol):
    """A set of sites that expose the same paginated endpoints."""

    def sites(self) -> DataFrame:
        """Return one row per ``site_id``."""

    def fetch(
        self,
        endpoint: Endpoint,
        first_page: int,
        last_pages: DataFrame | None,
        retry: RetryPolicy,
    ) -> DataFrame:
        """Fetch pages from ``first_page`` through each site's ``last_page``.

        If ``last_pages`` is ``None``, fetch only ``first_page`` from every site.

        Returns ``site_id``, ``page``, ``failed_attempts`` and the parsed response (``answer``) for
        each request that got a status below 400 and a valid body within the retry limit.
        """


def _parse_responses(attempts: DataFrame, endpoint: Endpoint) -> DataFrame:
    ok_body = when(~is_error("http_status"), col("body"))
    parsed = with_parsed_json(
        attempts.withColumn("body", ok_body), "body", endpoint.schema, "answer"
    )
    return parsed.drop("http_status", "body")


@dataclass(frozen=True)
class RecordedService:
    """Replays recorded ``responses``, one row per attempt. Unrecorded attempts count as failures.

    Retry delays already elapsed during recording, so they are skipped on replay.
    """

    responses: DataFrame

    def sites(self) -> DataFrame:
        return self.responses.select("site_id").distinct()

    def fetch(
        self,
        endpoint: Endpoint,
        first_page: int,
        last_pages: DataFrame | None,
        retry: RetryPolicy,
    ) -> DataFrame:
        page = col("page")
        request_keys = ["site_id", "page"]
        recorded = self.responses.filter(col("endpoint") == endpoint.path)
        if last_pages is None:
            matching = recorded.filter(page == first_page)
        else:
            joined = lookup_join(
                recorded.filter(page >= first_page), last_pages, ["site_id"], "inner"
            )
            matching = joined.filter(page <= col("last_page"))
        attempts = top_n_per_key(
            matching, request_keys, ["response_no"], retry.attempts, "attempt"
        )
        return (
            _parse_responses(attempts, endpoint)
            .filter(col("answer").isNotNull())
            .groupBy(*request_keys)
            .agg(
                (F.min("attempt") - 1).alias("failed_attempts"),
                min_by("answer", "attempt").alias("answer"),
            )
        )


def http_get(url: str, timeout_seconds: float) -> tuple[int | None, str | None]:
    """GET ``url`` and return its status and body. Both are ``None`` without a complete response."""
    try:
        with urllib.request.urlopen(url, timeout=timeout_seconds) as response:
            return response.status or 200, response.read().decode()
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, http.client.HTTPException, UnicodeDecodeError):
        return None, None


@dataclass(frozen=True)
class HttpService:
    """Calls the sites in ``directory`` (``site_id``, ``base_url``) from the executors.

    Requests are sent in rounds, with at most ``connections`` in flight, and each round retries only
    the previous round's failures. Rounds are checkpointed, so a later executor loss never refetches
    a page. Retry delays run on the driver, so they do not block tasks.
    """

    directory: DataFrame
    page_size: int = 20
    timeout_seconds: float = 30.0
    connections: int = 64
    get: Callable[[str, float], tuple[int | None, str | None]] = http_get

    def sites(self) -> DataFrame:
        return self.directory.select("site_id")

    def fetch(
        self,
        endpoint: Endpoint,
        first_page: int,
        last_pages: DataFrame | None,
        retry: RetryPolicy,
    ) -> DataFrame:
        if last_pages is None:
            pending = self.directory.withColumn("page", lit(first_page).cast("bigint"))
        else:
            page_ranges = self.directory.join(last_pages, "site_id")
            pending = explode_range(
                page_ranges, lit(first_page), col("last_page"), "page"
            )
        is_failed = col("answer").isNull()
        successful_dfs = []
        for failed_attempts in range(retry.attempts):
            if failed_attempts:
                time.sleep(retry.pause_seconds)
            responses = _parse_responses(self._send(pending, endpoint), endpoint)
            responses, metrics = materialize_with_metrics(
                responses, failures=count_if(is_failed)
            )
            successful_dfs.append(
                responses.filter(~is_failed).withColumn(
                    "failed_attempts", lit(failed_attempts)
                )
            )
            if not metrics["failures"]:
                break
            pending = responses.filter(is_failed)
        return union_by_name(successful_dfs).select(
            "site_id", "page", "failed_attempts", "answer"
        )

    def _send(self, requests: DataFrame, endpoint: Endpoint) -> DataFrame:
        register_module_by_value(__name__)
        get = self.get
        page_size = self.page_size
        timeout = self.timeout_seconds
        path, is_paged = endpoint.path, endpoint.is_paged

        def fetch_page(base_url: str, page: int) -> tuple[int | None, str | None]:
            query = f"?page={page}&per_page={page_size}" if is_paged else ""
            return get(base_url + path + query, timeout)

        response = apply_row_udf(
            fetch_page,
            ["base_url", "page"],
            "http_status INT, body STRING",
            deterministic=False,
        )
        return (
            requests.repartition(self.connections, "site_id", "page")
            .select("site_id", "base_url", "page", response.alias("response"))
            .select("site_id", "base_url", "page", "response.*")
        )
