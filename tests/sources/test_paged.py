"""Tests for the paginated HTTP client, using fake sites backed by files or stub functions."""

import json
import urllib.error
import urllib.request
from collections import Counter
from unittest.mock import Mock

from siftmill.plans.staff import departments
from siftmill.plans.staff.fetching import fetch_all
from siftmill.sources import paged
from siftmill.sources.paged import (
    SITE_DIRECTORY,
    HttpService,
    RecordedService,
    RetryPolicy,
)
from siftmill.sources.tables import API_RESPONSES
from tests.builders import write_text
from tests.comparing import rows


def flaky_sites(call_log_path):
    """Return a GET stub that serves three pages per site.

    On page 2, ``flaky`` fails twice before succeeding and ``down`` always fails.
    """

    def fake_get(url: str, timeout_seconds: float) -> tuple[int | None, str | None]:
        with call_log_path.open("a") as call_log:
            call_log.write(url + "\n")
        attempt = call_log_path.read_text().splitlines().count(url)
        if "departments" in url:
            return 200, '{"data": [{"id": 1, "name": "Packing"}]}'
        page = int(url.partition("?page=")[2].partition("&")[0])
        if page == 2 and url.startswith("down"):
            return 503, "{}"
        if page == 2 and attempt < 3:
            return [(None, None), (200, '{"data": [')][attempt - 1]
        return 200, json.dumps(
            {"data": [{"id": page}], "pagination": {"total_pages": 3}}
        )

    return fake_get


def test_retries_only_failed_requests_after_delay(frame, tmp_path, monkeypatch):
    mock_time = Mock()
    monkeypatch.setattr(paged, "time", mock_time)
    sites_df = frame(SITE_DIRECTORY.ddl, [(1, "flaky"), (2, "down")])
    service = HttpService(sites_df, connections=2, get=flaky_sites(tmp_path / "calls"))

    result = fetch_all(service, RetryPolicy(pause_seconds=0.25))

    assert rows(result.audit) == [(1, 4, 2, 0, 3, 3, True), (2, 4, 2, 1, 2, 2, False)]
    assert rows(result.employees(), "site_id", "id") == [(1, 1), (1, 2), (1, 3)]
    call_counts = Counter((tmp_path / "calls").read_text().splitlines())
    assert call_counts["down/api/employees?page=2&per_page=20"] == 3
    assert sorted(call_counts.values()) == [1] * 6 + [3] * 2
    assert [call.args for call in mock_time.sleep.call_args_list] == [(0.25,), (0.25,)]


def test_departments_are_fetched_without_pagination(frame, tmp_path):
    def fake_get(url: str, timeout_seconds: float) -> tuple[int, str]:
        records = [
            {"id": department_id}
            for department_id in range(20 if "per_page" in url else 45)
        ]
        return 503 if url.startswith("down") else 200, json.dumps({"data": records})

    sites_df = frame(SITE_DIRECTORY.ddl, [(1, "up"), (2, "down")])
    service = HttpService(sites_df, connections=2, get=fake_get)
    result = departments.run(service, str(tmp_path), RetryPolicy(pause_seconds=0))
    assert rows(result["department_master"]) == [(1, n + 1, n, None) for n in range(45)]
    assert rows(result["failed_sites"]) == [(2,)]


def test_http_get_returns_failures_instead_of_raising(tmp_path, monkeypatch):
    write_text(tmp_path / "page", '{"name": "é"}')
    assert paged.http_get((tmp_path / "page").as_uri(), 1) == (200, '{"name": "é"}')
    assert paged.http_get((tmp_path / "absent").as_uri(), 1) == (None, None)
    http_error = urllib.error.HTTPError("url", 503, "busy", {}, None)
    monkeypatch.setattr(
        urllib.request, "urlopen", Mock(side_effect=[http_error, TimeoutError()])
    )
    assert [paged.http_get("url", 1) for _ in range(2)] == [(503, None), (None, None)]


def test_replay_handles_huge_page_count_without_enumerating_pages(frame):
    first_page = json.dumps({"pagination": {"total_pages": 10**12}})
    responses_df = frame(
        API_RESPONSES.ddl, [(1, 1, "/api/employees", 1, 200, first_page)]
    )
    audit_df = fetch_all(RecordedService(responses_df)).audit
    assert rows(audit_df, "requests", "unanswered") == [(10**12 + 1, 10**12)]
