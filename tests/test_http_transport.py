"""The requests-based transport maps answers and errors to (status, error) without raising."""

import pytest

from custrelay.sources.http import RequestsTransport

requests = pytest.importorskip("requests")


class FakeResponse:
    def __init__(self, status, reason):
        self.status_code = status
        self.reason = reason


def test_status_and_error_mapping(monkeypatch):
    calls = []

    def fake_post(self, url, data=None, headers=None, timeout=None):
        calls.append((url, data, timeout))
        body = data.decode("utf-8")
        if "timeout" in body:
            raise requests.exceptions.ReadTimeout("Read timed out. (read timeout=10)")
        if "refused" in body:
            raise requests.exceptions.ConnectionError("connection refused")
        status = {"ok": 200, "moved": 304, "bad": 400, "boom": 500}[body.strip('"')]
        return FakeResponse(status, "Reason")

    monkeypatch.setattr(requests.Session, "post", fake_post)
    send = RequestsTransport("http://intake.invalid/customer")()
    assert send('"ok"') == (200, None)
    assert send('"moved"') == (304, None)
    code, err = send('"bad"')
    assert code == 400 and err
    code, err = send('"boom"')
    assert code == 500 and err
    code, err = send('"timeout"')
    assert code is None and "timed out" in err
    code, err = send('"refused"')
    assert code is None and err
    assert all(t == 10.0 for _, _, t in calls)
