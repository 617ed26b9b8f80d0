import json

from masque.sources import rest


class Scripted:
    """A transport answering from a fixed script of (status, body) per attempt."""

    def __init__(self, answers):
        self.answers = answers
        self.calls = []

    def get(self, request, attempt):
        self.calls.append(attempt)
        if attempt > len(self.answers):
            return None
        status, body = self.answers[attempt - 1]
        return status, body, None


def test_retries_with_backoff_until_a_final_status():
    t = Scripted([(429, ""), (503, ""), (200, '{"status": "OK", "data": []}')])
    waits = []
    rows = rest.fetch_one(t, {"run_id": 1, "batch_no": 0, "quantity": 10}, retry_attempts=3,
                          backoff_factor=0.5, sleep=waits.append)
    assert [r["http_status"] for r in rows] == [429, 503, 200]
    assert waits == [0.5, 1.0]


def test_gives_up_after_retry_attempts_and_does_not_retry_client_errors():
    t = Scripted([(500, "")] * 10)
    rows = rest.fetch_one(t, {"run_id": 1, "batch_no": 0, "quantity": 10}, retry_attempts=3, sleep=lambda s: None)
    assert len(rows) == 4
    t = Scripted([(400, "bad"), (200, "ok")])
    assert len(rest.fetch_one(t, {"run_id": 1, "batch_no": 0, "quantity": 10}, sleep=lambda s: None)) == 1
