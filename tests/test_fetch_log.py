"""Outcomes of recorded tries and shared fetches, against a plain loop over the requests."""

import random
from datetime import datetime, timedelta

import pytest

from wirelake.plans.refresh import fetch_payloads
from wirelake.sources.fetch_log import landed_replies, serving_fetches
from wirelake.sources.replies import read_table

REQUESTS = "request_id long, service string, url string, requested_at timestamp"
TRIES = "request_id long, try_no long, answered_at timestamp, status int, body string, error string"
START = datetime(2024, 3, 1)


def outcome(tries, most=10):
    """Number of tries made, whether the last one worked, and its answer."""
    last = 0, False, (None, None, None)
    for no, status, body, error in sorted(set(tries), key=lambda t: t[0])[:most]:
        last = no, status == 200 and bool(body and body.strip()), (status, body, error)
        if last[1]:
            break
    return last


def made_up_log(n, seed):
    """Requests of a few URLs, one of them very often, with failures of every kind, ties and repeated tries."""
    draw = random.Random(seed)
    requests, tries = [], []
    for i in draw.sample(range(n), n):
        url = draw.choice(["hot", "hot", "a", "b", f"rare{i % 9}"])
        requests.append((i, "page", url, START + timedelta(minutes=draw.randrange(0, 3 * n if url != "hot" else n))))
        for no in range(1, draw.choice([0, 2, 3, 14]) + 1):
            status, body = draw.choice([(200, "text"), (200, " \n"), (200, None), (503, "busy"), (404, "gone"), (None, None)])
            tries += [(i, no, START, status, body, None if status else "timeout")] * draw.choice([1, 1, 2])
    return requests, draw.sample(tries, len(tries))


@pytest.mark.parametrize("seed", [1, 2])
def test_replies_and_shared_fetches_equal_a_plain_loop(spark, seed):
    requests, tries = made_up_log(500, seed)
    found = {i: outcome([(no, *answer) for j, no, _, *answer in tries if j == i]) for i, *_ in requests}
    asked = spark.createDataFrame(requests, REQUESTS)
    replies = landed_replies(asked, spark.createDataFrame(tries, TRIES)).cache()
    assert {r.request_id: (r.attempts, r.succeeded, (r.status, r.body, r.error)) for r in replies.collect()} == found

    fetches, last = {}, {}
    for i, _, url, at in sorted(requests, key=lambda r: (r[3], r[0])):
        begun, worked, fetch = last.get(url, (at, False, None))
        if not (worked and at - begun <= timedelta(minutes=60)):
            fetch = i
            last[url] = at, found[i][1], i
        fetches[i] = fetch
    served = serving_fetches(asked, replies).collect()
    assert len(served) == len(requests) and {r.request_id: r.fetch_id for r in served} == fetches
    assert sum(i != f for i, f in fetches.items()) > 100


def test_no_requests(spark):
    asked, tries = spark.createDataFrame([], REQUESTS), spark.createDataFrame([], TRIES)
    assert serving_fetches(asked, landed_replies(asked, tries)).count() == 0


def test_every_service_is_fetched(spark, sf0001):
    landed = fetch_payloads(spark, sf0001)
    assert landed.count() == read_table(spark, sf0001, "fetch_requests").count()
    assert {r.service for r in landed.select("service").distinct().collect()} == {
        "market", "headlines", "feed", "page", "air", "weather", "company"
    }
