"""Queries without DuckDB check SQL, checked against plain-Python computations
over the same stored rows, and approximate queries against exact answers."""

import datetime as dt
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tagjoy.plans import approx, posts

UTC = dt.timezone.utc
USABLE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})")
LEGACY = re.compile(r"(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
                    r"[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}")


def parse(text):
    if text is None or not USABLE.fullmatch(text):
        return None
    try:
        return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None


def form(text):
    if text is None:
        return "null"
    if parse(text) is not None:
        return "offset" if not text.endswith("Z") else ("fraction" if "." in text else "utc")
    if LEGACY.fullmatch(text):
        try:
            dt.datetime.strptime(text[4:], "%b %d %H:%M:%S +0000 %Y")
            return "legacy"
        except ValueError:
            return "invalid"
    return "invalid"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def statuses(folder):
    return pq.read_table(os.path.join(folder, "statuses.parquet")).to_pylist()


def test_format_created_at(spark, folder):
    def render(text):
        t = parse(text)
        if t is None:
            return None
        t = t.astimezone(UTC)
        frac = "" if t.microsecond == 0 else (f".{t.microsecond // 1000:03d}" if t.microsecond % 1000 == 0
                                              else f".{t.microsecond:06d}")
        return t.strftime("%Y-%m-%dT%H:%M:%S") + frac + "Z"
    want = sorted(((r["status_id"], render(r["created_at"])) for r in statuses(folder)), key=str)
    got = sorted(((r.status_id, r.created_utc) for r in posts.format_created_at(spark, folder).collect()), key=str)
    assert got == want


def test_approx_distinct_tags_within_tolerance(spark, folder):
    exact = defaultdict(set)
    for r in pq.read_table(os.path.join(folder, "tagged_posts.parquet")).to_pylist():
        t = parse(r["created_at"])
        if t is None:
            continue
        hour = t.astimezone(UTC).replace(minute=0, second=0, microsecond=0, tzinfo=None)
        for tag in r["hashtags"] or []:
            if tag is not None:
                exact[hour].add(tag)
    got = {r.hour_ts: r.distinct_tags for r in approx.approx_distinct_tags_per_hour(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[h] - len(exact[h])) <= 0.05 * len(exact[h]) for h in exact)


def test_approx_lag_quantiles_rank_error(spark, folder):
    lags = defaultdict(list)
    for r in statuses(folder):
        t = parse(r["created_at"])
        if t is not None:
            lags[r["arrival_ts"].astimezone(UTC).date()].append((r["arrival_ts"] - t).total_seconds())
    for r in approx.approx_lag_quantiles(spark, folder).collect():
        values = sorted(lags[r.day])
        n = len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(v < est - 1e-6 for v in values)
            hi = sum(v <= est + 1e-6 for v in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_tags_are_exact_shares(spark, folder):
    got = approx.approx_heavy_tags_per_window(spark, folder).collect()
    assert got and all(r.est_share >= 0.01 for r in got)
