import random
import re

import pytest

from tagjoy.llm.urlrules import judge_urls

RULES = "host string, path string, verdict string"
URLS = "page_id long, url string, key string, block string"


def expected(url, rules):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fit = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules
           if (h in ("", host) or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fit)[3:] if fit else (None, "allow")))


@pytest.mark.parametrize("blocks", [1, 7, 40])
def test_same_as_trying_every_rule(spark, blocks):
    rng = random.Random(blocks)
    labels, folders = ["a", "b", "a-b", "ab", "com", "é", ""], ["", "/", "/x", "/x/", "/x/y", "/é"]
    host = lambda: ".".join(rng.choice(labels[:-1]) for _ in range(rng.randint(1, 4)))
    rules = list({(host(), rng.choice(folders)): None for _ in range(40)})
    rules = [(h, p, rng.choice(["allow", "block"])) for h, p in rules]
    urls = [f"http://{host()}{rng.choice(folders)}{rng.choice(['', '?q=/', '#://b', 'z'])}" for _ in range(400)]
    urls += ["https://A.COM/x/Y"] * 200 + [None, "", "a.com/x", "://", "x://a://b/x", "x://.com/x", "x://a..com./", "x://\n/x"]
    pages = spark.createDataFrame([(i, u, "clash", None) for i, u in enumerate(urls)], URLS)
    rows = sorted(judge_urls(pages, spark.createDataFrame(rules, RULES), blocks=blocks).collect())
    assert [tuple(r)[1:] for r in rows] == [expected(u, rules) for u in urls]


def test_missing_parts_and_repeated_rules(spark):
    pages = spark.createDataFrame([(None, "x://a.b/c", "", ""), (None, "x://a.b/c", "", "")], URLS)
    judge = lambda rules: [tuple(r)[3:] for r in judge_urls(pages, spark.createDataFrame(rules, RULES), "block").collect()]
    assert judge([]) == [(None, "block")] * 2
    assert judge([(None, None, "allow")]) == [("", "allow")] * 2
    assert judge([("b", "/", "block"), ("b", "/", "allow"), ("b", "/", "allow")]) == [("b/", "block")] * 2
    assert judge_urls(pages.limit(0), spark.createDataFrame([("b", "/", "block")], RULES)).collect() == []
