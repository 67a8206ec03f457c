import random
from collections import Counter

import pytest

from churnkit.llm.url_rules import PAGE_RULES, judge_urls

#: Addresses made up for the tests.
URLS = [
    None, "", "no-scheme/x", "https://", "https://EXAMPLE.net/en/a", "http://www.example.net/en/x?q=/de/", "x://net", "x://net/",
    "x://anet/", "https://a.b.example.com/de/1#f", "https://example.com/de", "https://example.com?x=/de/", "https://example.com#/de/",
    "https://m.example.org/fr/", "https://org/fr/x", "ftp://u:p@h.net:80/x", "https://h.net/x://example.com/de/", "a\nb://x.net/\nc",
    "https://.net/", "https://net./", "https://ünï.ORG/fr/é", "https://" + "a." * 300 + "net/" + "p/" * 2000,
]


def by_hand(url, rules, unlisted="allow"):
    if url is None or "://" not in url:
        return "", "", None, unlisted
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    if not fits:
        return host, path, None, unlisted
    best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0])))
    return host, path, best[0] + best[1], best[2]


def test_equals_trying_every_rule(spark):
    rows = [(k, url, "x", "y") for k, url in enumerate(URLS)] + [(4, URLS[4], "x", "y"), (None, URLS[9], "x", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, rule string")
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    expected = Counter((k, *by_hand(url, PAGE_RULES)) for k, url, _, _ in rows)
    assert Counter(map(tuple, judge_urls(pages, rules).collect())) == expected
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert judge_urls(pages, rules.limit(0)).where("verdict = 'allow' and rule is null").count() == len(rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_many_rules(spark, seed):
    rng = random.Random(seed)
    name = lambda n: ".".join(rng.choice("abcd") for _ in range(rng.randint(1, n)))
    path = lambda n: "/" + "".join(rng.choice("xy/") for _ in range(rng.randint(0, n)))
    rules = list({(h, p): (h, p, rng.choice(["allow", "block"])) for h, p in ((name(3), path(3)) for _ in range(300))}.values())
    urls = [(k, f"http://{name(5)}{path(6)}") for k in range(2000)]
    result = judge_urls(
        spark.createDataFrame(urls, "page_id long, url string"),
        spark.createDataFrame(rules, "host string, path string, verdict string"),
        "unknown",
    )
    assert {tuple(row) for row in result.collect()} == {(k, *by_hand(url, rules, "unknown")) for k, url in urls}
