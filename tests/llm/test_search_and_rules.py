import random

from pyspark.sql import functions as F

from tidemark.llm import maxscore, url_rules


def _brute_force(queries, candidates, k):
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = []
    for q, v in queries:
        best = sorted(((-dot(v, w), i) for i, w in candidates if i != q))[:k]
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(found)


def test_top_matches_equal_brute_force(spark):
    rng = random.Random(4)
    vector = lambda: [rng.choice([0, 0, rng.randint(-9, 9)]) for _ in range(rng.choice([12, 12, 12, 7]))]
    rows = [(i, vector()) for i in range(300)] + [(300 + i, [1] * 12) for i in range(40)] + [(900, []), (901, [0] * 12)]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    queries = [r for r in rows if r[0] % 20 == 0 or r[0] == 901]
    for k in (1, 5, 400):
        got = maxscore.top_matches(table.where("id % 20 = 0 or id = 901"), table, k=k, shard_rows=50, block_rows=10)
        assert sorted(map(tuple, got.collect())) == _brute_force(queries, rows, k)


def test_top_matches_skips_unusable_vectors(spark):
    rows = [(0, [1.0]), (1, None), (2, [float("nan")]), (3, [None]), (4, [float("inf")]), (5, [2.0])]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    assert [r.id for r in table.where(maxscore.usable(F.col("vector"))).orderBy("id").collect()] == [0, 5]
    empty = spark.createDataFrame([], "id long, vector array<long>")
    assert maxscore.top_matches(empty, empty).count() == 0


RULES = [
    ("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "a.b.example.net", "/en/x"), ("allow", "z.org", "/"),
    ("block", "z.org", "/"), ("block", None, "/"), ("allow", "0.com", "/"),
]
URLS = [
    "http://EXAMPLE.net/en/1", "http://a.b.example.net/en/xy?q", "http://net/", "http://net", "https://myexample.net/en/",
    "x://q.z.org/#f", None, "", "no-scheme/net/", "http://", "http://0.com/a", "http://00.com/a", "ftp://b.example.net:80/en/",
]


def _expected(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    fits = [
        (len(h + p), h + p, a) for a, h, p in RULES if h and (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_url_rules_equal_a_plain_loop(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "action string, host string, path string")
    expected = sorted((i, *_expected(u)) for i, u in enumerate(URLS))
    for size in (50_000, 1):  # one range of rules, and one per rule
        got = url_rules.judge_urls(pages, rules, rules_per_range=size)
        assert sorted(map(tuple, got.collect())) == expected


def test_url_rules_without_rules_or_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    none = spark.createDataFrame([], "action string, host string, path string")
    assert url_rules.judge_urls(pages, none, default="block").first().verdict == "block"
    assert url_rules.judge_urls(pages.limit(0), none).count() == 0
