"""Block and allow rules over URLs as a sorted range join.

A rule names a host and a path. It fits the host itself and all subdomains,
where the URL's path starts with the rule's; the longest fitting rule wins.

With the labels of a host reversed (`net,example,`), all hosts that a rule
fits lie in one interval of the sorted keys, and intervals either nest or
are disjoint. URLs and rule starts are therefore sorted together and swept
once: the last rule opened before a URL, together with the rules around it,
holds every rule whose interval can contain the URL. That stack of nested
rules travels with the rule, so the sweep is a running `last` in a window.

The sweep is split twice: into key ranges that hold a bounded number of
rules, and within a range into slices by row hash, as many as the range's
share of the URLs needs. A host with a third of all URLs is thus spread over
many tasks. Rules are few against URLs and are copied to each slice.

Rules for odd input: a null URL or one without `://` has an empty host and
path; a rule with a null host, path or action is ignored; of equal rules one
counts, and `block` wins where they disagree; the default verdict holds
where no rule fits. Further columns of the page table are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.sources.tables import Tables

# (action, host, path)
SITE_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]

URL_VERDICTS_SQL = r"""
WITH parts AS (
  SELECT page_id,
         CASE WHEN contains(url, '://') THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest
  FROM pages
), split AS (
  SELECT page_id,
         translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(substr(rest, length(regexp_extract(rest, '^[^/?#]*')) + 1), '^[^?#]*') AS path
  FROM parts
), rules(verdict, rhost, rpath) AS (
  VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
)
SELECT page_id, host, path,
       arg_max(rhost || rpath, length(rhost || rpath)) AS rule,
       coalesce(arg_max(verdict, length(rhost || rpath)), 'allow') AS verdict
FROM split LEFT JOIN rules
  ON (host = rhost OR ends_with(host, '.' || rhost)) AND starts_with(path, rpath)
GROUP BY page_id, host, path
"""


def url_host_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of a URL; empty where it has no `://`."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def host_key(host: Column) -> Column:
    """Labels in reverse, each closed by a character that sorts before all others in use."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "\u0001"), F.lit("\u0001"))


def _rule_stacks(rules: DataFrame) -> DataFrame:
    """One row per ruled host: its key and the rules of the host and of all hosts around it."""
    clean = (
        rules.where("host is not null and path is not null and action is not null")
        .groupBy("host", "path")
        .agg(F.max("action").alias("action"))
        .withColumn("key", host_key(F.col("host")))
    )
    own = clean.groupBy("key").agg(F.collect_list(F.struct("key", "host", "path", "action")).alias("own"))
    labels = F.split("key", "\u0001")
    around = own.select(
        "key",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.size(labels) - 1),
                lambda n: F.concat(F.array_join(F.slice(labels, F.lit(1), n), "\u0001"), F.lit("\u0001")),
            )
        ).alias("outer"),
    )
    outer = own.select(F.col("key").alias("outer"), F.col("own").alias("outer_rules"))
    return around.join(outer, "outer").groupBy("key").agg(F.flatten(F.collect_list("outer_rules")).alias("stack"))


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", rules_per_range: int = 50_000
) -> DataFrame:
    """page_id, host, path, the winning rule (host and path as one text) and the verdict of every page.

    `rules` has the columns action (`allow` or `block`), host and path.
    """
    spark = pages.sparkSession
    slices = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    host, path = url_host_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), host_key(host).alias("_key"))

    stacks = _rule_stacks(rules).checkpoint()
    ranges = -(-stacks.count() // rules_per_range)
    cuts = (
        stacks.repartitionByRange(ranges, "key").groupBy(F.spark_partition_id()).agg(F.min("key")).collect()
        if ranges > 1
        else []
    )
    cuts = sorted(row[1] for row in cuts)[1:]

    def range_of(key: Column) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= key)) if cuts else F.lit(0)

    parts = parts.withColumn("_range", range_of(F.col("_key")))
    if cuts:
        counted = {r["_range"]: r["count"] for r in parts.groupBy("_range").count().collect()}
        total = sum(counted.values()) or 1
        sliced = {r: max(1, -(-slices * counted.get(r, 0) // total)) for r in range(len(cuts) + 1)}
    else:
        sliced = {0: slices}
    n_slices = F.element_at(F.array(*[F.lit(sliced[r]) for r in sorted(sliced)]), F.col("_range") + 1)
    rows = parts.withColumn("_slice", F.pmod(F.xxhash64("page_id", "path"), n_slices).cast("int"))

    # A rule opened before a range may still be open in it: each later cut
    # reopens the stack of the last rule before the cut.
    opened = stacks.select("key", "stack", range_of(F.col("key")).alias("_range"))
    if cuts:
        carried = opened.groupBy("_range").agg(F.max_by("stack", "key").alias("stack"), F.max("key").alias("key"))
        opened = opened.union(carried.select("key", "stack", F.col("_range") + 1).where(F.col("_range") < len(cuts)))
    opened = opened.select(
        F.col("key").alias("_key"),
        "stack",
        "_range",
        F.explode(F.sequence(F.lit(0), n_slices - 1)).alias("_slice"),
    )
    sweep = Window.partitionBy("_range", "_slice").orderBy("_key", F.col("_row").isNotNull())
    swept = (
        rows.select(F.struct("page_id", "host", "path").alias("_row"), "_key", "_range", "_slice")
        .unionByName(opened, allowMissingColumns=True)
        .withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
        .where("_row is not null")
    )
    fits = F.filter("stack", lambda r: F.col("_key").startswith(r["key"]) & F.col("_row.path").startswith(r["path"]))
    best = F.element_at(
        F.array_sort(
            F.transform(
                fits,
                lambda r: F.struct(
                    (F.length(r["host"]) + F.length(r["path"])).alias("size"),
                    F.concat(r["host"], r["path"]).alias("rule"),
                    r["action"].alias("action"),
                ),
            )
        ),
        -1,
    )
    return swept.withColumn("_best", F.when(F.size(fits) > 0, best)).select(
        "_row.*", F.col("_best.rule").alias("rule"), F.coalesce("_best.action", F.lit(default)).alias("verdict")
    )


def url_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, winning rule and verdict of every page's URL."""
    rules = spark.createDataFrame(SITE_RULES, "action string, host string, path string")
    return judge_urls(Tables(spark, tables_dir).table("pages"), rules)
