"""Allow and block rules for urls, as a sort-merge range join.

A host with its labels reversed, followed by the path, is a key that begins with the
key of every rule that fits: a rule is an interval of keys. Rules' interval ends and
the urls are sorted together. In that order the intervals nest, so the rules open at
any point form a stack, and its top is the longest rule that fits.

The sorted rows are cut into ranges that tasks sweep side by side, each starting with
the top of the stack that the range before it left. A url that makes up a third of
all rows is cut like any other range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.storage import stored

#: Sorts after any continuation of a key (a code point that no url has).
LAST = "\U0010FFFF"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), CAPITALS, SMALL), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit("."), path)


def _boundaries(rules: DataFrame) -> DataFrame:
    """Both ends of each rule's interval, with the rule on top of the stack from there on."""
    rules = rules.where("host is not null and path is not null and verdict is not null")
    rules = rules.withColumn("key", _key(F.split("host", r"\."), F.col("path"))).withColumn("rule", F.concat("host", "path"))
    rules = rules.groupBy("key", "rule").agg(F.max("verdict").alias("verdict"))
    top = F.struct("rule", "verdict")
    rules = stored(rules.select("key", top.alias("top")), "url-rules")
    shorter = rules.select("key", F.explode(F.transform(F.sequence(F.lit(0), F.length("key") - 1), lambda n: F.substring("key", F.lit(1), n))).alias("start"))
    outer = shorter.join(rules.select(F.col("key").alias("start"), F.col("top").alias("outer")), "start")
    outer = outer.groupBy("key").agg(F.max_by("outer", F.length("start")).alias("outer"))
    closed = F.coalesce("outer", F.struct(F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict")))
    ends = rules.join(outer, "key", "left").select(F.concat("key", F.lit(LAST)).alias("key"), closed.alias("top"))
    return rules.union(ends)


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has STRING columns ``host``, ``path`` and ``verdict``. A rule fits its
    host and all subdomains where the url's path starts with the rule's. The longest
    rule (host and path) wins, the one with the longer host if two are as long; of
    equal rules with different verdicts the last in alphabetical order (``block``
    before ``allow``). Without a rule, ``rule`` is null and ``verdict`` is ``default``.

    A null url, or one without ``://``, has an empty host and path, and no rule. Rules
    with a null are left out. Repeated rows are judged each on its own. Columns of
    ``pages`` that have one of the new names are replaced.
    """
    columns = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    url = F.col(url_column)
    rows = pages.select(F.monotonically_increasing_id().alias("id"), F.struct(*columns, host_of(url).alias("host"), path_of(url).alias("path")).alias("row"))
    labels = F.split("row.host", r"\.")
    tails = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: _key(F.slice(labels, i, F.size(labels)), F.col("row.path")))
    keys = rows.select("id", "row", F.posexplode(tails).alias("place", "key")).select("id", "key", F.when(F.col("place") == 0, F.col("row")).alias("row"))

    boundaries = _boundaries(rules)
    events = keys.unionByName(boundaries.select("key", "top", F.lit(-1).cast("bigint").alias("id")), allowMissingColumns=True)
    events = stored(events.repartitionByRange("key", "id").withColumn("part", F.spark_partition_id()), "url-sweep")
    left = events.where("id < 0").groupBy("part").agg(F.max_by("top", "key").alias("left"))
    parts = events.select("part").distinct().join(left, "part", "left")
    parts = parts.select("part", F.last("left", True).over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    sweep = Window.partitionBy("part").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, 0)
    swept = events.withColumn("top", F.last("top", True).over(sweep)).where("id >= 0").join(F.broadcast(parts), "part")
    top = F.coalesce("top", "carried")
    best = F.max(F.when(top["rule"].isNotNull(), F.struct(F.length(top["rule"]), F.length(F.substring_index(top["rule"], "/", 1)), top["rule"].alias("rule"), top["verdict"].alias("verdict"))))
    judged = swept.groupBy("id").agg(F.any_value("row", True).alias("row"), best.alias("best"))
    return judged.select("row.*", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
