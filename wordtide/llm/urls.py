"""URL rules as intervals of sorted keys.

A rule names a host and a path prefix and covers the host, its subdomains and
every path that begins with the prefix.  Keys hold the host's labels in
reverse order, then the path: ``com.example.|/en/``, with control characters
for the dot and the bar.  Every key that a rule covers then lies in one interval
that begins at the rule's own key, and two intervals are nested or disjoint.  One sorted sweep over rules and URLs therefore finds the
rules that cover a URL: they are on the stack of the last rule before it.

A URL enters the sweep once for its host and once for each parent domain, as a
rule may name any of them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators.scan import running_aggregate
from wordtide.session import read_table

SITE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
UNMATCHED = "allow"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Host of a URL with A-Z lower-cased; empty without ``://`` or for null."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Path of a URL up to ``?`` or ``#``; empty without ``://`` or for null."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def sort_key(host: Column, path: Column) -> Column:
    """Reversed host labels, each with an end mark, then a mark and the path."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "\x01"), F.lit("\x01\x02"), path)


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Rules as rows (verdict, host, path)."""
    return spark.createDataFrame(list(rules), "verdict string, host string, path string")


def _with_stack(rules: DataFrame) -> DataFrame:
    """Each distinct rule with the stack of rules that cover its own key, outermost first."""
    keyed = rules.withColumn("key", sort_key(F.col("host"), F.col("path"))).groupBy("key").agg(
        F.min(F.struct("verdict", "host", "path")).alias("rule")
    )
    prefixes = keyed.select("key", F.explode(F.sequence(F.lit(1), F.length("key"))).alias("n")).select(
        "key", F.expr("left(key, n)").alias("outer")
    )
    outer = keyed.select(F.col("key").alias("outer"), "rule")
    return (
        prefixes.join(outer, "outer")
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("outer", "rule.verdict", "rule.host", "rule.path"))).alias("stack"))
    )


def match_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that covers each distinct (host, path) of ``urls``.

    ``urls`` has ``host`` and ``path``, ``rules`` has ``verdict``, ``host`` and
    ``path``; neither may be null.  Returns host, path, rule and verdict for
    those that a rule covers.  The longest rule is the one with most
    characters in host and path together; if two are as long, the longer host
    wins.  Of two rules that differ only in their verdict, allow wins.
    """
    distinct = urls.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    asked = distinct.select("host", "path", F.explode(domains).alias("domain")).select(
        sort_key(F.col("domain"), F.col("path")).alias("key"), "host", "path"
    )
    stacked = _with_stack(rules)
    stack_type = stacked.schema["stack"].dataType
    events = stacked.select(
        "key", F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path"), "stack"
    ).unionByName(asked.withColumn("stack", F.lit(None).cast(stack_type)))

    # rules have no host and sort before the URLs of the same key
    swept = running_aggregate(
        events,
        keys=[],
        order=["key", F.col("host").asc_nulls_first(), "path"],
        value=F.when(F.col("stack").isNotNull(), F.struct("key", "stack")),
        out="last_rule",
        op="max",
    )
    covering = F.filter("last_rule.stack", lambda r: F.startswith(F.col("key"), r["outer"]))
    found = swept.filter(F.col("host").isNotNull()).select("host", "path", F.try_element_at(covering, F.lit(-1)).alias("rule"))
    length = F.length("rule.host") + F.length("rule.path")
    return (
        found.filter(F.col("rule").isNotNull())
        .groupBy("host", "path")
        .agg(F.max_by("rule", F.struct(length, F.length("rule.host"))).alias("rule"))
        .select("host", "path", F.concat("rule.host", "rule.path").alias("rule"), "rule.verdict")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", unmatched: str = UNMATCHED) -> DataFrame:
    """Add host, path, rule and verdict to every row of ``pages``.

    A URL that no rule covers, a null and a text without ``://`` get a null
    rule and the verdict ``unmatched``.  Repeated rows stay repeated.  Columns
    of ``pages`` that carry one of the four names are replaced.
    """
    split = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}).drop("rule", "verdict")
    verdicts = match_urls(split, rules)
    joined = split.join(verdicts, ["host", "path"], "left")
    return joined.withColumn("verdict", F.coalesce("verdict", F.lit(unmatched)))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page by the site rules."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, SITE_RULES)).select("page_id", "host", "path", "rule", "verdict")
