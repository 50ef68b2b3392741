"""Judge page addresses by rules, and other hosts by the links between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sinks.staging import stored
from orderlake.sources.tables import read_table

# Host and path prefix, and what a fitting address gets.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

LINK_HOST = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lower(column: Column) -> Column:
    return F.translate(column, ASCII_UPPER, ASCII_LOWER)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and the path of an address; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return _lower(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.

    A rule fits its host and all subdomains where the path starts with the
    rule's path. The rules are tried from the longest, so meant for a list of
    up to some hundreds.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = (F.concat(F.lit("."), host).endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts, with the number of pages' links as weight."""
    to = F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK_HOST), F.lit(1))))
    links = pages.select("host", to.alias("to")).select("host", _lower(F.col("to")).alias("to"))
    return links.where("host <> '' AND host <> to").groupBy("host", "to").agg(F.count("*").alias("links"))


def spread_scores(links: DataFrame, seeds: DataFrame, rounds: int = 10, damping: float = 0.85) -> DataFrame:
    """Personalised PageRank of trust and distrust per host.

    ``seeds`` has ``kind``, ``host`` and ``weight``. Trust follows the links,
    distrust runs against them: a host that links to blocked ones is suspect.
    The weights of a kind are scaled to add up to one.
    """
    both = links.selectExpr("'allow' AS kind", "host", "to", "links").union(
        links.selectExpr("'block' AS kind", "to", "host", "links")
    )
    total = stored(both.groupBy("kind", "host").agg(F.sum("links").alias("total")))
    edges = stored(both.join(total, ["kind", "host"]).selectExpr("kind", "host", "to", "links / total AS share"))
    sums = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    start = stored(seeds.join(F.broadcast(sums), "kind").selectExpr("kind", "host", "weight / total AS score"))
    scores = start
    if edges.isEmpty():
        return scores
    for _ in range(rounds):
        passed = edges.join(scores, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("share") * F.col("score") * damping).alias("score"))
        again = start.withColumn("score", F.col("score") * (1 - damping))
        scores = stored(passed.union(again).groupBy("kind", "host").agg(F.sum("score").alias("score")))
    return scores


def judge_pages(pages: DataFrame, rules: dict[str, str], margin: float = 0.0) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    A page that a rule fits gets the rule's verdict. Pages under allow and
    block rules also seed their hosts with trust and distrust, which spread
    over the links between hosts. Another page is blocked if its host's
    distrust exceeds its trust by more than ``margin``, else allowed. So a
    page without an address, or one whose host no seed reaches, is allowed.

    Needs ``url`` and ``html``, either of which may be null. Input columns
    with the names of the new ones are replaced.
    """
    new = ["host", "path", "rule", "verdict", "trust", "distrust"]
    host, path = host_and_path(F.col("url"))
    pages = pages.drop(*new).withColumns({"host": host, "path": path})
    pages = pages.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    given = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        given = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(given)
    pages = pages.withColumn("verdict", given)

    seeds = pages.where("verdict IS NOT NULL").groupBy(F.col("verdict").alias("kind"), "host").agg(F.count("*").alias("weight"))
    scores = spread_scores(host_links(pages), seeds)
    score = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0))
    hosts = stored(scores.groupBy("host").agg(score("allow").alias("trust"), score("block").alias("distrust")))
    judged = pages.join(hosts, "host", "left").fillna(0.0, ["trust", "distrust"])
    by_links = F.when(F.col("distrust") - F.col("trust") > margin, "block").otherwise("allow")
    kept = [c for c in pages.columns if c not in new]
    return judged.withColumn("verdict", F.coalesce("verdict", by_links)).select(*[f"`{c}`" for c in kept], *new)


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored page's host, path, rule and verdict."""
    judged = judge_pages(read_table(spark, tables, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")
