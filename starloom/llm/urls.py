"""Verdicts on URLs: explicit rules first, trust spread over links between hosts for the rest.

Hosts whose pages rules allow are trusted seeds, hosts whose pages rules block
are distrusted ones. Personalised PageRank passes trust along links, since good
hosts rarely link to bad ones, and passes distrust against their direction,
since who links to bad hosts is suspect. A host takes over distrust by the share of
its own links that lead to bad hosts, however many others link there too. It is
blocked when its distrust exceeds its trust by the threshold.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import discard, step, text_session, written

#: Hosts of absolute links in a page.
LINK_HOST = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/"'?#\s<>]+)"""


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host, its subdomains, and there all paths that start like ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL; both are empty for null and without ``://``."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    return lower_ascii(part(r"^(?s:.*?)://([^/?#]*)")), part(r"^(?s:.*?)://[^/?#]*([^?#]*)")


def longest_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """A struct (text, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<text:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.text), len(r.host), r.text)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.text).alias("text"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def host_scores(seeds: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """(host, trust, distrust) from seeds (host, good, bad) and links (source, target, n).

    ``good`` and ``bad`` are seed strengths from 0 to 1. Without any link, the
    scores are the strengths. Hosts that are only linked to start at zero.

    Scores only grow from turn to turn. What all hosts gain together shrinks at least
    by ``damping`` for trust, and so does the most that one host gains for distrust.
    Turns go on until what is still to come for any host is below ``tolerance``.
    """
    links = written(links.where("source <> target and source <> '' and target <> ''"), "host-links")
    if links.isEmpty():
        return seeds.select("host", F.col("good").alias("trust"), F.col("bad").alias("distrust"))
    totals = links.groupBy("source").agg(F.sum("n").alias("total"))
    shares = written(links.join(totals, "source").select("source", "target", (F.col("n") / F.col("total")).alias("share")), "link-shares")
    linked = shares.select(F.col("source").alias("host")).union(shares.select("target")).distinct()
    start = written(
        seeds.join(linked, "host", "full_outer").select("host", *(F.coalesce(c, F.lit(0.0)).alias(c) for c in ("good", "bad"))), "host-seeds"
    )
    now = step(start.select("host", F.col("good").alias("trust"), F.col("bad").alias("distrust")), "host-scores")
    before = now.rows.agg(F.sum("trust"), F.sum("distrust")).first()
    rest = limit = damping / (1 - damping)  # a seed's strength is 1 at most
    while rest > tolerance:
        scores = now.rows
        given = shares.join(scores, shares["source"] == scores["host"]).groupBy("target").agg(F.sum(F.col("share") * F.col("trust")).alias("given"))
        taken = shares.join(scores, shares["target"] == scores["host"]).groupBy("source").agg(F.sum(F.col("share") * F.col("distrust")).alias("taken"))
        both = start.join(given, F.col("host") == F.col("target"), "left").join(taken, F.col("host") == F.col("source"), "left")
        mixed = lambda seed, passed: F.col(seed) + damping * F.coalesce(passed, F.lit(0.0))
        after = step(both.select("host", mixed("good", "given").alias("trust"), mixed("bad", "taken").alias("distrust")), "host-scores")
        discard(now)
        now, sums = after, after.rows.agg(F.sum("trust"), F.sum("distrust")).first()
        limit *= damping
        trust, distrust = ((b - a) * damping / (1 - damping) for a, b in zip(before, sums))
        rest = max(trust, min(distrust, limit))
        before = sums
    return now.rows


def judge_urls(
    pages: DataFrame, rules: list[Rule], threshold: float = 0.5, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """(id, host, path, rule, verdict) for every page.

    The longest fitting rule decides; else the host's scores do. URLs that are
    null or have no host are allowed unless a rule says otherwise. Null pages
    have no links. Repeated rows are judged each time. Other columns are not
    used.
    """
    text_session(pages.sparkSession)
    host, path = host_and_path(F.col(url_col))
    named = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), F.col(html_col).alias("html"))
    judged = named.withColumn("found", longest_rule(rules, F.col("host"), F.col("path")))
    share = lambda verdict: F.avg(F.coalesce(F.col("found.verdict") == verdict, F.lit(False)).cast("double"))
    seeds = judged.where("host <> ''").groupBy("host").agg(share("allow").alias("good"), share("block").alias("bad"))
    links = named.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK_HOST), 1)).alias("target"))
    links = links.groupBy("source", lower_ascii(F.col("target")).alias("target")).agg(F.count("*").alias("n"))
    hosts = host_scores(seeds, links).select("host", (F.col("distrust") - F.col("trust") > threshold).alias("bad"))
    verdict = F.coalesce("found.verdict", F.when(F.col("bad"), "block").otherwise("allow"))
    return judged.drop("html").join(hosts, "host", "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("found.text").alias("rule"), verdict.alias("verdict")
    )
