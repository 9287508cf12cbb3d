"""Verdicts on web pages from host rules, and from the link graph where no rule fits.

Trust starts at hosts that the rules allow and flows along links: what trusted hosts link to earns trust. Distrust
starts at hosts that the rules block and flows against the links: who links to blocked hosts earns distrust. Both are
personalised PageRank over the hosts' edges, computed together in Spark. A host with more distrust than trust is
blocked. A rule's verdict always comes first.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.session import shared_dir

HREF = r"""(?i)href\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""
#: Share of a host's rank that its links pass on, and the part of its rank by which a settled host may still change.
DAMPING, CHANGE = 0.85, 1e-4


class Rule(NamedTuple):
    """``allow`` or ``block`` for a host with its subdomains, on paths that begin with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def _lower(text: Column) -> Column:
    """A-Z lower-cased; other letters stay, as host names are ASCII."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``; empty for NULL or without ``://``."""
    return _lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for NULL or without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or NULL. Of equal ones, ``block`` wins."""
    fits = [
        F.when(
            ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path)),
            F.struct(
                F.lit(len(r.host + r.path)).alias("length"),
                F.lit(r.verdict).alias("verdict"),
                F.lit(r.host + r.path).alias("rule"),
            ),
        )
        for r in rules
    ]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length:int,verdict:string,rule:string>")


def host_edges(pages: DataFrame) -> DataFrame:
    """Links between different hosts: ``source``, ``target`` and ``share``, the part of the source's links."""
    links = (
        pages.select("host", F.explode(F.regexp_extract_all(F.col("html"), F.lit(HREF), 1)).alias("target"))
        .select(F.col("host").alias("source"), _lower(F.col("target")).alias("target"))
        .where("source != '' AND source != target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("links"))
    )
    totals = links.groupBy("source").agg(F.sum("links").alias("total"))
    return links.join(totals, "source").select("source", "target", (F.col("links") / F.col("total")).alias("share"))


def propagate(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Personalised PageRank of trust along the edges and of distrust against them.

    ``seeds`` holds ``host``, ``trusted`` and ``blocked``, each column summing to 1 (or all 0). ``edges`` is what
    ``host_edges`` returns. Rank that reaches a host without links returns to the seeds. The iteration ends when every
    single host has settled, so rank also arrives at hosts many links away from any seed. Damping makes that certain,
    after about 60 rounds more than the longest way from a seed. Returned are ``host``, ``trust`` and ``distrust``.
    """
    incoming = edges.groupBy("target").agg(F.sum("share").alias("total"))
    against = edges.join(incoming, "target").select(
        F.col("target").alias("giver"), F.col("source").alias("taker"), F.lit(0.0).alias("trust_share"), (F.col("share") / F.col("total")).alias("distrust_share")
    )
    along = edges.select(F.col("source").alias("giver"), F.col("target").alias("taker"), F.col("share").alias("trust_share"), F.lit(0.0).alias("distrust_share"))
    flows = along.unionByName(against).checkpoint()
    linked = flows.select(F.col("taker").alias("host")).distinct()
    seeds = seeds.join(linked, "host", "full").na.fill(0.0).checkpoint()
    ranks = seeds.select("host", "trusted", "blocked", F.col("trusted").alias("trust"), F.col("blocked").alias("distrust"), F.lit(True).alias("moving"))
    if flows.isEmpty():
        return ranks.select("host", "trust", "distrust")
    moving = True
    while moving:
        given = flows.join(ranks.select(F.col("host").alias("giver"), "trust", "distrust"), "giver").groupBy(F.col("taker").alias("host"))
        given = given.agg(
            (F.sum(F.col("trust") * F.col("trust_share")) * DAMPING).alias("trust_in"),
            (F.sum(F.col("distrust") * F.col("distrust_share")) * DAMPING).alias("distrust_in"),
        )
        moved = ranks.join(given, "host", "left").na.fill(0.0).checkpoint()
        # One pass also tells if the round before still moved any host.
        trust_in, distrust_in, moving = moved.agg(F.sum("trust_in"), F.sum("distrust_in"), F.max("moving")).first()
        trust = F.col("trust_in") + F.col("trusted") * (1 - trust_in)
        distrust = F.col("distrust_in") + F.col("blocked") * (1 - distrust_in)
        moves = (F.abs(trust - F.col("trust")) > CHANGE * trust) | (F.abs(distrust - F.col("distrust")) > CHANGE * distrust)
        ranks = moved.select("host", "trusted", "blocked", trust.alias("trust"), distrust.alias("distrust"), moves.alias("moving"))
    return ranks.select("host", "trust", "distrust")


def judge_pages(
    pages: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """One row per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule`` (or NULL) and ``verdict``.

    A host is a trusted (blocked) seed if the rules allow (block) more than half of its pages. Where no rule fits, a
    host with more distrust than trust is blocked, and any other allowed; so are pages with a NULL or malformed url,
    whose host and path are empty. A NULL html has no links. Rows with NULL or repeated ids are kept.
    """
    shared_dir(pages.sparkSession)
    read = pages.select(
        pages[id_col].alias("page_id"),
        host_of(pages[url_col]).alias("host"),
        path_of(pages[url_col]).alias("path"),
        pages[html_col].alias("html"),
    )
    ruled = read.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    hosts = ruled.where("host != ''").groupBy("host").agg(
        *((F.avg(F.coalesce(F.col("fit.verdict") == verdict, F.lit(False)).cast("int")) > 0.5).cast("double").alias(name) for verdict, name in (("allow", "trusted"), ("block", "blocked")))
    ).checkpoint()
    trusted, blocked = hosts.agg(F.sum("trusted"), F.sum("blocked")).first()
    seeds = hosts.select("host", (F.col("trusted") / max(trusted or 0, 1)).alias("trusted"), (F.col("blocked") / max(blocked or 0, 1)).alias("blocked"))
    ranks = propagate(seeds, host_edges(read))
    block = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    judged = ruled.drop("html").join(ranks.select("host", block.alias("by_links")), "host", "left")
    verdict = F.coalesce("fit.verdict", "by_links", F.lit("allow")).alias("verdict")
    return judged.select("page_id", "host", "path", F.col("fit.rule").alias("rule"), verdict)


def judge_page_table(spark: SparkSession, source: str) -> DataFrame:
    """A verdict for every page of the pages table."""
    return judge_pages(spark.read.parquet(f"{source}/pages.parquet"))
