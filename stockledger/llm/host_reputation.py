"""Page filter by url rules and by the reputation of hosts.

Rules decide first. Every other page is judged by its host's labelled pages. Hosts with few labels lean
on their registered domain, domains on their suffix, and suffixes on all pages: each level's bad share
is a beta-binomial posterior whose prior is the level above. How much a prior weighs is estimated from
how far the groups of that level differ. A host is blocked only if the lower bound of its bad share is
high, so a host without evidence passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.llm.storage import keep

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Suffixes of two parts under which anyone can register a domain.
TWO_PART_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "com.br", "co.in", "co.nz", "com.cn")


@dataclass(frozen=True)
class Rule:
    """``address`` is a host and the beginning of a path; it holds for the host's subdomains as well."""

    verdict: str
    address: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path of a url; both empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)\A.*?://", "")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"\A([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct of the longest rule that fits and its verdict, or null."""
    found = F.lit(None).cast("struct<rule:string, verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.address), r.address)):
        own_host, slash, own_path = rule.address.partition("/")
        fits = ((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(slash + own_path)
        found = F.when(fits, F.struct(F.lit(rule.address).alias("rule"), F.lit(rule.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def _prior_weight(groups: DataFrame, key: str) -> float:
    """How many labelled pages the level above is worth, from the spread of the groups' bad shares.

    It is worth two pages at least, so that one label never condemns a host.
    """
    labelled = groups.where("n > 0").groupBy(key).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    g, n, bad, squares, between = labelled.agg(
        F.count(F.lit(1)), F.sum("n"), F.sum("bad"), F.sum(F.col("n") * F.col("n")),
        F.sum(F.col("bad") * F.col("bad") / F.col("n"))).first()
    if g < 2 or n <= g:
        return 10.0
    among = (between - bad * bad / n) / (g - 1)
    inside = (bad - between) / (n - g)
    size = (n - squares / n) / (g - 1)
    total = among + (size - 1) * inside
    likeness = (among - inside) / total if total > 0 else 0.0
    likeness = min(max(likeness, 0.001), 1 / 3)
    return (1 - likeness) / likeness


def host_reputations(pages: DataFrame, deviations: float = 1.64) -> DataFrame:
    """``host, bad_share, bad_at_least`` for each host of ``pages`` (``host``, ``bad`` 0, 1 or null).

    A null ``bad`` is an unlabelled page. ``bad_at_least`` lies ``deviations`` posterior standard
    deviations below the share.
    """
    name = F.regexp_replace("host", r":\d*\z", "")
    parts = F.split(name, r"\.")
    last_two = F.concat_ws(".", F.slice(parts, F.greatest(F.size(parts) - 1, F.lit(1)), 2))
    last_three = F.concat_ws(".", F.slice(parts, F.greatest(F.size(parts) - 2, F.lit(1)), 3))
    two_part = last_two.isin(*TWO_PART_SUFFIXES)
    hosts = keep(pages.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
                 .withColumn("suffix", F.when(two_part, last_two).otherwise(F.element_at(parts, -1)))
                 .withColumn("domain", F.when(two_part, last_three).otherwise(last_two)), "hosts")
    weight = {level: _prior_weight(hosts, level) for level in ("suffix", "domain", "host")}
    n, bad = hosts.agg(F.sum("n"), F.sum("bad")).first()
    prior = F.lit((bad + 0.5) / (n + 1) if n else 0.0)

    def posterior(above: Column, level: str) -> Column:
        return (F.col("bad") + weight[level] * above) / (F.col("n") + weight[level])

    totals = (F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = hosts.groupBy("suffix").agg(*totals).select("suffix", posterior(prior, "suffix").alias("suffix_share"))
    domains = (hosts.groupBy("suffix", "domain").agg(*totals).join(suffixes, "suffix")
               .select("domain", posterior(F.col("suffix_share"), "domain").alias("domain_share")))
    share = F.col("bad_share")
    spread = F.sqrt(share * (1 - share) / (F.col("n") + weight["host"] + 1))
    return (hosts.join(domains, "domain").withColumn("bad_share", posterior(F.col("domain_share"), "host"))
            .select("host", "bad_share", F.greatest(share - deviations * spread, F.lit(0.0)).alias("bad_at_least")))


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule], limit: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict, bad_share`` for every row of ``pages`` (``page_id``, ``url``).

    ``outcomes`` has ``page_id`` and ``bad`` (0 or 1) for labelled pages; rows with nulls say nothing,
    and of a page's several outcomes the worst counts. A page is blocked by its rule or, without one,
    if its host's bad share is above ``limit`` for certain.
    """
    host, path = host_and_path(F.col("url"))
    judged = keep(pages.select("page_id", host.alias("host"), path.alias("path"))
                  .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
                  .select("page_id", "host", "path", "found.*"), "pages")
    known = (outcomes.select("page_id", F.col("bad").cast("int").alias("bad")).dropna()
             .groupBy("page_id").agg(F.max("bad").alias("bad")))
    reputations = host_reputations(judged.join(known, "page_id", "left").select("host", "bad"))
    own = F.when(F.col("bad_at_least") > limit, "block").otherwise("allow")
    return (judged.join(reputations, "host")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", own).alias("verdict"), "bad_share"))
