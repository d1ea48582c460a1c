"""URL filtering by fixed rules and by host reputations with empirical-Bayes shrinkage.

Labelled page outcomes are counted per host, registered domain and suffix. From the top down, each level's share of
good pages is shrunk towards the level above by a beta-binomial prior whose strength comes from how much the groups of
that level really differ. A host with few labelled pages is therefore judged by its domain, and a new domain by its
suffix. A page is blocked when even the upper posterior bound of its host's share of good pages is low.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cgmspark.llm.text import ascii_lower
from cgmspark.operators.sizing import broadcast_if_small, materialize

MIN_GOOD = 0.5
Z = 2.0
LEVELS = ("suffix", "domain", "host")
# Suffixes of more than one label under which the public registers names.
PUBLIC_SUFFIXES = (
    "co.uk", "org.uk", "me.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "edu.au", "co.nz", "org.nz", "co.jp",
    "or.jp", "ne.jp", "ac.jp", "co.kr", "or.kr", "com.br", "org.br", "com.cn", "net.cn", "org.cn", "com.hk", "com.tw",
    "com.sg", "com.my", "co.id", "co.in", "co.th", "com.vn", "com.ph", "co.il", "com.tr", "co.za", "com.mx", "com.ar",
    "com.co", "com.pl", "com.ua",
)
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z in lower case; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of a short list of rules such as ``example.net/en/`` that fits the host and path, else null.

    A rule fits its host and every subdomain when the path starts with the rule's path.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, rule).otherwise(found)
    return found


def _names(host: Column, suffixes: Sequence[str]) -> dict[str, Column]:
    """Host, registered domain and suffix: the longest of ``suffixes`` that ends the host, else its last label."""
    last = lambda n: F.substring_index(host, ".", -n)
    suffix, domain = last(1), last(2)
    for n in sorted({s.count(".") + 1 for s in suffixes}):
        known = last(n).isin([s for s in suffixes if s.count(".") + 1 == n])
        suffix, domain = F.when(known, last(n)).otherwise(suffix), F.when(known, last(n + 1)).otherwise(domain)
    return {"host": host, "domain": domain, "suffix": suffix}


def host_reputations(outcomes: DataFrame, z: float = Z, suffixes: Sequence[str] = PUBLIC_SUFFIXES) -> DataFrame:
    """``level``, ``name``, ``mean`` and ``upper`` for each suffix, domain and host of ``outcomes(host, good)``.

    ``good`` is true or false; rows with a null in either column are not counted. One row of level ``all`` holds the
    overall share, or one half without any outcome. ``suffixes`` lists public suffixes of more than one label.
    """
    rows = outcomes.where("host is not null and good is not null").select(
        *[c.alias(k) for k, c in _names(F.col("host"), suffixes).items()], F.col("good").cast("int").alias("good")
    )
    hosts = materialize(rows.groupBy(*LEVELS).agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("k")))
    top = hosts.agg(((F.coalesce(F.sum("k"), F.lit(0)) + 1) / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).alias("mean"))
    out = top.select(F.lit("all").alias("level"), F.lit("").alias("name"), "mean", F.col("mean").alias("upper"))
    above, keys = F.broadcast(top), []
    for level in LEVELS:
        counts = hosts.groupBy(*LEVELS[: LEVELS.index(level) + 1]).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        counts = counts.join(above.withColumnRenamed("mean", "m"), keys) if keys else counts.crossJoin(
            above.withColumnRenamed("mean", "m")
        )
        noise = F.col("m") * (1 - F.col("m"))
        extra = F.sum((F.col("k") - F.col("n") * F.col("m")) ** 2 - F.col("n") * noise)
        likeness = F.coalesce(F.try_divide(extra, F.sum(F.col("n") * (F.col("n") - 1) * noise)), F.lit(0.0))
        strength = counts.agg((1 / F.greatest(F.lit(1e-4), F.least(F.lit(0.5), likeness)) - 1).alias("strength"))
        shrunk = counts.crossJoin(F.broadcast(strength))
        shrunk = materialize(shrunk.select(
            *LEVELS[: LEVELS.index(level) + 1],
            ((F.col("strength") * F.col("m") + F.col("k")) / (F.col("strength") + F.col("n"))).alias("mean"),
            (F.col("strength") + F.col("n")).alias("weight"),
        ))
        upper = F.col("mean") + z * F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
        out = out.unionByName(shrunk.select(F.lit(level).alias("level"), F.col(level).alias("name"), "mean", upper.alias("upper")))
        above, keys = shrunk.drop("weight"), [*LEVELS[: LEVELS.index(level) + 1]]
    return materialize(out)


def judge_urls(
    pages: DataFrame,
    reputations: DataFrame,
    rules: dict[str, str],
    min_good: float = MIN_GOOD,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """The columns of ``pages``, then ``host``, ``path``, ``rule`` and ``verdict``, which replace equal names.

    A fitting rule decides; other pages take the upper bound of their host, or of the nearest level that has labelled
    pages, and are blocked when it is below ``min_good``. A null url, or one without ``://``, has an empty host and
    path and is judged by the overall share. ``suffixes`` are those that the reputations were made with. No row is
    dropped.
    """
    new = ("host", "path", "rule", "verdict")
    known = pages.select(*[F.col(f"`{c}`") for c in pages.columns if c not in new or c == "url"],
                         url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    known = known.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    found = known
    for level, name in _names(F.col("host"), suffixes).items():
        table = reputations.where(F.col("level") == level).select(
            F.col("name").alias(f"_{level}"), F.col("upper").alias(f"_{level}_upper")
        )
        found = found.join(broadcast_if_small(table), name == F.col(f"_{level}"), "left")
    overall = F.broadcast(reputations.where("level = 'all'").select(F.col("upper").alias("_all_upper")))
    found = found.crossJoin(overall)
    bound = F.coalesce(*[F.col(f"_{level}_upper") for level in ("host", "domain", "suffix", "all")])
    ruled = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule")) if rules else F.lit(None)
    verdict = F.coalesce(ruled, F.when(bound < min_good, "block").otherwise("allow"))
    return found.select(*known.columns, verdict.alias("verdict"))
