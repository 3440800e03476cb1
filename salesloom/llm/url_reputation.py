"""Filter urls by rules and by the reputation of their hosts.

Rules name hosts and paths to block or allow.  Urls that no rule names are
judged by reputation: the share of a host's labelled pages that are bad, shrunk
towards that of its registered domain, its suffix and all pages through
beta-binomial priors.  A url is blocked if even the lower bound of its
host's share is above half.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.llm.words import lower_ascii
from salesloom.session import materialize

BLOCK, ALLOW = "block", "allow"
# Labels that make a suffix of two together with a country code, as in co.uk.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (like ``example.com/de/``) that fits: same host or a subdomain, and the path's start."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(slash + rest))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _suffix_labels(host: Column) -> Column:
    labels = F.split(host, r"\.")
    two = F.coalesce((F.char_length(F.element_at(labels, -1)) == 2)
                     & F.try_element_at(labels, F.lit(-2)).isin(*SECOND_LEVEL), F.lit(False))
    return F.when(two, 2).otherwise(1)


def registered_domain(host: Column) -> Column:
    """The suffix of a host and one label before it, as far as the host has them."""
    return F.when(_suffix_labels(host) == 2, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def public_suffix(host: Column) -> Column:
    return F.when(_suffix_labels(host) == 2, F.substring_index(host, ".", -2)).otherwise(F.substring_index(host, ".", -1))


def _prior_strength(groups: DataFrame, share: Column) -> float:
    """How many pages the level above counts for: more, the less the groups differ beyond chance.

    Method of moments for a beta-binomial distribution of (bad, n).
    """
    rate = F.col("bad") / F.col("n")
    r = groups.where("n > 0").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("k"), F.sum(F.col("n") * share * (1 - share)).alias("chance"),
                   F.sum(F.col("n") * F.pow(rate - share, F.lit(2))).alias("spread")).first()
    if not r["n"] or not r["chance"] or r["n"] <= r["k"]:
        return 1.0
    overlap = (r["spread"] / r["chance"] - r["k"] / r["n"]) / (1 - r["k"] / r["n"])
    return min(max(1 / max(overlap, 1e-3) - 1, 1.0), 1000.0)


def host_reputation(outcomes: DataFrame, deviations: float = 2.0) -> DataFrame:
    """(host, share, bound): expected share of bad pages of each host and its lower bound.

    ``outcomes`` has host and bad (0 or 1) for each page; a page without a
    label has null and counts neither way.
    """
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    hosts = materialize(hosts.withColumns({"domain": registered_domain(F.col("host")),
                                           "suffix": public_suffix(F.col("host"))}), "hosts")
    total = hosts.agg(F.sum("bad"), F.sum("n")).first()
    above, prior = None, F.lit((total[0] or 0) / max(total[1] or 0, 1))
    for level in ("suffix", "domain", "host"):
        keys = {"suffix": ["suffix"], "domain": ["suffix", "domain"], "host": ["suffix", "domain", "host"]}[level]
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        groups = groups.withColumn("prior", prior) if above is None else groups.join(
            above.select(*keys[:-1], F.col("share").alias("prior")), keys[:-1])
        groups = materialize(groups, f"{level}-reputation")
        strength = _prior_strength(groups, F.col("prior"))
        above = groups.withColumn("share", (F.col("bad") + strength * F.col("prior")) / (F.col("n") + strength))
        above = above.withColumn("deviation", F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + strength + 1)))
    return above.select("host", "share", (F.col("share") - deviations * F.col("deviation")).alias("bound"))


def judge_urls(pages: DataFrame, rules: dict[str, str], url_col: str = "url", limit: float = 0.5,
               keep: list[str] | None = None, bad_col: str | None = None) -> DataFrame:
    """The columns ``keep`` of ``pages`` (all by default) with host, path, rule, verdict and host_bound.

    ``bad_col`` labels pages as bad (1) or good (0), or is null.  Rules are no
    labels: one for a section says nothing about the rest of a host.  Without
    labels, only rules block.  A null url, or one without
    ``://``, has an empty host, which is judged like any other.  Columns of
    these names are replaced.
    """
    new = ("host", "path", "rule", "verdict", "host_bound")
    kept = [c for c in (pages.columns if keep is None else keep) if c not in new]
    url = F.col(url_col)
    parsed = pages.select(*[F.col(f"`{c}`") for c in kept], url_host(url).alias("host"), url_path(url).alias("path"))
    ruled = parsed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    label = F.lit(None) if bad_col is None else F.col(bad_col)
    known = materialize(host_reputation(pages.select(url_host(url).alias("host"), label.cast("int").alias("bad"))), "host-bounds")
    named = reduce(lambda out, r: F.when(F.col("rule") == r, F.lit(rules[r])).otherwise(out), rules, F.lit(None))
    by_host = F.when(F.col("bound") > limit, BLOCK).otherwise(ALLOW)
    return ruled.join(known, "host", "left").select(
        *[F.col(f"`{c}`") for c in kept], "host", "path", "rule", F.coalesce(named, by_host).alias("verdict"),
        F.col("bound").alias("host_bound"))
