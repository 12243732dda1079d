"""Judge URLs by rules, and by the reputation of their host where no rule fits.

Pages with a known outcome speak for their host.  Most hosts have few such
pages, so what is known is shrunk: the blocked share of a suffix towards that of
all pages, a registered domain's towards its suffix's, a host's towards its
domain's.  Each step is a beta-binomial model.  Its prior has the mean of the
level above and a strength estimated from how much the shares of that level
differ among themselves: where all hosts of a domain behave alike, a new host
inherits the domain's record; where they differ, only its own pages count.

A page is blocked when even the lower bound of its host's blocked share is above
the limit, so hosts that little is known about stay.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, functions as F

from caregap.llm.common import stored


@dataclass(frozen=True)
class Rule:
    """``allow`` or ``block`` a host, with all below it, where the path starts like the rule's."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

#: Second labels under which registries of countries sell names, as in example.co.uk.
REGISTRY_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")


def url_parts(url: str | Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty if it is null or has no ``://``."""
    text = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return (F.translate(F.regexp_extract(text, parts, 1), ascii_uppercase, ascii_lowercase),
            F.regexp_extract(text, parts, 2))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule], value: str = "name") -> Column:
    """The ``name`` or ``verdict`` of the longest rule that fits, else null."""
    ordered = sorted(rules, key=lambda r: (-len(r.name), r.name))
    fits = [F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path), getattr(r, value))
            for r in ordered]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def owners(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host: ``news.example.co.uk`` gives ``example.co.uk``, ``co.uk``."""
    name = F.regexp_replace(host, r":\d*$|\.$", "")
    last = F.substring_index(name, ".", -1)
    second = F.substring_index(F.substring_index(name, ".", -2), ".", 1)
    double = (F.length(last) == 2) & second.isin(*REGISTRY_LABELS)
    suffix = F.when(double, F.substring_index(name, ".", -2)).otherwise(last)
    return F.when(double, F.substring_index(name, ".", -3)).otherwise(F.substring_index(name, ".", -2)), suffix


def _strength(groups: DataFrame) -> float:
    """The prior's weight in pages, from groups with ``bad`` of ``n`` pages and an expected ``mean``.

    If shares differ no more than chance allows, the weight is large; the more
    they differ, the smaller it is.
    """
    spread = F.col("mean") * (1 - F.col("mean"))
    sums = groups.agg(
        F.sum(F.pow(F.col("bad") - F.col("n") * F.col("mean"), 2) - F.col("n") * spread).alias("excess"),
        F.sum(F.col("n") * (F.col("n") - 1) * spread).alias("pairs")).first()
    alike = (sums["excess"] or 0.0) / sums["pairs"] if sums["pairs"] else 0.0
    alike = min(max(alike, 1e-3), 1 - 1e-3)
    return 1 / alike - 1


def host_reputation(
    pages: DataFrame, host: str = "host", outcome: str = "bad", bound: float = 1.645,
) -> DataFrame:
    """``host``, its expected share of bad pages (``mean``) and that share's bounds ``low`` and ``high``.

    ``outcome`` is true, false or, where nothing is known, null.  Every host of
    ``pages`` gets a row; without any outcome at all they share one of 0.5 with
    bounds far apart.  ``bound`` is the number of standard deviations of the
    posterior between its mean and its bounds.
    """
    known = F.col(outcome).isNotNull().cast("long")
    domain, suffix = owners(F.col(host))
    hosts = stored(pages.groupBy(F.col(host).alias("host")).agg(
        F.sum(known).alias("n"), F.count_if(outcome).alias("bad")
    ).select("host", domain.alias("domain"), suffix.alias("suffix"), "n", "bad"), "page_hosts")
    whole = hosts.agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).first()
    level = F.lit(((whole["bad"] or 0) + 0.5) / ((whole["n"] or 0) + 1.0))
    above = None
    for key, keys in (("suffix", ["suffix"]), ("domain", ["domain", "suffix"]), ("host", ["host", "domain", "suffix"])):
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        groups = groups.withColumn("mean", level) if above is None else groups.join(above, keys[1])
        groups = stored(groups, f"{key}_outcomes")
        weight = F.lit(_strength(groups))
        total = F.col("n") + weight
        mean = (F.col("bad") + weight * F.col("mean")) / total
        reach = bound * F.sqrt(mean * (1 - mean) / (total + 1))
        above = groups.select(key, mean.alias("mean"), reach.alias("reach"))
    return above.select("host", "mean", F.greatest(F.lit(0.0), F.col("mean") - F.col("reach")).alias("low"),
                        F.least(F.lit(1.0), F.col("mean") + F.col("reach")).alias("high"))


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule] = RULES, outcomes: Column | None = None, limit: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and the host's ``reputation``.

    Where no rule fits, a page is blocked if the lower bound of its host's bad
    share is above ``limit``.  ``outcomes`` tells which pages are known to be bad
    (true) or good (false); by default the rules' own verdicts do.  A host is the
    sole evidence about its pages, so a page without one is allowed unless pages
    without a host are known to be bad.  Columns of ``pages`` with the names of
    new ones are replaced.
    """
    host, path = url_parts(url_col)
    named = pages.withColumns({"host": host, "path": path})
    judged = named.withColumns({
        "rule": fitting_rule(F.col("host"), F.col("path"), rules),
        "verdict": fitting_rule(F.col("host"), F.col("path"), rules, "verdict")})
    known = F.when(F.col("verdict").isNotNull(), F.col("verdict") == "block") if outcomes is None else outcomes
    reputation = host_reputation(judged.select("host", known.alias("bad")))
    # Adaptive execution splits the pages of a host that has very many.
    return judged.drop("reputation").join(
        reputation.select("host", F.col("low").alias("reputation")), "host").withColumn(
        "verdict", F.coalesce("verdict", F.when(F.col("reputation") > limit, "block").otherwise("allow")))
