"""Judging pages by their address: rules first, then the reputation of the host.

Pages that a rule allows or blocks are labelled outcomes. A host's share of
allowed pages is estimated from its own outcomes together with a prior from its
registered domain, whose share leans on its suffix in turn, and that on all
pages. How much each level leans on the one above is learned from how much its
members differ. A page without a rule is blocked only when even the upper end of
its host's credible share stays below a threshold, so hosts of which little is
known pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berth.llm.exact_copies import lower_ascii
from berth.llm.lookup import lookup
from berth.session import stored

#: Common suffixes of two labels under which domains are registered.
LONG_SUFFIXES = [
    "ac.jp", "ac.uk", "co.id", "co.il", "co.in", "co.jp", "co.kr", "co.nz", "co.th", "co.uk", "co.za", "com.ar",
    "com.au", "com.br", "com.cn", "com.hk", "com.mx", "com.my", "com.pl", "com.sg", "com.tr", "com.tw", "com.ua",
    "com.vn", "edu.au", "edu.cn", "gov.au", "gov.br", "gov.cn", "gov.in", "gov.uk", "ne.jp", "net.au", "net.br",
    "net.cn", "nhs.uk", "or.jp", "or.kr", "org.au", "org.br", "org.cn", "org.uk", "sch.uk",
]


@dataclass(frozen=True)
class Rule:
    """Allow or block the pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self) -> Column:
        ours = (F.col("host") == self.host) | F.col("host").endswith("." + self.host)
        return ours & F.col("path").startswith(self.path)


def _prior_strength(members: DataFrame) -> float:
    """Outcomes that a prior counts for, from how much members' shares (k of n) differ beyond chance."""
    x = members.where("n > 0").agg(
        F.count(F.lit(1)).alias("g"), F.sum("n").alias("n"), F.sum("k").alias("k"), F.sum(F.col("n") * F.col("n")).alias("nn"), F.sum(F.col("k") * F.col("k") / F.col("n")).alias("kk")
    ).first()
    if not x.n or x.k in (0, x.n) or x.g < 2:
        return 10.0
    p = x.k / x.n
    chance = p * (1 - p)
    between = x.kk - x.n * p * p  # sum of n (share - p)^2
    alike = (between - (x.g - 1) * chance) / ((x.n - x.nn / x.n - (x.g - 1)) * chance) if x.n - x.nn / x.n > x.g - 1 else 0
    return min(1000.0, max(1.0, 1 / alike - 1)) if alike > 0 else 1000.0


def host_reputations(
    pages: DataFrame, deviations: float = 2.0, long_suffixes: Sequence[str] = tuple(LONG_SUFFIXES)
) -> DataFrame:
    """(host, share, most) from pages with ``host`` and ``good`` (true, false, or null for no outcome).

    ``share`` is the expected share of good pages, ``most`` the upper end of its
    credible range, ``deviations`` standard deviations above. A suffix is a host's last
    label, or its last two where ``long_suffixes`` lists them. A suffix is a host's last
    label, or its last two where ``long_suffixes`` lists them.
    """
    labels = F.split("host", r"\.")
    long_suffix = F.concat_ws(".", F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2)).isin(*long_suffixes)
    last = lambda n: F.concat_ws(".", F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n))
    hosts = stored(
        pages.groupBy("host")
        .agg(F.count("good").alias("n"), F.count(F.when(F.col("good"), 1)).alias("k"))
        .withColumn("suffix", F.when(long_suffix, last(2)).otherwise(last(1)))
        .withColumn("domain", F.when(long_suffix, last(3)).otherwise(last(2))),
        "host-outcomes",
    )
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    every = suffixes.agg(F.sum("n").alias("n"), F.sum("k").alias("k")).first()
    of_all = ((every.k or 0) + 1) / ((every.n or 0) + 2)

    def leaning(above: Column, strength: float) -> Column:
        return (F.col("k") + strength * above) / (F.col("n") + strength)

    suffix_shares = suffixes.select("suffix", leaning(F.lit(of_all), _prior_strength(suffixes)).alias("suffix_share"))
    domain_shares = domains.join(suffix_shares, "suffix").select(
        "domain", leaning(F.col("suffix_share"), _prior_strength(domains)).alias("domain_share")
    )
    strength = _prior_strength(hosts)
    return (
        hosts.join(domain_shares, "domain")
        .select("host", leaning(F.col("domain_share"), strength).alias("share"), (F.col("n") + strength).alias("weight"))
        .select("host", "share", (F.col("share") + deviations * F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))).alias("most"))
    )


def judge_pages(
    pages: DataFrame,
    rules: list[Rule],
    id_col: str = "page_id",
    url_col: str = "url",
    least_share: float = 0.5,
    long_suffixes: Sequence[str] = tuple(LONG_SUFFIXES),
) -> DataFrame:
    """(id, host, path, rule, verdict, share) of every page.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the
    end, A-Z in lower case; the path runs on to ``?``, ``#`` or the end. A null
    url or one without ``://`` has an empty host and path. Of the rules that fit
    the longest decides and is named; otherwise the host's reputation decides,
    ``share`` being its expected share of allowed pages; a user name and a port count
    as part of the host for the rules only. ``long_suffixes`` lists suffixes of two
    labels under which domains are registered. Repeated rows are judged
    as often as they occur.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    rest = F.when(url.contains("://"), F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    parts = pages.select(F.col(id_col).alias("id"), rest.alias("rest")).select(
        "id",
        lower_ascii(F.regexp_extract("rest", "^[^/?#]*", 0)).alias("host"),
        F.regexp_extract("rest", "^[^/?#]*([^?#]*)", 1).alias("path"),
    )
    longest_first = sorted(rules, key=lambda r: -len(r.host + r.path))
    none = F.lit(None).cast("string")
    rule = F.coalesce(*(F.when(r.fits(), r.host + r.path) for r in longest_first), none)
    decided = F.coalesce(*(F.when(r.fits(), r.verdict) for r in longest_first), none)
    judged = stored(parts.select("*", rule.alias("rule"), decided.alias("decided")), "pages")
    judged = judged.withColumn("site", F.regexp_extract("host", "^(?:.*@)?([^:]*)", 1))
    outcomes = judged.select(F.col("site").alias("host"), (F.col("decided") == "allow").alias("good"))
    shares = host_reputations(outcomes, long_suffixes=long_suffixes).withColumnRenamed("host", "site")
    by_host = F.when(F.col("most") < least_share, "block").otherwise("allow")
    return lookup(judged, shares, "site", "id").select(
        "id", "host", "path", "rule", F.coalesce("decided", by_host).alias("verdict"), "share"
    )
