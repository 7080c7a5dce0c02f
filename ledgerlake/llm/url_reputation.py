"""URL filtering by rules and by the reputation of hosts.

A host's rate of bad pages is shrunk towards that of its registered domain,
the domain's towards its suffix, the suffix's towards all pages.  Each level
is beta-binomial: the prior of a host is its domain's estimate, worth as many
pages as the spread between hosts suggests.  A host is blocked when even the
lower bound of its posterior rate is too high, so few pages alone never
block it.  Everything is an aggregation or join of Spark columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Second-level names under which domains are registered, as in example.co.uk.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")


def url_host(url: Column) -> Column:
    """What follows ``://`` up to a slash, question mark, hash or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def registered_domain(host: Column, suffixes: Sequence[str] = ()) -> Column:
    """A host's last labels: the longest of ``suffixes`` it ends in, such as ``co.uk``, and the label before.

    Of hosts that end in none of them, the last two labels, or three under a two-letter suffix with a known second level.
    """
    labels = F.split(host, r"\.")
    last = lambda n: F.concat_ws(".", F.slice(F.concat(F.array(*[F.lit(None)] * n).cast("array<string>"), labels), -n, n))
    deep = (F.length(F.element_at(labels, -1)) == 2) & F.try_element_at(labels, F.lit(-2)).isin(*SECOND_LEVEL)
    domain = F.when(deep, last(3)).otherwise(last(2))
    for size in sorted({s.count(".") + 1 for s in suffixes}):
        domain = F.when(last(size).isin(*(s for s in suffixes if s.count(".") + 1 == size)), last(size + 1)).otherwise(domain)
    return domain


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule, written like ``example.com/news/``, that fits; null if none does.

    A rule fits its host and all subdomains if the path starts with the rule's path.
    """
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        own = (host == name) | F.endswith(host, F.lit(f".{name}"))
        fits = F.when(own & F.startswith(path, F.lit(slash + rest)), F.lit(rule)).otherwise(fits)
    return fits


def _strength(nodes: DataFrame, parent: str | None = None) -> Column:
    """How many pages a prior is worth, from 1 to 10,000: the more, the closer siblings' rates are to their parent's.

    By the method of moments over the nodes of each parent; without ``parent`` all nodes are siblings.
    """
    siblings = nodes.where("n > 0").groupBy(*([parent] if parent else [])).agg(
        F.sum("n").alias("n"),
        (F.sum("bad") / F.sum("n")).alias("m"),
        F.count("*").alias("k"),
        F.sum(F.col("n") * F.col("n")).alias("squares"),
        F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("weighted"),
    )
    chance = F.col("m") * (1 - F.col("m"))
    spread = F.sum(F.col("weighted") - F.col("n") * F.col("m") * F.col("m") - (F.col("k") - 1) * chance)
    room = F.sum((F.col("n") - F.col("squares") / F.col("n") - (F.col("k") - 1)) * chance)
    share = F.when((room > 0) & (spread > 0), F.least(spread / room, F.lit(0.5))).otherwise(0.0)
    return siblings.agg(F.when(share > 1e-4, 1 / share - 1).otherwise(1e4).alias("strength")).scalar()


def host_reputation(
    outcomes: DataFrame, host_column: str = "host", bad_column: str = "bad", bound: float = 1.645, suffixes: Sequence[str] = ()
) -> DataFrame:
    """``(host, n, rate, lower)``: labelled pages, posterior rate of bad ones and its lower bound, for every host.

    ``outcomes`` has one row a page.  A null outcome is an unlabelled page: it counts for nothing, though its
    host gets the estimate of its domain.  Null hosts read as empty.  ``suffixes`` are those under which
    domains are registered, for example from the Public Suffix List.
    """
    pages = outcomes.select(F.coalesce(F.col(host_column), F.lit("")).alias("host"), F.col(bad_column).cast("boolean").alias("outcome"))
    hosts = pages.groupBy("host").agg(F.count("outcome").alias("n"), F.count_if("outcome").alias("bad"))
    hosts = hosts.withColumn("domain", registered_domain(F.col("host"), suffixes)).withColumn("suffix", F.substring_index("domain", ".", -1))
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    overall = suffixes.agg(((F.sum("bad") + 0.5) / (F.sum("n") + 1)).alias("rate")).scalar()

    def shrink(nodes: DataFrame, prior: Column, parent: str | None = None) -> DataFrame:
        worth = _strength(nodes, parent)
        return nodes.withColumn("weight", F.col("n") + worth).withColumn("rate", (F.col("bad") + worth * prior) / F.col("weight"))

    of_suffix = shrink(suffixes, F.coalesce(overall, F.lit(0.5))).select("suffix", F.col("rate").alias("prior"))
    of_domain = shrink(domains.join(of_suffix, "suffix"), F.col("prior"), "suffix").select("domain", F.col("rate").alias("prior"))
    of_host = shrink(hosts.join(of_domain, "domain"), F.col("prior"), "domain")
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("weight") + 1))
    return of_host.select("host", "n", "rate", F.greatest(F.lit(0.0), F.col("rate") - bound * deviation).alias("lower"))


def judge_urls(
    pages: DataFrame,
    outcome: Column,
    allow: Sequence[str] = (),
    block: Sequence[str] = (),
    id_column: str = "page_id",
    url_column: str = "url",
    max_bad_rate: float = 0.5,
    suffixes: Sequence[str] = (),
) -> DataFrame:
    """``(id, host, path, rule, verdict, bad_rate)`` for every row of ``pages``.

    ``outcome`` says of a page whether it is bad, null if unknown.  The longest
    rule of ``allow`` and ``block`` that fits gives the verdict; of a rule in both, block
    counts.  Without a rule a host is blocked if the lower bound of its bad rate
    exceeds ``max_bad_rate``.  A null URL, or one without ``://``, has an empty host and path.
    Rows that repeat an id keep their rows and count as pages of their own; an empty table gives no rows.
    """
    url = F.col(url_column)
    seen = pages.select(F.col(id_column).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    reputation = host_reputation(pages.select(url_host(url).alias("host"), outcome.alias("bad")), suffixes=suffixes)
    rule = matching_rule(F.col("host"), F.col("path"), [*allow, *block])
    by_rule = F.when(F.col("rule").isin(*block), "block").when(F.col("rule").isNotNull(), "allow")
    by_host = F.when(F.col("lower") > max_bad_rate, "block").otherwise("allow")
    return (
        seen.join(reputation, "host", "left")
        .withColumn("rule", rule)
        .select("id", "host", "path", "rule", F.coalesce(by_rule, by_host).alias("verdict"), F.col("rate").alias("bad_rate"))
    )
