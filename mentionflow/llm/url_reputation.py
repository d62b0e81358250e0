"""Host reputation from labelled pages by empirical Bayes, and a URL filter built on it.

Few hosts have enough labelled pages to be judged by their own share of good ones. Each level
therefore starts from a beta prior centred on the level above: the suffix on all pages, the
registered domain on its suffix, the host on its registered domain. How strongly a level holds to
its parent is estimated from how much its shares really differ. A host is blocked when even the
upper bound of its posterior share of good pages is low.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm.tables import free_name, table
from mentionflow.session import materialize

#: Second-level names that registries sell names under, as in example.co.uk.
SHARED_SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "or", "org")

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in ASCII lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_suffix(host: Column) -> Column:
    """The part of a host name under which names are registered, such as ``org`` or ``co.uk``."""
    last = F.substring_index(host, ".", -1)
    second = F.substring_index(F.substring_index(host, ".", -2), ".", 1)
    shared = (F.length(last) == 2) & second.isin(*SHARED_SECOND_LEVEL) & (F.size(F.split(host, r"\.")) > 2)
    return F.when(shared, F.substring_index(host, ".", -2)).otherwise(last)


def registered_domain(host: Column) -> Column:
    """The suffix with one more name in front of it."""
    return F.when(F.instr(host_suffix(host), ".") > 0, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def _shrunk(counts: DataFrame, level: str) -> DataFrame:
    """Posterior mean and weight for each ``level`` from its counts and its ``prior`` mean.

    The prior's weight comes from the beta-binomial's moments: the squared distances of the shares
    from their priors, beyond what chance alone gives, show how much the members really differ.
    """
    share, spread = F.col("good") / F.col("pages"), F.col("prior") * (1 - F.col("prior"))
    sums = counts.where("pages > 1 and prior > 0 and prior < 1").agg(
        F.sum(F.col("pages") * F.pow(share - F.col("prior"), F.lit(2)) / spread).alias("seen"),
        F.count("*").alias("n"), F.sum(F.col("pages") - 1).alias("extra")).first()
    between = ((sums["seen"] or 0) - (sums["n"] or 0)) / sums["extra"] if sums["extra"] else 0
    between = min(max(between, 0.001), 0.5)  # of the variance a single page has
    weight = 1 / between - 1
    return counts.select(level, (F.col("pages") + weight).alias(f"{level}_weight"),
                         ((F.col("good") + weight * F.col("prior")) / (F.col("pages") + weight)).alias(f"{level}_mean"))


def host_reputation(outcomes: DataFrame, *, host_col: str = "host", good_col: str = "good", deviations: float = 2.0) -> DataFrame:
    """Posterior share of good pages for every labelled host: ``host, suffix, domain, mean, upper``.

    ``outcomes`` has a row for each labelled page, with its host and 1 or 0. Rows without a host or
    outcome don't count. ``upper`` lies ``deviations`` posterior standard deviations above the mean.
    """
    hosts = (outcomes.select(F.col(host_col).alias("host"), F.col(good_col).cast("double").alias("good"))
             .where("host <> '' and good is not null").groupBy("host").agg(F.count("*").alias("pages"), F.sum("good").alias("good"))
             .withColumns({"domain": registered_domain(F.col("host")), "suffix": host_suffix(F.col("host"))}))
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("pages").alias("pages"), F.sum("good").alias("good"))
    suffixes = domains.groupBy("suffix").agg(F.sum("pages").alias("pages"), F.sum("good").alias("good"))
    total = suffixes.agg(F.sum("good"), F.sum("pages")).first()
    prior = (total[0] + 1) / (total[1] + 2) if total[1] else 0.5
    suffix = _shrunk(suffixes.withColumn("prior", F.lit(prior)), "suffix")
    domain = _shrunk(domains.join(suffix, "suffix").withColumn("prior", F.col("suffix_mean")), "domain")
    host = _shrunk(hosts.join(domain, "domain").withColumn("prior", F.col("domain_mean")), "host")
    deviation = F.sqrt(F.col("host_mean") * (1 - F.col("host_mean")) / (F.col("host_weight") + 1))
    return host.select("host", host_suffix(F.col("host")).alias("suffix"), registered_domain(F.col("host")).alias("domain"),
                       F.col("host_mean").alias("mean"), F.least(F.lit(1.0), F.col("host_mean") + deviations * deviation).alias("upper"))


def matched_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules``, pairs of ``host/path`` and verdict, that fits, as ``struct<rule, verdict>``."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda x: len(x[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, reputation: DataFrame, rules: Sequence[tuple[str, str]] = (), *, url_col: str = "url",
               least_good: float = 0.5) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict`` and ``upper``, the bound of the host's reputation.

    A rule such as ``("example.org/en/", "block")`` holds for the host and all its subdomains where
    the path starts with the rule's. Without a rule, a host is blocked when the upper bound of its
    share of good pages is below ``least_good``; a host without labelled pages is allowed. Null
    URLs and those without ``://`` have an empty host and path and are allowed. Columns of the
    same names are replaced.
    """
    named = (pages.drop("host", "path", "rule", "verdict", "upper")
             .withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))}))
    fit = free_name(named, "fit")
    judged = named.join(reputation.select("host", "upper"), "host", "left").withColumn(fit, matched_rule(F.col("host"), F.col("path"), rules))
    own = F.when(F.col("upper") < least_good, "block").otherwise("allow")
    return judged.withColumns({"rule": F.col(f"{fit}.rule"), "verdict": F.coalesce(f"{fit}.verdict", own)}).drop(fit)


#: Rules of the page filter; the longest that fits wins.
PAGE_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))


def url_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for every page, by rule or by the reputation of its host.

    The last number in a page's path is the id of the document that the page carries; that
    document's quality label is the page's outcome.
    """
    pages = table(spark, tables_dir, "pages")
    carried = F.expr(r"try_cast(regexp_extract(url, '/([0-9]+)[^/0-9]*/?([?#].*)?$', 1) as bigint)")
    outcomes = (pages.select(url_host(F.col("url")).alias("host"), carried.alias("doc_id"))
                .join(table(spark, tables_dir, "labels").select("doc_id", "quality"), "doc_id"))
    # Stored, so that Spark can split the pages of a very common host when it joins them.
    reputation = materialize(host_reputation(outcomes, good_col="quality"), "host-reputation")
    return judge_urls(pages.select("page_id", "url"), reputation, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict", "upper")
