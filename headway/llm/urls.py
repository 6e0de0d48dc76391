"""URL filtering: fixed rules first, then the reputation of the host.

Reputation comes from labelled page outcomes (a page is junk or not).  Hosts
with few pages say little by themselves, so their junk rate is shrunk towards
that of their registered domain, which is shrunk towards its suffix, which is
shrunk towards the whole crawl: at each level a beta prior whose mean is the
parent's posterior mean and whose strength is estimated from how much the
children differ (empirical Bayes).  A host is blocked when even the lower bound
of its posterior junk rate is several times the crawl's rate, or above a half.
If hosts differ no more than by chance, none stands out and none is blocked.

A null url, or one without ``://``, has an empty host and path and is judged by
the crawl's overall rate.  Pages with null html have no outcome but get a
verdict; a host with no others is judged by what its domain, suffix or the crawl
lets expect.  Repeated rows are judged each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.scratch import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# (action, host, path prefix)
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
# Suffixes of two labels under which names are registered.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "com.br", "co.in", "com.cn")

MAX_JUNK = 0.5
# A host is also blocked if its junk rate is more than so many times the crawl's.
MAX_TIMES_CRAWL = 3
JUNK_SHARE = 0.2
BOUND_Z = 1.645


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """Struct (``rule``, ``action``) of the longest rule for the host or a parent domain and the path's start, or null."""
    found = F.lit(None).cast("struct<rule:string,action:string>")
    for action, domain, prefix in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(domain + prefix).alias("rule"), F.lit(action).alias("action"))).otherwise(found)
    return found


def page_outcomes(pages: DataFrame) -> DataFrame:
    """``host`` and ``junk`` of every page: 1 if a fifth of its words end in runs of symbols or shouts, else 0; null without html."""
    words = F.size(F.split("html", r"\s+"))
    marks = F.size(F.split("html", r"(?:[%*#$!]{2,}|&amp;&amp;)(?=\s|<)")) - 1
    return pages.select("host", F.when(F.col("html").isNotNull(), (marks >= JUNK_SHARE * words).cast("int")).alias("junk"))


def _strength(children: DataFrame, parent: str) -> float:
    """The prior strength that fits the spread of the children's rates around their parents' (moment estimate)."""
    spread = F.sum(F.col("n") * (F.col("junk") / F.col("n") - F.col(parent)) ** 2)
    chance = F.sum(F.col(parent) * (1 - F.col(parent)))
    room = F.sum(F.col("n") * F.col(parent) * (1 - F.col(parent)))
    # E[spread] = chance + rho * (room - chance), and rho = 1 / (strength + 1).
    rho = (spread - chance) / F.greatest(room - chance, F.lit(1e-9))
    rho = F.least(F.greatest(F.coalesce(rho, F.lit(0.0)), F.lit(1e-4)), F.lit(0.99))
    return children.where("n > 0").agg(1 / rho - 1).first()[0]


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """``host, pages, junk, junk_rate, junk_low, crawl_rate``: posterior mean and lower bound for every host, and the crawl's rate."""
    hosts = outcomes.groupBy("host").agg(F.count("junk").alias("n"), F.coalesce(F.sum("junk"), F.lit(0)).alias("junk"))
    last_two = F.substring_index("host", ".", -2)
    suffix = F.when(last_two.isin(*TWO_LABEL_SUFFIXES), last_two).otherwise(F.substring_index("host", ".", -1))
    domain = F.when(last_two.isin(*TWO_LABEL_SUFFIXES), F.substring_index("host", ".", -3)).otherwise(last_two)
    hosts = written(hosts.withColumn("suffix", suffix).withColumn("domain", domain), "hosts")
    overall = hosts.agg((F.coalesce(F.sum("junk"), F.lit(0)) + 0.5) / (F.coalesce(F.sum("n"), F.lit(0)) + 1)).first()[0]
    # Pages without a host count for the crawl, but are no host of their own.
    hosts = hosts.select("host", "suffix", "domain", *(F.when(F.col("host") == "", 0).otherwise(F.col(c)).alias(c) for c in ("n", "junk")))

    def shrunk(level: DataFrame) -> DataFrame:
        """``level`` with its posterior beta ``a, b``, given ``n``, ``junk`` and ``parent_rate``."""
        strength = _strength(level, "parent_rate")
        return level.withColumn("a", strength * F.col("parent_rate") + F.col("junk")).withColumn(
            "b", strength * (1 - F.col("parent_rate")) + F.col("n") - F.col("junk")
        )

    rate = F.col("a") / (F.col("a") + F.col("b"))
    sums = (F.sum("n").alias("n"), F.sum("junk").alias("junk"))
    suffixes = shrunk(hosts.groupBy("suffix").agg(*sums).withColumn("parent_rate", F.lit(overall)))
    domains = hosts.groupBy("domain", "suffix").agg(*sums).join(suffixes.select("suffix", rate.alias("parent_rate")), "suffix")
    domains = shrunk(domains).select("domain", rate.alias("parent_rate"))
    found = shrunk(hosts.join(domains, "domain"))
    total = F.col("a") + F.col("b")
    deviation = F.sqrt(F.col("a") * F.col("b") / (total * total * (total + 1)))
    return found.select(
        "host",
        F.col("n").alias("pages"),
        "junk",
        rate.alias("junk_rate"),
        F.greatest(F.lit(0.0), rate - BOUND_Z * deviation).alias("junk_low"),
        F.lit(overall).alias("crawl_rate"),
    )


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES, max_junk: float = MAX_JUNK) -> DataFrame:
    """``page_id, host, path, rule, verdict, junk_rate, junk_low`` for every row of ``pages`` (``page_id, url, html``)."""
    placed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    reputation = written(host_reputation(page_outcomes(placed)), "reputation")
    judged = placed.drop("html").join(reputation, "host", "left").withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
    limit = F.least(F.lit(max_junk), MAX_TIMES_CRAWL * F.col("crawl_rate"))
    by_host = F.when(F.col("junk_low") > limit, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", "fit.rule", F.coalesce("fit.action", by_host).alias("verdict"), "junk_rate", "junk_low"
    )


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its url: by the longest fitting rule, else by the host's reputation."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"))
