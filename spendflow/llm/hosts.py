"""URL filter: host rules first, then the host's reputation.

Reputation is the expected share of bad pages, learnt from labelled pages. A
host's outcomes are shrunk towards its registered domain, the domain's towards
its suffix, and the suffix's towards the whole: each level's beta prior has the
level above as its mean, with a strength fitted to how much children of that
level differ. A page is blocked when the lower bound of its host's posterior is
above the limit, so a few bad pages do not condemn a host. A host without
labelled pages has the posterior of its registered domain, else of its suffix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.llm.common import read, staged

# Rules by host and path: the verdict for the host, its subdomains and all paths below.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a url; both empty without ``://``."""
    there = F.coalesce(F.contains(url, F.lit("://")), F.lit(False))
    rest = F.regexp_extract(url, "(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.when(there, F.translate(host, upper, lower)).otherwise(""), F.when(there, path).otherwise("")


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the url's host or a parent of it and whose path starts the url's."""
    ordered = sorted(rules, key=len, reverse=True)
    fits = []
    for rule in ordered:
        name, _, rest = rule.partition("/")
        same = (host == name) | F.endswith(host, F.lit(f".{name}"))
        fits.append(F.when(same & F.startswith(path, F.lit(f"/{rest}")), F.lit(rule)))
    return F.coalesce(*fits)


# A suffix has many owners: this many average domains stand against those seen before it speaks for a new one.
SUFFIX_STRENGTH = 10.0
# Labels that countries put before their code for kinds of owners, as in co.uk or go.th.
OWNERS = "ac|co|com|edu|go|gov|in|mi|ne|net|or|org"
SUFFIX = rf"(?:(?:{OWNERS})\.[a-z]{{2}}|[^.]*)$"


def levels(host: Column) -> dict[str, Column]:
    """The suffix under which a host's owner registered, and the registered domain; a bare suffix is its own domain."""
    domain = F.regexp_extract(host, rf"(?:^|\.)([^.]+\.{SUFFIX})", 1)
    return {"suffix": F.regexp_extract(host, rf"(?:^|\.)({SUFFIX})", 1), "domain": F.when(domain == "", host).otherwise(domain)}


def _shrunk(counts: DataFrame, key: str, mean: Column, least: float = 0.0) -> DataFrame:
    """Posterior of each ``key`` under a beta prior with the parent's ``mean``.

    The prior's strength is a moment estimate: the spread of the children's bad
    shares beyond what their page counts explain, over all keys of the level. It
    is never below ``least``.
    """
    df = counts.withColumn("_mean", F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), mean)))
    noise = F.col("_mean") * (1 - F.col("_mean"))
    off = F.pow(F.col("bad") / F.col("n") - F.col("_mean"), 2)
    # Pearson statistic per key: 1 when counts explain everything, n when pages of a key are alike.
    fit = df.where("n > 1").agg(F.sum(off * F.col("n") / noise - 1).alias("over"), F.sum(F.col("n") - 1).alias("free"))
    share = F.greatest(F.lit(0.001), F.least(F.lit(0.999), F.coalesce(F.col("over") / F.col("free"), F.lit(0.5))))
    df = df.crossJoin(F.broadcast(fit.select(F.greatest(1 / share - 1, F.lit(least)).alias("_strength"))))  # one row
    a, b = F.col("bad") + F.col("_mean") * F.col("_strength"), F.col("n") - F.col("bad") + (1 - F.col("_mean")) * F.col("_strength")
    return df.withColumns({"alpha": a, "beta": b}).withColumn(f"{key}_mean", a / (a + b)).drop("_mean", "_strength")


def _lower(mean: str) -> Column:
    """Bound 1.64 standard deviations below the mean of a beta posterior."""
    a, b = F.col("alpha"), F.col("beta")
    spread = F.sqrt(a * b / (F.pow(a + b, 2) * (a + b + 1)))
    return F.greatest(F.lit(0.0), F.col(mean) - 1.64 * spread)


def reputations(outcomes: DataFrame, hosts: DataFrame) -> DataFrame:
    """``host, lower`` for each of the distinct ``hosts``, from rows of ``host`` and ``bad`` (0 or 1).

    Rows with a null outcome or an empty host are not counted. ``lower`` is the
    bound of the posterior of the host, its domain or its suffix, the first of
    them with labelled pages; it is null where none has any.
    """
    known = outcomes.where("bad IS NOT NULL AND host <> ''")
    by_host = known.groupBy("host").agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
    by_host = staged(by_host.withColumns(levels(F.col("host"))), "host-outcomes")
    by_domain = by_host.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    # Domains have owners of their own, so each counts once in its suffix, whatever its number of pages.
    by_suffix = by_domain.groupBy("suffix").agg(F.count("*").alias("n"), F.sum(F.col("bad") / F.col("n")).alias("bad"))
    whole = by_suffix.agg((F.sum("bad") / F.sum("n")).alias("all_mean"))
    suffixes = _shrunk(by_suffix.crossJoin(F.broadcast(whole)), "suffix", F.col("all_mean"), SUFFIX_STRENGTH).select("suffix", "suffix_mean", _lower("suffix_mean").alias("suffix_lower"))
    domains = _shrunk(by_domain.join(suffixes, "suffix"), "domain", F.col("suffix_mean")).select("domain", "domain_mean", _lower("domain_mean").alias("domain_lower"))
    labelled = _shrunk(by_host.join(domains, "domain"), "host", F.col("domain_mean")).select("host", _lower("host_mean").alias("host_lower"))
    rows = hosts.withColumns(levels(F.col("host"))).join(labelled, "host", "left")
    rows = rows.join(domains.select("domain", "domain_lower"), "domain", "left")
    rows = rows.join(suffixes.select("suffix", "suffix_lower"), "suffix", "left")
    return rows.select("host", F.coalesce("host_lower", "domain_lower", "suffix_lower").alias("lower"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str] = RULES, limit: float = 0.5) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict`` and the host's bound.

    A rule decides where one fits. Otherwise the page is blocked if its host's
    lower bound exceeds ``limit``; a host of a suffix without labelled pages is allowed.
    """
    host, path = split_url(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    rows = rows.join(reputations(outcomes, rows.select("host").distinct()), "host", "left")
    decided = F.try_element_at(F.create_map(*[F.lit(x) for kv in rules.items() for x in kv]), F.col("rule"))
    learnt = F.when(F.col("lower") > limit, "block").otherwise("allow")
    return rows.select("page_id", "host", "path", "rule", F.coalesce(decided, learnt).alias("verdict"), F.col("lower").alias("bad_share_bound"))


def page_verdicts(spark: SparkSession, data_root: str) -> DataFrame:
    """Judge every page; a page is bad where the document it shows is labelled low quality or toxic.

    A page shows the document whose number ends its path.
    """
    pages, labels = read(spark, data_root, "pages"), read(spark, data_root, "labels")
    host, path = split_url(F.col("url"))
    shown = pages.select(host.alias("host"), F.regexp_extract(path, "/([0-9]{1,18})(?:[./][^/]*)?$", 1).try_cast("long").alias("doc_id"))
    bad = F.greatest(1 - F.col("quality"), F.col("toxic"))
    return judge_urls(pages, shown.join(labels, "doc_id").select("host", bad.alias("bad")))
