"""URL filter: host and path rules whose block decisions reach a page's aliases.

A rule names a host and a path prefix; it fits the host and all its
subdomains, and the longest fitting rule decides.  Pages without a rule follow
their aliases: addresses that redirect to each other or name the same
canonical address are one group, found as connected components.  The rules judge
every address of a group, also those that no page in the table has.  In a group,
an explicitly allowed address outweighs blocked ones, and a group without any
decision is allowed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.components import connected_components
from tripflow.llm.tables import read_table, stored

ALLOW, BLOCK = "allow", "block"

#: Host, slash, path prefix -> decision.
RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""

_TRACKING = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid|mc_[ce]id|ref)(=|$)"
_BASE = r"""(?is)<base\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """Lower-case (A-Z) host after the first ``://``; empty for null or without one."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path from its slash up to ``?`` or ``#``; empty for null or without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, or null."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        own_host = (host == name) | F.endswith(host, F.lit("." + name))
        fits = F.when(own_host & F.startswith(path, F.lit(slash + rest)), rule).otherwise(fits)
    return fits


def resolved_link(href: Column, base: Column) -> Column:
    """Full address of a link on a page whose links start from ``base``; an empty link stays empty."""
    site = F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_replace(url_path(base), r"[^/]*$", "")
    return (
        F.when((href == "") | href.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), href)
        .when(F.startswith(href, F.lit("//")), F.concat(F.regexp_extract(base, r"(?s)^(.*?:)//", 1), href))
        .when(F.startswith(href, F.lit("/")), F.concat(site, href))
        .when(href.rlike("^[?#]"), F.concat(site, url_path(base), href))
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), href))
    )


def _without_dots(path: Column) -> Column:
    """``path`` with its ``.`` and ``..`` steps taken."""
    steps = F.aggregate(
        F.split(path, "/"),
        F.expr("array()").cast("array<string>"),
        lambda done, step: F.when(step == ".", done)
        .when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .otherwise(F.concat(done, F.array(step))),
    )
    return F.when(F.contains(path, F.lit("/.")), F.array_join(steps, "/")).otherwise(path)


def canonical_address(url: Column) -> Column:
    """The address that a server names as canonical for its usual variants.

    Drops the scheme, a leading ``www.`` or ``m.``, the fragment, parameters
    that only track visitors, a closing slash and ``.html``, and takes ``.`` and
    ``..`` steps.  Other parameters name a page of their own.
    """
    host = F.regexp_replace(url_host(url), r"^(www|m)\.", "")
    query = F.coalesce(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), F.lit(""))
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(_TRACKING)), "&")
    path = F.regexp_replace(_without_dots(url_path(url)), r"(\.html|/)$", "")
    return F.when(host == "", "").otherwise(F.concat(host, path, F.when(kept == "", "").otherwise(F.concat(F.lit("?"), kept))))


def judge_pages(pages: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; redirects are read from
    refresh tags and canonical links from link tags of the pages themselves,
    and relative ones start from the page's base tag or its own url.
    Null urls have an empty host and path, no alias and the verdict allow.
    Repeated rows stay repeated.
    """
    html = F.col("html")
    hrefs = pages.select("page_id", "url", *(F.regexp_extract(html, tag, 1).alias(name) for name, tag in (("canonical", _CANONICAL), ("refresh", _REFRESH), ("base", _BASE))))
    based = hrefs.withColumn("base", F.when(F.col("base") != "", resolved_link(F.col("base"), F.col("url"))).otherwise(F.col("url")))
    targets = []
    for name in ("canonical", "refresh"):
        target = resolved_link(F.col(name), F.col("base"))
        targets.append(F.struct(canonical_address(target).alias("address"), fitting_rule(url_host(target), _without_dots(url_path(target)), rules).alias("rule")))
    judged = stored(
        based.select(
            "page_id",
            url_host(F.col("url")).alias("host"),
            url_path(F.col("url")).alias("path"),
            canonical_address(F.col("url")).alias("address"),
            F.filter(F.array(*targets), lambda x: x["address"] != "").alias("links"),
        ).withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)),
        "judged-pages",
    )
    allowed = F.col("rule").isin([r for r, verdict in rules.items() if verdict == ALLOW])
    named = judged.where("host <> ''")
    links = named.select(F.col("address").alias("a"), F.explode("links").alias("link"))
    groups = connected_components(links.select("a", F.col("link.address").alias("b"))).toDF("address", "target")

    # One row per address first, so that a very common address is one row in the joins.
    decided = named.select("address", "rule").union(links.select("link.address", "link.rule")).groupBy("address").agg(F.max(allowed).alias("allow"), F.max(~allowed).alias("block"))
    placed = decided.join(groups, "address", "left").withColumn("target", F.coalesce("target", "address"))
    verdicts = placed.groupBy("target").agg((F.coalesce(F.max("block"), F.lit(False)) & ~F.coalesce(F.max("allow"), F.lit(False))).alias("blocked"))
    blocked = placed.join(verdicts.where("blocked"), "target", "left_semi").select("address", F.lit(True).alias("blocked"))
    own = F.when(allowed, ALLOW).when(F.col("rule").isNotNull(), BLOCK)
    return judged.join(blocked, "address", "left").select(
        "page_id", "host", "path", "rule", F.coalesce(own, F.when(F.col("blocked"), BLOCK), F.lit(ALLOW)).alias("verdict")
    )


def filter_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the url of every page under :data:`RULES`."""
    return judge_pages(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
