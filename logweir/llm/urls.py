"""URL filtering that follows redirects and canonical links.

Rules block or allow a host, its subdomains and a path prefix; the longest
fitting rule wins.  A blocked page often has other addresses, which no rule
names.  Pages that redirect or point to each other are one component, and a
block on any of its addresses holds for all of them, unless a rule explicitly
allows an address in the component.

Defined results: a URL that is null or has no ``://`` has an empty host and
path, fits no rule, and is allowed.  Repeated rows get equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.fence import evaluate_once
from logweir.llm.components import connected_components

# verdict, host, path prefix
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def host_of(url: Column) -> Column:
    """The part between ``://`` and the first ``/``, ``?`` or ``#``, A-Z lower-cased."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The part from the host's end to the first ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules=None) -> Column:
    """``struct(rule, verdict)`` of the longest fitting rule, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    # The longest rule is tested first, so it is the outermost condition.
    for verdict, domain, prefix in sorted(rules or RULES, key=lambda r: len(r[1] + r[2])):
        fits = F.concat(F.lit("."), host).endswith(f".{domain}") & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(domain + prefix).alias("rule"),
                                      F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def address(url: Column) -> Column:
    """What different spellings of one address share: no scheme, fragment,
    tracking parameters or final slash."""
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.startswith("utm_")), "&")
    return F.when(F.instr(url, "://") > 0, F.concat(
        host_of(url), F.regexp_replace(path_of(url), "/$", ""), F.when(kept != "", F.concat(F.lit("?"), kept))
        .otherwise(F.lit(""))))


def _without_dots(path: Column) -> Column:
    """``path`` with its ``.`` and ``..`` parts followed."""
    parts = F.split(path, "/")
    ended = F.when(F.element_at(parts, -1).isin(".", ".."), F.lit("/")).otherwise(F.lit(""))
    kept = F.aggregate(F.slice(parts, 2, F.size(parts)), F.array().cast("array<string>"), lambda done, part: (
        F.when(part == ".", done)
        .when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .otherwise(F.concat(done, F.array(part)))))
    return F.concat(F.lit("/"), F.array_join(kept, "/"), F.when(F.size(kept) > 0, ended).otherwise(F.lit("")))


def resolved(target: Column, base: Column) -> Column:
    """``target`` as an absolute URL, read from the page ``base``; null if it has no host."""
    scheme = F.regexp_extract(base, r"^([^:/?#]+:)//", 1)
    site = F.regexp_extract(base, r"^([^:/?#]+://[^/?#]*)", 1)
    page = path_of(base)
    own_path = F.regexp_extract(target, r"^([^?#]*)", 1)
    rest = F.regexp_extract(target, r"^[^?#]*(.*)$", 1)
    folder = F.when(page == "", F.lit("/")).otherwise(F.regexp_extract(page, r"^(.*/)", 1))
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when((target == "") | target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:") | (site == ""), F.lit(None))
            .when(target.startswith("//"), F.concat(scheme, target))
            .when(target.startswith("#"), base)
            .when(target.startswith("?"), F.concat(site, page, target))
            .when(target.startswith("/"), F.concat(site, _without_dots(own_path), rest))
            .otherwise(F.concat(site, _without_dots(F.concat(folder, own_path)), rest)))


def page_links(pages: DataFrame) -> DataFrame:
    """``(url, target)`` of the canonical links and refresh redirects in ``html``.

    Relative targets are read from the page's own address, or from the one that
    its ``base`` element names.
    """
    named = r"""(?is)<base\b[^>]*\bhref=["']?([^"'\s>]+)"""
    canonical = r"""(?is)<link\b(?=[^>]*\brel=["']?canonical\b)[^>]*\bhref=["']?([^"'\s>]+)"""
    refresh = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv=["']?refresh\b)[^>]*\burl=["']?([^"'\s>]+)"""

    def found(pattern: str) -> Column:
        return F.regexp_replace(F.regexp_extract("html", pattern, 1), "(?i)&(amp|#38|#x26);", "&")

    # Pages without links are dropped before any address is worked out.
    links = (pages.select("url", evaluate_once(found(named)).alias("named"),
                          F.explode(F.array(found(canonical), found(refresh))).alias("found"))
             .where(F.col("found") != ""))
    base = F.coalesce(resolved(F.col("named"), F.col("url")), F.col("url"))
    return (links.withColumn("base", evaluate_once(base))
            .select("url", evaluate_once(resolved(F.col("found"), F.col("base"))).alias("target"))
            .where(F.col("target").isNotNull()))


def judge_urls(pages: DataFrame, links: DataFrame, rules=None) -> DataFrame:
    """Judge each row of ``pages(page_id, url)``, given ``links(url, target)``.

    Returns ``page_id, host, path, rule, verdict``; ``rule`` is null where the
    verdict comes from aliases or the default.
    """
    judged = pages.select("page_id", address(F.col("url")).alias("address"),
                          host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.withColumn("by_rule", rule_for(F.col("host"), F.col("path"), rules))

    edges = (links.select(address(F.col("url")).alias("a"), address(F.col("target")).alias("b"))
             .where("a != b"))
    members = connected_components(edges)
    # Link targets count even where they aren't pages of the table.
    ends = links.select(F.explode(F.array("url", "target")).alias("url")).union(pages.select("url"))
    named = (ends.select(address(F.col("url")).alias("node"),
                         rule_for(host_of(F.col("url")), path_of(F.col("url")), rules).verdict.alias("verdict"))
             .where(F.col("verdict").isNotNull())
             .groupBy("node").agg(F.max(F.col("verdict") == "allow").alias("allowed")))
    # An allowed address keeps its whole component from being blocked.
    blocked_groups = (members.join(named, "node").groupBy("component")
                      .agg(F.max("allowed").alias("allowed")).where(~F.col("allowed")))
    aliases = members.join(blocked_groups, "component").select("node")
    alone = named.where(~F.col("allowed")).join(members, "node", "left_anti").select("node")
    blocked = aliases.union(alone).select(F.col("node").alias("address"), F.lit("block").alias("by_alias"))
    return (judged.join(blocked, "address", "left")
            .select("page_id", "host", "path", F.col("by_rule.rule").alias("rule"),
                    F.coalesce("by_rule.verdict", "by_alias", F.lit("allow")).alias("verdict")))
