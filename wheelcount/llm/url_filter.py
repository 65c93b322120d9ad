"""Judge pages by rules for hosts and paths, and carry blocks over to aliases of blocked pages.

Pages are the same if one redirects to the other, names it as its canonical page, or has an
address that differs only in scheme, fragment, tracking parameters, dot segments or a trailing slash.
Connected components over such links bring all aliases together. Only short addresses are
shuffled, never page text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components

_TRACKING = r"(?<=[?&])(utm_[^=&#]*|ref|fbclid|gclid)(=[^&#]*)?(&|$)"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?\s*([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?\s*([^"'\s>]+)"""
_BASE = r"""(?is)<base\b[^>]*\bhref\s*=\s*["']?\s*([^"'\s>]+)"""


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, bool]], links: DataFrame | None = None) -> DataFrame:
    """A verdict on every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.

    ``rules`` are (host, path, allow), a list kept by hand. A rule fits its host and all subdomains
    where the path starts with the rule's; the longest rule wins, and of equally long ones an
    allowing one. A page without a rule is blocked if a page that is the same as it is blocked by
    rule and none is allowed by rule; otherwise it is allowed. ``links`` (``source``, ``target``)
    are redirects and canonical pages known from elsewhere; see ``page_links`` for those in pages.

    A null url, or one without ``://``, has an empty host and path, no rule and no aliases.
    Repeated rows are each judged.
    """
    url = F.coalesce("url", F.lit(""))
    known = F.array(*(
        F.struct(
            F.lit(len(host + path)).alias("length"), F.lit(allow).alias("allow"), F.lit(host + path).alias("rule"),
            F.lit(host).alias("host"), F.lit(path).alias("path"),
        )
        for host, path, allow in rules
    )).cast("array<struct<length int, allow boolean, rule string, host string, path string>>")
    parts = pages.select("page_id", address_key(url).alias("address"), *host_and_path(url))

    def fits(rule: Column) -> Column:
        within = (F.col("host") == rule["host"]) | F.endswith("host", F.concat(F.lit("."), rule["host"]))
        return within & F.startswith("path", rule["path"])

    judged = parts.withColumn("best", F.array_max(F.filter(known, fits))).select(
        "page_id", "host", "path", "address", F.col("best.rule").alias("rule"), F.col("best.allow").alias("allow")
    )
    if links is not None:
        ends = links.select(address_key(F.col("source")).alias("a"), address_key(F.col("target")).alias("b"))
        groups = connected_components(ends.where("a <> '' and b <> ''")).withColumnRenamed("node", "address")
        judged = judged.join(groups, "address", "left").withColumn("address", F.coalesce("component", "address"))
    # An alias is decided by rule alone, so only addresses with rules of their own are gathered.
    decided = judged.where("allow is not null and address <> ''").groupBy("address").agg(F.bool_or("allow").alias("alias"))
    return judged.join(decided, "address", "left").select(
        "page_id", "host", "path", "rule",
        F.when(F.coalesce("allow", "alias", F.lit(True)), "allow").otherwise("block").alias("verdict"),
    )


def page_links(pages: DataFrame) -> DataFrame:
    """Canonical and refresh links in the ``html`` of pages: ``source``, ``target``.

    Relative targets are resolved against the page's url, or its ``base`` element if it has one.
    """
    found = {"base": _BASE, "canonical": _CANONICAL, "refresh": _REFRESH}
    marked = pages.where(F.col("html").rlike("(?i)canonical|http-equiv"))  # most pages have neither
    marked = marked.select(
        F.col("url").alias("source"),
        *(F.regexp_replace(F.regexp_extract("html", x, 1), "(?i)&(amp|#0*38|#x0*26);", "&").alias(name) for name, x in found.items()),
    ).where("canonical <> '' or refresh <> ''")
    base = F.when(F.col("base") == "", F.col("source")).otherwise(F.coalesce(_resolved(F.col("base"), F.col("source")), "source"))
    links = marked.select("source", base.alias("base"), F.explode(F.array("canonical", "refresh")).alias("target"))
    return links.where("target <> ''").select("source", _resolved(F.col("target"), F.col("base")).alias("target")).where("target is not null")


def _resolved(target: Column, base: Column) -> Column:
    """The address that a link to ``target`` leads to from ``base``; null if either has no host."""
    site = F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*)", 1)
    page = F.regexp_extract(base, r"(?s)^(.*?://[^?#]*)", 1)
    folder = F.regexp_extract(host_and_path(base)[1], "(?s)^(.*/)", 1)
    return (
        F.when(target.rlike("(?i)^[a-z][a-z0-9+.-]*://"), target)
        .when(target.rlike("(?i)^[a-z][a-z0-9+.-]*:") | (site == ""), None)
        .when(F.startswith(target, F.lit("//")), F.concat(F.regexp_extract(base, "(?s)^(.*?:)//", 1), target))
        .when(F.startswith(target, F.lit("/")), F.concat(site, target))
        .when(F.startswith(target, F.lit("?")), F.concat(page, target))
        .when(F.startswith(target, F.lit("#")), base)
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), target))
    )


def host_and_path(url: Column) -> tuple[Column, Column]:
    """``host``, with A-Z lower-cased, and ``path`` of an address; both empty if it has no ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"), path.alias("path")


def address_key(url: Column) -> Column:
    """What addresses of one page have in common; empty without ``://``."""
    host, path = host_and_path(url)
    path = F.when(path.rlike(r"/\.\.?(/|$)"), _without_dots(path)).otherwise(path)
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, _TRACKING, ""), "[?&]$", "")
    return F.when(F.coalesce(host, F.lit("")) == "", "").otherwise(F.concat(host, F.rtrim(path, F.lit("/")), query))


def _without_dots(path: Column) -> Column:
    """A path that names the same place without ``.`` and ``..``."""
    def follow(done: Column, step: Column) -> Column:
        up = F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0)))
        return F.when(step == ".", done).when(step == "..", up).otherwise(F.array_append(done, step))

    steps = F.split(F.substr(path, F.lit(2)), "/")
    return F.concat(F.lit("/"), F.array_join(F.aggregate(steps, F.array().cast("array<string>"), follow), "/"))
