"""URL filter that follows redirects and canonical links.

Rules on hosts and paths allow or block an address. Addresses that a page's
redirect or canonical link declares to be the same page form a connected
component, and a block of one holds for its aliases, so a blocked page can't come
back under another name. An explicit allow takes precedence.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.shared import unused_name
from postpulse.operators.graph import connected_components


class Rule(NamedTuple):
    """A rule holds for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CANONICAL = r"""(?i)(<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>)"""
_BASE = r"""(?i)<base\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?i)(<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>)"""


def _rest(url: Column) -> Column:
    """What follows the first ``://``; null if there is none."""
    at = F.instr(url, "://")
    return F.when(at > 0, url.substr(at + 3, F.length(url)))


def host_of(url: Column) -> Column:
    """The host with A-Z lower-cased, empty for null and for text without ``://``."""
    host = F.regexp_extract(_rest(url), r"^([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The path up to a query or fragment, empty where ``host_of`` is empty for lack of ``://``."""
    return F.coalesce(F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; else null."""
    found = F.lit(None)
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def query_of(url: Column) -> Column:
    """The query with its question mark, up to a fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(_rest(url), r"^[^?#]*(\?[^#]*)", 1), F.lit(""))


def _address(url: Column) -> Column:
    """What tells pages apart: all but the fragment, and the scheme, as rules hold for all schemes."""
    return F.struct(host_of(url).alias("host"), path_of(url).alias("path"), query_of(url).alias("query"))


def _unescaped(value: Column) -> Column:
    """An HTML attribute with its character references for the delimiters of a URL replaced."""
    for char, name in (("/", "sol"), (":", "colon"), ("?", "quest"), ("=", "equals"), ("&", "amp")):
        value = F.regexp_replace(value, f"(?i)&({name}|#0*{ord(char)}|#x0*{ord(char):x});", char)
    return value


def _resolved(target: Column, base: Column) -> Column:
    """The absolute address of a link on a page at ``base`` (after RFC 3986); null for
    one like ``mailto:x``, which names no host."""
    site, path = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0), path_of(base)
    own_path, rest = F.regexp_extract(target, r"^[^?#]*", 0), F.regexp_extract(target, r"(?s)[?#].*", 0)
    folder = F.regexp_extract(path, r"(?s)^/(.*/)?", 1)
    joined = F.when(own_path.startswith("/"), own_path.substr(F.lit(2), F.length(target))).otherwise(F.concat(folder, own_path))
    # Dots at the end name a folder. Each ".." takes back the part before it.
    kept = F.aggregate(
        F.split(F.regexp_replace(joined, r"(^|/)(\.\.?)$", "$1$2/"), "/"), F.array().cast("array<string>"),
        lambda done, part: F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(part == ".", done).otherwise(F.concat(done, F.array(part))),
    )
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), None)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(own_path != "", F.concat(site, F.lit("/"), F.array_join(kept, "/"), rest))
        .when(target.startswith("?"), F.concat(site, path, target))
        .otherwise(base)
    )


def _computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Only ``columns``, as a generator's output: the optimizer copies no expression
    into those that use it, which would multiply at every step."""
    return rows.select(F.inline(F.array(F.struct(*(c.alias(name) for name, c in columns.items())))))


def declared_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Addresses (``src``, ``dst``) that a page's canonical link or refresh
    redirect declares to be the same. Relative targets start from the page's
    ``<base>``, if it has one, or else from its own address."""
    canonical = F.regexp_extract(F.regexp_extract(html, _CANONICAL, 1), r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract(F.regexp_extract(html, _REFRESH, 1), r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    base = F.regexp_extract(html, _BASE, 1)
    links = pages.select(F.col(url).alias("url"), base.alias("base"), F.explode(F.array(canonical, refresh)).alias("target")).filter("target != ''")
    own, base, target = F.col("url"), F.col("base"), F.col("target")
    links = _computed(links, url=own, base=_unescaped(base), target=_unescaped(target))
    links = _computed(links, url=own, base=F.coalesce(F.when(base != "", _resolved(base, own)), own), target=target)
    links = _computed(links, url=own, target=_resolved(target, base))
    links = _computed(links, src=_address(own), dst=_address(target))
    return links.filter("src.host != '' AND dst.host != '' AND src != dst").distinct()


def judge_urls(
    pages: DataFrame, rules: tuple[Rule, ...] = RULES, url: str = "url", html: str = "html", links: DataFrame | None = None
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the longest that fits) and ``verdict``.

    A rule's verdict always holds for the addresses it fits. An address without a
    rule is blocked if one of its aliases is blocked by a rule and none is allowed
    by one, and allowed otherwise. Aliases are connected by ``links`` (``src``,
    ``dst`` structs of host, path and query), by default ``declared_links``. A null url,
    or one without ``://``, has an empty host and path and is allowed.
    ``rules`` is a short list, as each becomes a condition of its own.
    """
    same = connected_components(declared_links(pages, url, html) if links is None else links)
    ruled = same.withColumn("verdict", matching_rule(F.col("node.host"), F.col("node.path"), rules)["verdict"])
    blocked = ruled.groupBy("component").agg(
        F.max(F.col("verdict") == "block").alias("block"), F.max(F.col("verdict") == "allow").alias("allow")
    ).filter("block AND NOT allow")
    query, alias = unused_name(pages, "query"), unused_name(pages, "alias")
    aliases = same.join(blocked, "component").select("node.host", "node.path", F.col("node.query").alias(query), F.lit(True).alias(alias))
    found = matching_rule(F.col("host"), F.col("path"), rules)
    return (
        pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url)), query: query_of(F.col(url))})
        .join(aliases, ["host", "path", query], "left")
        .withColumn("rule", found["rule"])
        .withColumn("verdict", F.coalesce(found["verdict"], F.when(F.col(alias), "block"), F.lit("allow")))
        .drop(alias, query)
    )
