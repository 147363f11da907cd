"""URL verdicts from host and path rules, carried over to aliases of the same page.

Addresses that redirect to each other, or that name each other as canonical,
are one page.  An address that no rule fits is blocked if one of its aliases
is blocked and none is explicitly allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.components import connected_components
from churnscope.llm.storage import stored


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^(.*?://)([^/?#]*)([^?#]*)"
#: Query parameters that only track where a visitor came from.
_TRACKING = r"([?&])(?:utm_[a-z]+|gclid|fbclid|ref)=[^&#]*"
_CANONICAL = (r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?"""
              r"""\bhref\s*=\s*["']?([^"'\s>]+)""")
_REFRESH = (r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?"""
            r"""\burl\s*=\s*["']?([^"'\s>]+)""")


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 2), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 3), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct of the longest fitting rule's text and verdict, or null."""
    found = F.lit(None).cast("struct<rule:string,ruled:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("ruled"))).otherwise(found)
    return found


def plain_form(url: Column) -> Column:
    """The address that servers redirect variants to.

    https, no ``www.`` or ``m.`` host, no tracking parameters, fragment or closing slash.
    """
    rest = F.regexp_replace(F.regexp_replace(F.regexp_replace(
        F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)", 1), "(?s)#.*", ""), _TRACKING, "$1"),
        "[?&]+$", "")
    host = F.regexp_replace(host_of(url), r"^(?:www|m)\.(?=[^.]+\.)", "")
    return F.concat(F.lit("https://"), host, F.regexp_replace(rest, r"/$", ""))


def _without_dots(path: Column) -> Column:
    """``path`` with its ``.`` and ``..`` steps taken."""
    steps = F.split(path, "/")
    ends_open = F.element_at(steps, -1).isin(".", "..")
    taken = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: (
        F.when(step == ".", done)
        .when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .otherwise(F.concat(done, F.array(step)))))
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.concat(
        F.array_join(taken, "/"), F.when(ends_open, "/").otherwise(""))).otherwise(path)


def resolved(href: Column, page: Column) -> Column:
    """The address that a link on ``page`` leads to; null if it is none with a host (``mailto:`` and such)."""
    href = F.replace(href, F.lit("&amp;"), F.lit("&"))
    origin = F.regexp_extract(page, r"(?s)^.*?://[^/?#]*", 0)
    path = F.when(path_of(page) == "", "/").otherwise(path_of(page))
    own_path, rest = F.regexp_extract(href, r"(?s)^[^?#]*", 0), F.regexp_extract(href, r"(?s)^[^?#]*(.*)", 1)
    below = F.concat(F.regexp_extract(path, r"(?s)^.*/", 0), own_path)
    return (F.when(href.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), href)
            .when(href.startswith("//"), F.concat(F.lit("https:"), href))
            .when(href.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), None)
            .when(href.startswith("#"), page)
            .when(href.startswith("?"), F.concat(origin, path, href))
            .otherwise(F.concat(origin, _without_dots(
                F.when(href.startswith("/"), own_path).otherwise(below)), rest)))


def alias_links(pages: DataFrame) -> DataFrame:
    """Links ``src`` to ``dst``: plain forms, canonical links and refreshes of the pages."""
    target = F.explode(F.concat(*(F.regexp_extract_all("html", F.lit(tag), 1) for tag in (_CANONICAL, _REFRESH))))
    named = (pages.where("html IS NOT NULL").select("url", target.alias("href"))
             .where("href != ''"))
    links = named.select(F.col("url").alias("src"), resolved(F.col("href"), F.col("url")).alias("dst")).dropna()
    links = links.unionByName(links.select(F.col("dst").alias("src"),
                                           plain_form(F.col("dst")).alias("dst")))
    return links.unionByName(pages.select(F.col("url").alias("src"),
                                          plain_form(F.col("url")).alias("dst")))


def judge_urls(pages: DataFrame, rules: Sequence[Rule],
               redirects: DataFrame | None = None) -> DataFrame:
    """Per page ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    The longest fitting rule decides.  Where none fits, the page's aliases do, as above.
    ``redirects`` may add observed redirects (``src``, ``dst``).  ``rules`` are
    a list written by people, not a table.

    A null address, or one without ``://``, has an empty host and path and is allowed.
    Repeated rows are judged each; other columns of ``pages`` are ignored.
    """
    pages = pages.select("page_id", "url", "html")
    links = alias_links(pages.where("url LIKE '%://%'"))
    if redirects is not None:
        links = links.unionByName(redirects.select("src", "dst"))
    aliases = stored(connected_components(links), "aliases")
    ruled = aliases.select("component", fitting_rule(
        host_of(F.col("node")), path_of(F.col("node")), rules)["ruled"].alias("ruled"))
    passed_on = ruled.groupBy("component").agg(
        F.when(F.max(F.col("ruled") == "block") & ~F.max(
            F.coalesce(F.col("ruled") == "allow", F.lit(False))), "block").alias("inherited"))
    blocked = (aliases.join(passed_on.where("inherited = 'block'"), "component")
               .select(F.col("node").alias("url"), "inherited"))
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    return (pages.select("page_id", "url").join(blocked, "url", "left")
            .select("page_id", host.alias("host"), path.alias("path"), "inherited",
                    fitting_rule(host, path, rules).alias("own"))
            .select("page_id", "host", "path", "own.rule",
                    F.coalesce("own.ruled", "inherited", F.lit("allow")).alias("verdict")))
