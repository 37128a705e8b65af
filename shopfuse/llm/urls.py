"""URL allow and block rules that hold for redirects and canonical addresses too.

A rule names a host and the beginning of a path; the longest rule that fits a URL
decides. Pages also state other addresses of themselves: a canonical link, or a
redirect in a refresh tag. Addresses linked that way form connected components, and
a page without a rule of its own is blocked when any address of its component is.
An explicit allow rule on the page itself always comes first.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfuse.llm.components import components
from shopfuse.session import cut_lineage, table_path

_URL = r"(?s)^(.*?://)([^/?#]*)([^?#]*)([^#]*)"
_ATTRIBUTE = r"""\s*=\s*["']?([^"'\s>]+)"""
_CANONICAL_TAG = r"""(?i)<link\s[^>]*?rel\s*=\s*["']?canonical\b[^>]*>"""
_REFRESH_TAG = r"""(?i)<meta\s[^>]*?http-equiv\s*=\s*["']?refresh\b[^>]*>"""


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host(url: Column) -> Column:
    """Host of a URL, A-Z lower-cased; empty without ``://``."""
    return _lower(F.coalesce(F.regexp_extract(url, _URL, 2), F.lit("")))


def path(url: Column) -> Column:
    """Path of a URL, up to its query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 3), F.lit(""))


def address(url: Column) -> Column:
    """What names a page: host, path and query, without scheme and fragment. Null without a host."""
    return F.when(host(url) != "", F.concat(F.lit("//"), host(url), path(url), F.regexp_extract(url, _URL, 4)))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as a struct (``n``, ``rule``, ``action``), else null.

    ``rules`` are (action, host, path). A rule fits its host and all subdomains where the
    path starts with the rule's.
    """
    fits = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p),
                   F.struct(F.lit(len(h + p)).alias("n"), F.lit(h + p).alias("rule"), F.lit(action).alias("action")))
            for action, h, p in rules]
    return F.array_max(F.array(*fits))


def stated_addresses(html: Column, url: Column) -> Column:
    """Addresses that a page gives as its own: canonical links and refresh redirects.

    Links without a host are resolved against the page's URL; a relative one that does not
    begin with ``/`` replaces what follows the last ``/`` of the path.
    """
    canonical = F.regexp_extract(F.regexp_extract(html, _CANONICAL_TAG, 0), r"(?i)\bhref" + _ATTRIBUTE, 1)
    refresh = F.regexp_extract(F.regexp_extract(html, _REFRESH_TAG, 0), r"(?i)\burl" + _ATTRIBUTE, 1)

    def full(link: Column) -> Column:
        link = F.replace(link, F.lit("&amp;"), F.lit("&"))
        top = F.concat(F.lit("x://"), host(url))
        folder = F.regexp_extract(path(url), r"(?s)^(.*/)", 1)
        return (F.when(link == "", None).when(link.contains("://"), link)
                .when(link.startswith("//"), F.concat(F.lit("x:"), link))
                .when(link.startswith("/"), F.concat(top, link))
                .otherwise(F.concat(top, F.when(folder == "", F.lit("/")).otherwise(folder), link)))

    return F.array_compact(F.array(address(full(canonical)), address(full(refresh))))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Judge pages (``page_id``, ``url``, ``html``) by rules and by their other addresses.

    Returns ``page_id``, ``host``, ``path``, the page's own ``rule`` (null without one) and
    ``verdict``. Pages without a usable URL, and pages that neither a rule nor a blocked
    address concerns, are allowed.
    """
    url = F.col("url")
    own = pages.select("page_id", host(url).alias("host"), path(url).alias("path"), address(url).alias("_address"),
                       stated_addresses(F.col("html"), url).alias("_others"))
    judged = cut_lineage(own.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules)))
    links = judged.filter(F.size("_others") > 0).select(F.col("_address").alias("a"), F.explode("_others").alias("b"))
    linked = components(links)
    as_url = F.concat(F.lit("x:"), F.col("vertex"))
    action = longest_rule(host(as_url), path(as_url), rules)["action"]
    # Rules also hold for addresses that are linked but not stored as pages.
    blocked = linked.filter(action == "block").select("component").distinct()
    reached = linked.join(blocked, "component", "left_semi").select(F.col("vertex").alias("_address"), F.lit("block").alias("_alias"))
    return judged.join(reached, "_address", "left").select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.action", "_alias", F.lit("allow")).alias("verdict"))


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict on every stored page by a small set of country and language rules."""
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]
    return judge_urls(spark.read.parquet(table_path(tables, "pages")), rules)
