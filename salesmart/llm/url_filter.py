"""Allow and block decisions on web pages, shared by all addresses of a resource.

Rules name a host and a path prefix. Addresses that redirect to each other,
or name the same canonical address, are one resource: a page without a rule
of its own takes the decision of its aliases, where an allow rule beats any
block rule.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from salesmart.session import stored

from .components import connected_components
from .tables import read

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\bcontent\s*=\s*["']?[^"'>]*?url\s*=\s*["']?([^"'\s>]+)"""


def host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, with A-Z in lower case; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, _ADDRESS, 1), UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to a query or fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct; null if none does. Of equally long ones an allow rule wins.

    A rule fits its host and all subdomains where the path starts with its own.
    The rules are a short policy list that becomes part of the plan.
    """
    out = F.lit(None).cast("struct<verdict:string,rule:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.verdict == "allow")):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        out = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.host + rule.path).alias("rule"))).otherwise(out)
    return out


def _resource(url: Column) -> Column:
    """An address without its fragment, which never reaches the server."""
    return F.regexp_replace(url, "(?s)#.*$", "")


def page_links(pages: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` from each page's address to its canonical address and the target of its refresh."""
    found = pages.where(F.col("url").contains("://")).select(
        "url", F.explode(F.array(F.regexp_extract("html", _CANONICAL, 1), F.regexp_extract("html", _REFRESH, 1))).alias("to")
    ).where("to != ''")
    to, url = F.replace("to", F.lit("&amp;"), F.lit("&")), F.col("url")
    scheme = F.substring_index(url, "://", 1)
    origin = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*(?:/(?:[^?#]*/)?)?)", 1)
    absolute = (
        F.when(to.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), to)
        .when(to.startswith("//"), F.concat(scheme, F.lit(":"), to))
        .when(to.startswith("/"), F.concat(origin, to))
        .otherwise(F.concat(folder, F.when(folder.endswith("/"), "").otherwise("/"), to))
    )
    return found.select(_resource(url).alias("a"), _resource(absolute).alias("b"))


def judge_pages(pages: DataFrame, links: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``links`` holds pairs ``a``, ``b`` of addresses that are one resource. A
    page's own rule decides; else any allow rule on an alias, else any block
    rule on one; else the page is allowed. Aliases count whether or not they
    have a row in ``pages``. A null address or one without ``://`` has an empty
    host and path. Repeated pages are each judged.
    """
    judged = pages.select(
        "page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"),
        F.coalesce(_resource(F.col("url")), F.lit("")).alias("node"),
    ).withColumn("own", matching_rule(F.col("host"), F.col("path"), rules))
    members = stored(connected_components(links, "a", "b"))
    ruled = matching_rule(host(F.col("node")), path(F.col("node")), rules)["verdict"]
    decided = stored(
        members.withColumn("verdict", ruled).groupBy("component").agg(F.min("verdict").alias("shared"))
        .where("shared IS NOT NULL")  # 'allow' sorts before 'block'
    )
    aliases = stored(members.join(decided, "component").select("node", "shared"))
    return judged.join(aliases, "node", "left").select(
        "page_id", "host", "path", F.col("own")["rule"].alias("rule"),
        F.coalesce(F.col("own")["verdict"], "shared", F.lit("allow")).alias("verdict"),
    )


def filter_pages(spark: SparkSession, root: str) -> DataFrame:
    """Judge every page by :data:`RULES`, following canonical links and refreshes found in the pages."""
    pages = read(spark, root, "pages")
    return judge_pages(pages, page_links(pages), RULES)
