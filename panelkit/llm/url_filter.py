"""Block and allow decisions for pages, carried over to other addresses of the same page.

Rules name a host and the start of a path. Pages that no rule fits take the decision of their
aliases: addresses connected by redirects, canonical links or spelling, whether or not there is a page
for them. Aliases are the connected components of these links, found by a distributed job.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.components import connected_components
from panelkit.llm.storage import WorkFolder

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
TRACKING = r"(?<=[?&])(?:utm_[a-z]+|ref|fbclid|gclid)=[^&#]*&?"
CANONICAL = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)"


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """Host with A-Z in lower case; empty for null or where there is no ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """Path without query and fragment; empty for null or where there is no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 2)


def _longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest fitting rule as a struct, or null. Of equally long ones allow wins."""
    known = F.array(
        *(
            F.struct(
                F.lit(len(r.host) + len(r.path)).alias("length"),
                F.lit(r.verdict != "block").alias("allows"),
                F.lit(r.host).alias("host"),
                F.lit(r.path).alias("path"),
            )
            for r in rules
        )
    )

    def fits(rule: Column) -> Column:
        inside = F.concat(F.lit("."), host).endswith(F.concat(F.lit("."), rule["host"]))
        return inside & path.startswith(rule["path"])

    return F.array_max(F.filter(known, fits))


def plain_address(url: Column) -> Column:
    """The address as https, its host in lower case, without fragment, tracking parameters and final slash."""
    scheme = F.regexp_replace(F.lower(F.regexp_extract(url, r"(?s)^(.*?)://", 1)), "^http$", "https")
    after_host = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    after_host = F.regexp_replace(F.regexp_replace(after_host, TRACKING, ""), r"[/?&]+$", "")
    return F.concat(scheme, F.lit("://"), host_of(url), after_host)


def _without_dot_segments(address: Column) -> Column:
    """The address with ``.`` and ``..`` in its path carried out."""
    site = F.regexp_extract(address, r"(?s)^.*?://[^/?#]*", 0)
    path = path_of(address)
    rest = F.substr(address, F.length(site) + F.length(path) + 1)

    def walk(kept: Column, part: Column) -> Column:
        up = F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(1)))
        return F.when(part == "..", up).when(part == ".", kept).otherwise(F.concat(kept, F.array(part)))

    parts = F.split(F.regexp_replace(path, r"/\.\.?$", "$0/"), "/")
    walked = F.aggregate(F.slice(parts, 2, F.size(parts)), F.slice(parts, 1, 1), walk)
    return F.when(path.rlike(r"/\.\.?(?:/|$)"), F.concat(site, F.array_join(walked, "/"), rest)).otherwise(address)


def resolved(target: Column, url: Column) -> Column:
    """The full address that ``target`` means on the page ``url``; null if it has no host (``mailto:``)."""
    site = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.regexp_replace(path_of(url), r"[^/]*$", "")
    full = (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(F.regexp_extract(url, r"(?s)^.*?:", 0), target))
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.startswith("?"), F.concat(site, path_of(url), target))
        .when(target.startswith("#"), url)
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), target))
    )
    cleaned = F.transform(F.array(full), lambda f: F.when(f.contains("://"), _without_dot_segments(f)))
    return cleaned[0]


def link_targets() -> Column:
    """Full addresses that a page redirects to or names as canonical in its HTML."""
    found = F.array_compact(F.array(F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REFRESH, 1)))
    return F.array_compact(F.transform(F.filter(found, lambda t: t != ""), lambda t: resolved(t, F.col("url"))))


def alias_links(pages: DataFrame) -> DataFrame:
    """Pairs of addresses of one page: redirects and canonical links in its HTML, and plain spelling."""
    ends = F.concat(F.array(plain_address(F.col("url"))), F.transform(link_targets(), plain_address))
    return pages.where(F.col("url").contains("://")).select("url", F.explode(ends).alias("alias"))


def judge_pages(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict.

    The longest rule that fits decides. A page without one takes over its aliases' decision: allow if
    a rule allows any of them, else block if a rule blocks any, else allow. Rules also fit redirect and
    canonical targets that are no page themselves, as they are written. Null addresses and those
    without ``://`` have no alias.
    """
    work = WorkFolder(pages.sparkSession, "url-filter")
    roots = connected_components(alias_links(pages), work).toDF("url", "root")

    def target_allows(target: Column) -> Column:
        return _longest_rule(host_of(target), path_of(target), rules)["allows"]

    judged = work.keep(
        pages.select(
            "page_id",
            "url",
            host_of(F.col("url")).alias("host"),
            path_of(F.col("url")).alias("path"),
            F.array_max(F.transform(link_targets(), target_allows)).alias("target_allows"),
        )
        .withColumn("rule", _longest_rule(F.col("host"), F.col("path"), rules))
        .join(roots, "url", "left")
    )
    known = judged.select("root", F.greatest("rule.allows", "target_allows").alias("allows"))
    groups = known.where("root is not null and allows is not null").groupBy("root").agg(
        F.max("allows").alias("alias_allows")
    )
    # Most pages have no alias; together in the join, they would all go to one task.
    alone = judged.where("root is null").withColumn("alias_allows", F.lit(None).cast("boolean"))
    linked = judged.where("root is not null").join(work.keep(groups), "root", "left")
    allows = F.coalesce("rule.allows", "alias_allows", F.lit(True))
    return linked.unionByName(alone).select(
        "page_id",
        "host",
        "path",
        F.concat("rule.host", "rule.path").alias("rule"),
        F.when(allows, "allow").otherwise("block").alias("verdict"),
    )
