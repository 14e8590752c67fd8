"""Allow and block decisions for URLs and for all their aliases."""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.components import connected_components
from tallyloom.llm.storage import stored


class Rule(NamedTuple):
    """A verdict for a host with its subdomains and all paths that start so."""

    host: str
    path: str
    verdict: str


def _small(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between ``://`` and the first ``/``, ``?`` or ``#``, in
    lower case, and what follows up to ``?`` or ``#``; empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    part = lambda n: F.regexp_extract(url, "://([^/?#]*)([^?#]*)", n)
    return _small(part(1)), part(2)


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as struct(size, rule, verdict), or null."""
    fits = lambda r: ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
    found = [F.when(fits(r), F.struct(F.lit(len(r.host + r.path)).alias("size"), F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in rules]
    none = F.lit(None).cast("struct<size:int,rule:string,verdict:string>")
    return F.greatest(*found, none, none)


def address(url: Column) -> Column:
    """One name for the forms of a URL that servers redirect to each other:
    scheme, ``www.`` or ``m.``, query, fragment, closing slash, ``.html``."""
    host, path = host_and_path(url)
    path = F.regexp_replace(path, r"(/index)?(\.html?)?/*$", "")
    return F.when(host != "", F.concat(F.regexp_replace(host, r"^(www|m)\.|:(80|443)$", ""), path))


def resolved(target: Column, url: Column) -> Column:
    """A link's target as a whole URL, seen from the page at ``url``."""
    host, path = host_and_path(url)
    folder = F.regexp_replace(path, "[^/]*$", "")
    local = F.when(target.startswith("/"), target).when(target.rlike("^([?#]|$)"), path).otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), target))
    up = lambda done: F.when(F.size(done) > 1, F.slice(done, 1, F.size(done) - 1)).otherwise(done)
    walk = lambda done, step: F.when(step == "..", up(done)).when(step == ".", done).otherwise(F.array_append(done, step))
    local = F.array_join(F.aggregate(F.split(local, "/"), F.array().cast("array<string>"), walk), "/")
    whole = F.when(target.startswith("//"), F.concat(F.lit("http:"), target)).when(host != "", F.concat(F.lit("http://"), host, local))
    return F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target).otherwise(whole)


def declared_links(pages: DataFrame) -> DataFrame:
    """(address, other): canonical links and redirects that pages declare."""
    tag = lambda words: F.when(F.contains(_small(F.col("html")), F.lit(words[0])), F.regexp_extract("html", f"(?i)<{words[1]}[^>]*>", 0))
    tags = F.array(tag(("canonical", r"link\b[^>]*\bcanonical\b")), tag(("http-equiv", r"meta\b[^>]*\bhttp-equiv=.?refresh\b")))
    links = pages.select("url", F.explode(tags).alias("tag")).where("tag != ''")
    target = F.regexp_extract("tag", r"(?i)(?:href=[\"']?|url=)\s*([^\"'\s>]+)", 1)
    links = links.select("url", target.alias("target")).where("target != ''")
    return links.select(address(F.col("url")).alias("address"), address(resolved(F.col("target"), F.col("url"))).alias("other"))


def judge_urls(pages: DataFrame, rules: list[Rule], redirects: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of ``pages``.

    ``pages`` has page_id, url and html; ``redirects`` may add (from, to) URLs.
    A rule that fits decides.  Any other page takes the decision of its
    aliases, which redirects and canonical links connect: one that a rule
    allows allows all, else one that a rule blocks blocks all.  Without either
    a page is allowed.  Null URLs, and those without ``://``, have no aliases.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select(F.col("page_id").cast("long"), host.alias("host"), path.alias("path"), address(F.col("url")).alias("address"))
    rows = stored(rows.withColumn("own", longest_rule(F.col("host"), F.col("path"), rules)), "urls")
    links = declared_links(pages)
    if redirects is not None:
        a, b = redirects.columns
        links = links.union(redirects.select(address(F.col(a)), address(F.col(b))))
    groups = connected_components(links).withColumnRenamed("node", "address")
    ruled = rows.where("own is not null").groupBy("address").agg(F.min("own.verdict").alias("verdict"))
    # In the alphabet "allow" comes before "block", so the smallest verdict is the one that counts.
    decided = ruled.join(groups, "address", "left").groupBy(F.coalesce("component", "address").alias("component")).agg(F.min("verdict").alias("verdict"))
    names = rows.where("own is null").select("address").distinct().join(groups, "address", "left").select("address", F.coalesce("component", "address").alias("component"))
    taken = stored(names.join(decided, "component").select("address", F.col("verdict").alias("taken")), "alias-verdicts")
    verdict = F.coalesce("own.verdict", "taken", F.lit("allow"))
    return rows.join(taken, "address", "left").select("page_id", "host", "path", F.col("own.rule").alias("rule"), verdict.alias("verdict"))
