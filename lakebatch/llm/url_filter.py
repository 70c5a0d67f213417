"""Allow and block pages by url, with redirects and canonical links taken into account.

A rule names a host, which covers its subdomains, and the start of a path; the
longest rule that fits decides.  Urls that no rule fits take over the decision
of their aliases: the urls that redirects or canonical links connect them with,
over any number of steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakebatch.operators.graph import connected_components

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _rest(url: Column) -> Column:
    """What follows the first ``://``; empty without one."""
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def host_of(url: Column) -> Column:
    """From ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z as lower case; else empty."""
    return F.translate(F.regexp_extract(_rest(url), r"^([^/?#]*)", 1), _CAPITALS, _SMALL)


def path_of(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def query_of(url: Column) -> Column:
    """From the first ``?`` after the path up to ``#`` or the end; else empty."""
    return F.regexp_extract(_rest(url), r"^[^?#]*(\?[^#]*)", 1)


def _deciding_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` of each distinct url that a rule fits."""
    labels = F.split("host", r"\.", -1)
    covers = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    named = rules.select(F.col("host").alias("_host"), F.col("path").alias("_path"), "verdict").distinct()
    fit = (urls.select("host", "path").distinct().withColumn("_cover", F.explode(covers))
           .join(named, (F.col("_cover") == F.col("_host")) & F.startswith("path", "_path")))
    rule = F.concat("_host", "_path")
    return (fit.groupBy("host", "path")
            .agg(F.max(F.struct(F.length(rule).alias("length"), (F.col("verdict") == "allow").alias("allow"),
                                rule.alias("rule"), "verdict")).alias("best"))
            .select("host", "path", "best.rule", "best.verdict"))


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Rule and verdict for each page.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``);
    ``links`` has the urls ``src`` and ``dst`` of redirects and canonical links.
    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict``.

    Among rules of equal length, and among aliases, ``allow`` goes before
    ``block``.  A url without rule or decided alias is allowed.  Aliases are the
    same url if host, path and query are: one path can redirect to unrelated
    pages, by its query.  A null url, or one without ``://``, has an empty
    host and path, fits no rule and has no aliases.
    """
    parts = lambda url: (host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), query_of(F.col(url)).alias("query"))
    name = F.concat("host", "path", "query")
    parsed = pages.select(F.col(id_col).alias("page_id"), *parts(url_col))
    ends = links.select(*(F.struct(*parts(c)).alias(c) for c in ("src", "dst"))).where("src.host != '' AND dst.host != ''").checkpoint()
    linked = ends.select("src.*").union(ends.select("dst.*")).distinct()
    best = _deciding_rules(parsed.select("host", "path").union(linked.select("host", "path")), rules).checkpoint()
    edges = ends.select(*(F.concat(f"{c}.host", f"{c}.path", f"{c}.query").alias(c) for c in ("src", "dst")))
    aliases = connected_components(linked.select(name.alias("id")), edges)
    decided = (aliases.join(linked.join(best, ["host", "path"]).select(name.alias("id"), "verdict"), "id").groupBy("component")
               .agg(F.min("verdict").alias("_shared")))  # "allow" sorts first
    inherited = aliases.join(decided, "component").select(F.col("id").alias("_url"), "_shared")
    return (parsed.join(best, ["host", "path"], "left")
            .join(inherited, name == F.col("_url"), "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", "_shared", F.lit("allow")).alias("verdict")))
