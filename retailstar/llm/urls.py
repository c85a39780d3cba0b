"""URL verdicts from host rules and a tree of path templates.

Urls under a rule take the rule's verdict and serve as labelled examples for
the others.  Per host, the paths form a tree by their segments.  A segment
that few urls share beside many others, such as a user's name or a page
number, is variable and becomes a wildcard, which leaves one template for each
kind of page.  A segment whose examples differ from those beside it is always
told apart.  The tree takes two passes, whatever its depth: the first finds
the steady segments of each level, the second those below each resulting node.
Templates of a host whose blocked share does not differ significantly are
merged, and a template is rejected when its blocked share, smoothed by that of
the same template on all hosts, reaches a half.  Without examples nothing is
rejected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.scratch import saved

#: Part of its node's urls with which a segment is steady however many others
#: stand beside it.
SHARE = 0.05
#: Examples that a segment needs to be told apart by them.
EXAMPLES = 5
#: Standard errors that tell a segment's examples from the others, among very
#: many segments, and two groups of templates.
SEGMENT_ERRORS, TEMPLATE_ERRORS = 3.0, 1.96
#: Steps of the blocked share by which a host's templates are grouped.
STEPS = 50
#: Urls for which the smoothing stands.
PRIOR = 10.0
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; empty without a ``://`` and for NULL."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest (verdict, host, path) that fits, NULL if none does."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        under = (host == rule_host) | host.endswith("." + rule_host)
        rule = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        out = F.when(under & path.startswith(rule_path), rule).otherwise(out)
    return out


def _differs(known: Column, bad: Column, all_known: Column, all_bad: Column) -> Column:
    """Whether the blocked share of enough examples differs significantly from
    that of the others among all.  Without others, half an example of each
    verdict stands for them."""
    alone = all_known == known
    m, rest = F.greatest(known, F.lit(1)), F.when(alone, 1).otherwise(all_known - known)
    p, q = bad / m, F.when(alone, 0.5).otherwise(all_bad - bad) / rest
    pooled = (p * m + q * rest) / (m + rest)
    return (known >= EXAMPLES) & (F.abs(p - q) > SEGMENT_ERRORS * F.sqrt(pooled * (1 - pooled) * (1 / m + 1 / rest)))


def _told_apart(parts: DataFrame) -> DataFrame:
    """The (host, node, segment) of ``parts`` that are not generalised."""
    sums = [F.sum(c).alias(c) for c in ("known", "bad")]
    totals = [F.sum("known").alias("all_known"), F.sum("bad").alias("all_bad")]
    differs = _differs(F.col("known"), F.col("bad"), F.col("all_known"), F.col("all_bad"))
    each = parts.where("segment IS NOT NULL").groupBy("host", "node", "segment")
    each = saved(each.agg(F.count(F.lit(1)).alias("n"), *sums), "segments")
    beside = each.groupBy("host", "node").agg(*totals, F.sum("n").alias("all"), F.count(F.lit(1)).alias("distinct"))
    everywhere = each.where("known > 0").groupBy("node", "segment").agg(*sums)
    everywhere = everywhere.join(everywhere.groupBy("node").agg(*totals), "node").where(differs)
    everywhere = everywhere.select("node", "segment", F.lit(True).alias("elsewhere"))
    steady = (F.col("n") > 1) & ((F.col("n") >= F.col("distinct")) | (F.col("n") >= SHARE * F.col("all")))
    return (
        each.join(beside, ["host", "node"])
        .join(everywhere, ["node", "segment"], "left")
        .where(steady | differs | F.col("elsewhere"))
        .select("host", "node", "segment", F.lit(True).alias("apart"))
    )


def _generalised(paths: DataFrame, nodes: Column, name: str) -> DataFrame:
    """``id`` and ``parts`` of every path: its segments, variable ones as ``*``.

    ``nodes`` has the node above each segment and one for the path's end,
    which stands as a row without a segment.
    """
    at = paths.withColumn("node", nodes).withColumn("at", F.arrays_zip("segment", "node"))
    parts = at.select("id", "host", "known", "bad", F.posexplode("at").alias("level", "at"))
    parts = parts.select("id", "host", "known", "bad", "level", "at.*")
    part = F.when(F.col("apart"), F.col("segment")).otherwise("*")
    placed = F.when(F.col("segment").isNotNull(), F.struct("level", part.alias("part")))
    joined = parts.join(_told_apart(parts), ["host", "node", "segment"], "left")
    ordered = F.array_sort(F.collect_list(placed))
    return saved(joined.groupBy("id").agg(ordered.alias("parts")).select("id", "parts.part"), name)


def _with_templates(paths: DataFrame) -> DataFrame:
    """``paths`` (``id``, ``host``, ``segment``, ``known``, ``bad``) with ``template``."""
    levels = F.sequence(F.lit(0).cast("bigint"), F.size("segment").cast("bigint"))
    rough = _generalised(paths, levels, "rough-templates").withColumnRenamed("part", "above")
    # A node is known by the hash of the generalised segments that lead to it.
    below = F.aggregate(
        "above",
        F.array(F.lit(0).cast("bigint")),
        lambda nodes, part: F.concat(nodes, F.array(F.xxhash64(F.element_at(nodes, -1), part))),
    )
    fine = _generalised(paths.join(rough, "id"), below, "templates")
    template = F.concat_ws("/", F.concat(F.array(F.lit("")), "part"))
    return paths.join(fine.select("id", template.alias("template")), "id")


def _template_purity(paths: DataFrame) -> DataFrame:
    """The smoothed blocked share ``purity`` of each (host, template)."""
    sums = [F.sum(c).alias(c) for c in ("known", "bad")]
    each = saved(paths.groupBy("host", "template").agg(F.count(F.lit(1)).alias("n"), *sums), "template-counts")
    everywhere = each.groupBy("template").agg((F.sum("bad") / (F.sum("known") + PRIOR)).alias("prior"))
    smoothed = each.join(everywhere, "template")
    share = (F.col("bad") + PRIOR * F.col("prior")) / (F.col("known") + PRIOR)
    smoothed = smoothed.withColumn("step", F.floor(share * STEPS))
    # Groups of templates next to each other by blocked share are merged
    # unless a test tells them apart.  A host has at most STEPS + 1 of them.
    groups = smoothed.groupBy("host", "step").agg(
        *sums, F.sum("n").alias("n"), (F.sum(F.col("prior") * F.col("n")) / F.sum("n")).alias("prior")
    )
    m = F.col("known") + PRIOR
    groups = groups.withColumns({"m": m, "p": (F.col("bad") + PRIOR * F.col("prior")) / m})
    by_share = Window.partitionBy("host").orderBy("step")
    p, m = F.lag("p").over(by_share), F.lag("m").over(by_share)
    pooled = (F.col("p") * F.col("m") + p * m) / (F.col("m") + m)
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("m") + 1 / m))
    apart = F.coalesce((F.abs(F.col("p") - p) > TEMPLATE_ERRORS * error).cast("int"), F.lit(0))
    groups = groups.withColumn("apart", apart).withColumn("branch", F.sum("apart").over(by_share))
    branch = Window.partitionBy("host", "branch")
    prior = F.sum(F.col("prior") * F.col("n")).over(branch) / F.sum("n").over(branch)
    purity = (F.sum("bad").over(branch) + PRIOR * prior) / (F.sum("known").over(branch) + PRIOR)
    groups = groups.select("host", "step", purity.alias("purity"))
    return smoothed.join(groups, ["host", "step"]).select("host", "template", "purity")


def judged(pages: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template``
    and ``purity`` of every row of ``pages`` (``page_id``, ``url``).

    ``rules`` are (``allow`` or ``block``, host, path).  A rule fits its host
    and all subdomains where the path starts with the rule's; the longest
    wins.  A NULL url, or one without ``://``, has an empty host and path and
    is judged by the template of empty paths.  Repeated rows are judged alike.
    """
    host, path = host_and_path(F.col("url"))
    urls = saved(pages.select("page_id", host.alias("host"), path.alias("path")), "urls")
    # Each path counts once, however often its page was fetched.
    paths = urls.select("host", "path").distinct().withColumn("_rule", _rule(F.col("host"), F.col("path"), rules))
    paths = paths.select(
        F.monotonically_increasing_id().alias("id"),
        "host",
        "path",
        "_rule.*",
        F.filter(F.split("path", "/"), lambda s: s != "").alias("segment"),
    )
    known = F.col("verdict").isNotNull()
    examples = {"known": known.cast("bigint"), "bad": (known & (F.col("verdict") == "block")).cast("bigint")}
    paths = saved(paths.withColumns(examples), "paths")
    placed = saved(_with_templates(paths), "placed-paths")
    verdict = F.coalesce("verdict", F.when(F.col("purity") >= 0.5, "block").otherwise("allow"))
    verdicts = placed.join(_template_purity(placed), ["host", "template"])
    return urls.join(verdicts, ["host", "path"]).select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "purity"
    )
