"""Filter URLs by host and path rules, and by templates learned from labelled URLs.

The paths of a host form a tree. At each place of a path, segments that many of the host's URLs share stay
as they are; the others vary from page to page and become wildcards, so pages made from one template
share a branch. Walking down a branch, each node's share of blocked labels is
smoothed towards that of the node above it; a node that doesn't differ from it statistically is merged
into it. Labels speak for an unlabelled branch only if at least two of its siblings have some.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.components import free_names, stored
from rowsmith.sources.tables import read_table

# Rules of the page filter: verdict, host (with its subdomains) and how the path starts.
PAGE_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
              ("allow", "org", "/fr/")]

SHARED = 0.01  # share of a host's URLs of the same depth that a fixed segment has; so at most 100 are fixed at a place
DEPTH = 8  # levels of a branch; what lies deeper is one segment
WEIGHT = 4.0  # labels that the smoothing counts as much as a node's own
PRIOR = 0.1  # blocked share where no label speaks
REJECT = 0.7  # blocked share from which a template is rejected
Z = 1.64  # standard errors within which a node is merged into the one above


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it is null or has no ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Struct (verdict, rule) of the longest rule that fits, else null."""
    ordered = sorted(rules, key=lambda r: len(r[1] + r[2]), reverse=True)
    return F.coalesce(F.lit(None).cast("struct<verdict:string,rule:string>"), *(
        F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p),
               F.struct(F.lit(verdict).alias("verdict"), F.lit(h + p).alias("rule")))
        for verdict, h, p in ordered))


def path_segments(path: Column) -> Column:
    """The segments of a path; those from level ``DEPTH`` on are one."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    rest = F.array_join(F.slice(segments, DEPTH, F.greatest(F.size(segments), F.lit(1))), "/")
    return F.when(F.size(segments) <= DEPTH, segments).otherwise(F.concat(F.slice(segments, 1, DEPTH - 1), F.array(rest)))


def fixed_segments(urls: DataFrame) -> DataFrame:
    """Per ``host`` and ``depth`` of its paths: ``fixed``, the segments with their places that don't vary.

    ``urls`` has ``host`` and ``segments``. A segment is fixed at its place if several different URLs of the
    host and depth have it there, and at least the share ``SHARED`` of them.
    """
    depth = F.size("segments").alias("depth")
    places = urls.distinct().select("host", depth, F.posexplode("segments").alias("place", "segment"))
    values = places.groupBy("host", "depth", "place", "segment").agg(F.count("*").alias("n"))
    # Every URL has one segment at the first place, so the counts there add up to the number of URLs.
    sizes = values.where("place = 0").groupBy("host", "depth").agg(F.sum("n").alias("urls"))
    common = values.where("n > 1").join(sizes, ["host", "depth"]).where(F.col("n") >= SHARED * F.col("urls"))
    return common.groupBy("host", "depth").agg(F.collect_list(F.struct("place", "segment")).alias("fixed"))


def template(segments: Column, fixed: Column) -> Column:
    """``segments`` with a wildcard for each that isn't among ``fixed``."""
    stays = lambda s, place: F.exists(fixed, lambda f: (f["place"] == place) & (f["segment"] == s))
    return F.transform(segments, lambda s, place: F.when(stays(s, place), s).otherwise("*"))


def judge_templates(urls: DataFrame) -> DataFrame:
    """Verdict of each template from ``urls`` with ``host``, ``template`` and ``label`` (block, allow or null).

    Returns ``host``, ``template``, ``blocked`` (smoothed share) and ``verdict``.
    """
    labelled = urls.groupBy("host", "template").agg(
        F.count_if(F.col("label") == "block").alias("block"), F.count("label").alias("n"))
    depths = F.sequence(F.lit(0), F.size("template"))
    branches = labelled.select("*", F.explode(depths).alias("depth")).withColumn("node", F.slice("template", 1, F.col("depth")))
    below = F.when(F.col("n") > 0, F.coalesce(F.get("template", F.col("depth")), F.lit("")))
    nodes = branches.groupBy("host", "node").agg(
        F.sum("block").alias("block"), F.sum("n").alias("n"), (F.min(below) != F.max(below)).alias("general"),
        (F.min(below) == "").alias("direct"))
    walk = (
        branches.select("host", "template", "depth", "node").join(nodes, ["host", "node"])
        .groupBy("host", "template")
        .agg(F.array_sort(F.collect_list(F.struct(
            "depth", "block", "n", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("general", "direct"))))).alias("walk"))
    )

    def step(above: Column, node: Column) -> Column:
        base = above["share"]
        smoothed = (node["block"] + WEIGHT * base) / (node["n"] + WEIGHT)
        differs = F.abs(node["block"] - node["n"] * base) > Z * F.sqrt(node["n"] * base * (1 - base))
        own = F.when(differs, smoothed).otherwise(base)
        # What the next node starts from: this share if it holds for several branches, else what it had.
        # A page right at this node is judged by labels of such pages or of several branches, not of a single branch.
        return F.struct(F.when(node["general"], own).otherwise(base).alias("share"),
                        F.when(node["general"] | node["direct"], own).otherwise(base).alias("own"))

    start = F.struct(F.lit(PRIOR).alias("share"), F.lit(PRIOR).alias("own"))
    blocked = F.aggregate("walk", start, step, lambda end: end["own"])
    return walk.select("host", "template", blocked.alias("blocked")).withColumn(
        "verdict", F.when(F.col("blocked") >= REJECT, "block").otherwise("allow"))


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]], url: str = "url", into: str = "judged",
                label: str | None = None) -> DataFrame:
    """Add struct ``into`` with ``host``, ``path``, ``rule`` and ``verdict`` of each URL.

    A rule that fits decides, and labels its URLs for learning; templates judge the rest. Column ``label``
    can give more URLs a label, ``block`` or ``allow``; others count as none. Null URLs and those without
    ``://`` have an empty host and path and are judged by their labels, so without any they are allowed.
    Repeated rows stay repeated; a column already named ``into`` is replaced.
    """
    rule, segments, depth, fixed, own, host_of, of, learned_verdict = free_names(
        pages.withColumn(into, F.lit(None)), "rule", "segments", "depth", "fixed", "template", "host_of", "template_of", "learned")
    host, path = url_parts(F.col(url))
    given = F.when(F.col(label).isin("block", "allow"), F.col(label)) if label else F.lit(None).cast("string")
    # The label is read before ``into`` may replace its column.
    judged = F.struct(host.alias("host"), path.alias("path"), given.alias("label"))
    parts = pages.withColumn(into, judged).withColumn(rule, fitting_rule(F.col(f"{into}.host"), F.col(f"{into}.path"), rules))
    parts = parts.withColumn(segments, path_segments(F.col(f"{into}.path")))
    shared = fixed_segments(parts.select(F.col(f"{into}.host").alias("host"), F.col(segments).alias("segments")))
    # Stored, so that its size is known: it is sent to all tasks if small, and else the rows of a busy host can be split.
    shared = stored(shared.select(F.col("host").alias(host_of), F.col("depth").alias(depth), F.col("fixed").alias(fixed)), "fixed-segments")
    parts = parts.join(shared, (F.col(f"{into}.host") == F.col(host_of)) & (F.size(segments) == F.col(depth)), "left")
    parts = parts.withColumn(own, template(F.col(segments), F.coalesce(fixed, F.array()))).drop(host_of, depth, fixed, segments)
    learned = judge_templates(parts.select(F.col(f"{into}.host").alias("host"), F.col(own).alias("template"),
                                           F.coalesce(f"{rule}.verdict", f"{into}.label").alias("label")))
    learned = learned.select(F.col("host").alias(host_of), F.col("template").alias(of), F.col("verdict").alias(learned_verdict))
    joined = parts.join(learned, (F.col(f"{into}.host") == F.col(host_of)) & (F.col(own) == F.col(of)), "left")
    verdict = F.coalesce(f"{rule}.verdict", learned_verdict).alias("verdict")
    return joined.withColumn(into, F.struct(f"{into}.host", f"{into}.path", f"{rule}.rule", verdict)).drop(rule, own, host_of, of, learned_verdict)


def page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Per page of ``pages``: host, path, fitting rule and verdict of its URL."""
    judged = filter_urls(read_table(spark, root, "pages").select("page_id", "url"), PAGE_RULES)
    return judged.select("page_id", "judged.*")
