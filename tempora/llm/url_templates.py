"""URL filtering by rules and, where no rule applies, by path templates.

The paths of a host form a tree. Segments that vary become wildcards, sibling
branches whose labelled urls look alike are merged, and a template is rejected
if its labelled urls are blocked almost without exception. Small branches lean
on their parents, so a few unlucky labels reject nothing, and a template with
hardly any labels of its own is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.llm.lineage import cut

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WILDCARD = "*"
# A segment stays as it is if at least so many paths have it at the same place.
FIXED_URLS = 3
# Labels that a parent's share counts for when a branch is judged.
PRIOR_LABELS = 5.0
# Standard errors within which a branch looks like its parent.
SIMILAR = 2.0
REJECT_SHARE = 0.9
# Labels that a template needs of its own to be rejected.
REJECT_LABELS = 5
# What is assumed of a host without labels, which is never enough to reject.
UNKNOWN_SHARE = 0.5


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash; A-Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host, then path) that covers the url, or null."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, rest = rule.partition("/")
        covered = (host == domain) | host.endswith("." + domain)
        found.append(F.when(covered & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def with_templates(urls: DataFrame) -> DataFrame:
    """Add ``template``, the url's path with varying segments as wildcards.

    ``urls`` has ``host``, ``path`` and ``segments``. A segment stays as it is
    if at least FIXED_URLS different paths have it below the same template,
    however large the host and however often it was crawled. Every pass settles at least one more depth; most hosts need two.
    """
    wild = F.transform("segments", lambda _: F.lit(WILDCARD)).alias("template")
    paths = cut(urls.select("host", "path", "segments").distinct().select("host", "path", "segments", wild))
    moving = True
    while moving:
        branches = F.transform("segments", lambda s, n: F.struct(F.slice("template", F.lit(1), n).alias("above"), s.alias("segment")))
        parts = paths.select("host", "path", "template", F.posexplode(branches).alias("depth", "branch"))
        often = parts.groupBy("host", "branch").agg(F.count("*").alias("paths")).where(F.col("paths") >= FIXED_URLS).select("host", "branch", F.lit(True).alias("fixed"))
        name = F.when(F.col("fixed"), F.col("branch.segment")).otherwise(F.lit(WILDCARD))
        part = F.struct("depth", F.col("branch.segment").alias("segment"), name.alias("name"), (name != F.get("template", F.col("depth"))).alias("moved"))
        again = parts.join(often, ["host", "branch"], "left").groupBy("host", "path").agg(F.array_sort(F.collect_list(part)).alias("parts"))
        paths = cut(again.select("host", "path", F.col("parts.segment").alias("segments"), F.col("parts.name").alias("template"), F.exists("parts", lambda x: x["moved"]).alias("moved")))
        moving = not paths.where("moved").isEmpty()
    found = urls.join(paths.select("host", "path", "template"), ["host", "path"], "left")
    return found.withColumn("template", F.coalesce("template", "segments")).drop("segments")


def blocked_shares(urls: DataFrame) -> DataFrame:
    """``host, template, own_labels, blocked_share``: labels of every template and their smoothed share of blocked ones.

    ``urls`` has ``host``, ``template`` and ``blocked`` (null where unlabelled).
    Walking from the host down to the template, each branch that differs from
    its parent counts for itself; those that don't are merged into one. A
    branch without labels has its parent's share and 0 labels of its own.
    """
    leaves = urls.groupBy("host", "template").agg(F.count("blocked").alias("labels"), F.count_if("blocked").alias("bad"))
    prefixes = F.transform(F.sequence(F.lit(0), F.size("template")), lambda n: F.slice("template", F.lit(1), n))
    chains = leaves.select("host", "template", "labels", "bad", F.explode(prefixes).alias("node"))
    nodes = chains.groupBy("host", "node").agg(F.sum("labels").alias("labels"), F.sum("bad").alias("bad"))
    depth = F.size("node")
    parent = nodes.select("host", F.col("node").alias("parent"), (F.col("bad") / F.nullif("labels", F.lit(0))).alias("usual"))
    child = nodes.withColumn("parent", F.when(depth > 0, F.slice("node", F.lit(1), F.greatest(depth - 1, F.lit(0)))))
    error = F.sqrt(F.greatest(F.col("usual") * (1 - F.col("usual")), F.lit(1e-6)) * F.col("labels"))
    alike = F.coalesce(F.abs(F.col("bad") - F.col("usual") * F.col("labels")) <= SIMILAR * error, F.lit(True))
    branches = child.join(parent, ["host", "parent"], "left").withColumn("merged", alike & (depth > 0) & (F.col("labels") > 0))
    pooled = branches.where("merged").groupBy("host", "parent").agg(F.sum("labels").alias("all_labels"), F.sum("bad").alias("all_bad"))
    judged = branches.join(pooled, ["host", "parent"], "left").select(
        "host",
        "node",
        F.when(F.col("merged"), F.col("all_labels")).otherwise(F.col("labels")).alias("labels"),
        F.when(F.col("merged"), F.col("all_bad")).otherwise(F.col("bad")).alias("bad"),
    )
    steps = F.array_sort(F.collect_list(F.struct(F.size("node").alias("depth"), "labels", "bad")))
    smoothed = F.aggregate(steps, F.lit(UNKNOWN_SHARE), lambda share, s: (s["bad"] + PRIOR_LABELS * share) / (s["labels"] + PRIOR_LABELS))
    own = chains.select("host", "template", "node", F.col("labels").alias("own_labels"))
    return own.join(judged, ["host", "node"]).groupBy("host", "template", "own_labels").agg(smoothed.alias("blocked_share"))


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Allow or block every page by its url.

    Reads ``page_id`` and ``url``; other columns are ignored. ``rules`` maps a
    host suffix and path prefix such as ``example.org/es/`` to ``allow`` or
    ``block``. The urls that rules cover are the labels from which the
    templates of the others are judged. Returns page_id, host, path, rule,
    verdict, template and blocked_share. A null url, or one without ``://``,
    has an empty host and path; repeated rows stay.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(said)) for rule, said in rules.items()], F.lit(None).cast("string"))
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    templates = with_templates(urls.withColumn("said", verdict).withColumn("segments", segments))
    # A path crawled many times is one label.
    labels = templates.select("host", "path", "template", (F.col("said") == "block").alias("blocked")).distinct()
    shares = blocked_shares(labels)
    learned = F.when((F.col("own_labels") >= REJECT_LABELS) & (F.col("blocked_share") >= REJECT_SHARE), "block").otherwise("allow")
    return templates.join(shares, ["host", "template"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("said", learned).alias("verdict"), F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "blocked_share"
    )
