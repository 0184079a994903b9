"""Filtering URLs by fixed rules and by learned path templates.

Each host's paths form a tree of segments.  Where the segments below a branch
vary from page to page they become ``*``, and the branches below them are then
judged together; what remains are path templates, few for each host.  Every
branch of the tree carries the labels of the pages below it.  A branch whose
share of good pages does not differ significantly from its parent's is merged
into the parent, so rare branches are judged with the labels of similar ones.
A template is blocked when the smoothed share of good pages in its branch is
too low.  Fixed rules come first and override the templates.

The tree has ``DEPTH`` levels; what a longer path has beyond them is its last
segment, so a very long URL costs no more than its length.

Defined results: a null URL or one without ``://`` has an empty host and path
and is judged like any other; without labels nothing is blocked but by rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstar.llm.tables import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
WILDCARD = "*"
DEPTH = 8


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to the next ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest ``host/path`` rule that fits, else null.

    A rule fits its host and all subdomains when the path starts with the rule's.
    """
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def _segments(path: Column) -> Column:
    """Path segments; those with a digit are already wildcards."""
    parts = F.transform(F.split(F.ltrim(path, F.lit("/")), "/"), lambda s: F.when(s.rlike("[0-9]"), WILDCARD).otherwise(s))
    rest = F.array_join(F.slice(parts, DEPTH, F.greatest(F.size(parts), F.lit(1))), "/")
    return F.when(F.size(parts) <= DEPTH, parts).otherwise(F.concat(F.slice(parts, 1, DEPTH - 1), F.array(rest)))


def path_templates(urls: DataFrame, share: float, least: int) -> DataFrame:
    """``segments`` with wildcards for each different ``host`` and ``raw`` path of ``urls``.

    The segments below a branch become wildcards if at least ``least`` pages are
    there and the different segments number more than ``share`` of the pages.
    That joins the branches below, which may then vary too: each step settles at
    least one more level, and the last one finds nothing.
    """
    paths = stored(urls.groupBy("host", "raw").agg(F.any_value("segments").alias("segments"), F.count(F.lit(1)).alias("n")), "paths")
    while True:
        parents = F.slice(_branches(F.col("segments")), 1, F.size("segments"))
        steps = paths.select("host", "raw", "n", F.posexplode(F.arrays_zip(parents.alias("parent"), F.col("segments").alias("segment"))))
        steps = steps.select("host", "raw", "n", F.col("pos").alias("level"), "col.parent", "col.segment")
        pages, kinds = F.sum("n"), F.approx_count_distinct("segment")
        varied = steps.groupBy("host", "parent").agg(pages.alias("pages"), kinds.alias("kinds"))
        varied = varied.where((F.col("pages") >= least) & (F.col("kinds") > share * F.col("pages")))
        varied = stored(varied.select("host", "parent", F.lit(WILDCARD).alias("any")), "varied")
        if varied.isEmpty():
            return paths.select("host", "raw", "segments")
        step = F.struct("level", F.coalesce("any", "segment").alias("segment"))
        joined = steps.join(varied, ["host", "parent"], "left").groupBy("host", "raw")
        # At most ``DEPTH`` steps make a path.
        paths = joined.agg(F.any_value("n").alias("n"), F.array_sort(F.collect_list(step)).alias("steps"))
        paths = stored(paths.select("host", "raw", "n", F.col("steps.segment").alias("segments")), "paths")


def _branches(segments: Column) -> Column:
    """Keys of a template's branches from the host's root to the template itself."""
    return F.transform(
        F.sequence(F.lit(0), F.size(segments)), lambda n: F.xxhash64(n, F.array_join(F.slice(segments, 1, n), "/"))
    )


def blocked_templates(templates: DataFrame, least_purity: float, prior_weight: float, z: float) -> DataFrame:
    """The (host, template) rows that the labels reject.

    ``templates`` has ``host``, ``template``, ``segments``, and the numbers of
    ``labelled`` and ``good`` pages.
    """
    total = templates.agg(F.sum("good").alias("g"), F.sum("labelled").alias("n")).select(
        F.coalesce(F.try_divide("g", "n"), F.lit(1.0)).alias("prior")
    )
    paths = templates.select("host", "template", "labelled", "good", F.posexplode(_branches(F.col("segments"))).alias("depth", "branch"))
    branches = paths.groupBy("host", "branch").agg(F.sum("labelled").alias("all"), F.sum("good").alias("right"))
    judged = (
        paths.select("host", "template", "depth", "branch")
        .join(branches, ["host", "branch"])
        .groupBy("host", "template")
        # As deep as the path, so no larger than a URL.
        .agg(F.array_sort(F.collect_list(F.struct("depth", "all", "right"))).alias("line"))
    )

    def keep_or_merge(held: Column, branch: Column) -> Column:
        # Two shares of good pages: the branch's and that of what it would merge into.
        share, n = held["right"] / held["all"], branch["all"]
        spread = F.sqrt(share * (1 - share) / n) + F.lit(0.5) / n
        differs = (n > 0) & (held["all"] > 0) & (F.abs(branch["right"] / n - share) > z * spread)
        own = F.struct(branch["all"].alias("all"), branch["right"].alias("right"))
        return F.when(F.coalesce(differs, F.lit(False)), own).otherwise(held)

    root = F.struct(F.col("line")[0]["all"].alias("all"), F.col("line")[0]["right"].alias("right"))
    merged = judged.withColumn("held", F.aggregate("line", root, keep_or_merge))
    purity = (F.col("held.right") + prior_weight * F.col("prior")) / (F.col("held.all") + prior_weight)
    # One row: the share of good pages over all hosts.
    return merged.join(F.broadcast(total)).where(purity < least_purity).select("host", "template")


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    labels: DataFrame,
    label_key: Column,
    id_column: str = "page_id",
    least_purity: float = 0.5,
    prior_weight: float = 5.0,
    z: float = 2.6,
    variable_share: float = 0.2,
    least_pages: int = 20,
) -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``template``, ``rule`` and ``verdict``.

    ``labels`` has ``label_key`` and a boolean ``good``, one row per key;
    ``label_key`` is an expression over the pages' columns.
    """
    urls = pages.select(
        F.col(id_column), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), label_key.alias("_key")
    ).withColumn("segments", _segments(F.col("path")))
    urls = urls.withColumn("raw", F.array_join("segments", "/"))
    urls = (
        urls.drop("segments")
        .join(path_templates(urls, variable_share, least_pages), ["host", "raw"])
        .withColumn("template", F.array_join("segments", "/"))
        .withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
        .drop("raw")
    )
    # Read back evenly, whatever the join before did.
    urls = stored(urls, "urls")
    known = labels.select(F.col("label_key").alias("_label"), "good")
    templates = (
        urls.join(known, F.col("_key") == F.col("_label"), "left")
        .groupBy("host", "template")
        .agg(
            F.any_value("segments").alias("segments"),
            F.count("good").alias("labelled"),
            F.count_if(F.col("good")).alias("good"),
        )
    )
    blocked = stored(blocked_templates(templates, least_purity, prior_weight, z), "blocked").select(
        F.col("host").alias("_bad_host"), F.col("template").alias("_bad_template")
    )
    on_template = [F.col("host") == F.col("_bad_host"), F.col("template") == F.col("_bad_template")]
    learned = F.when(F.col("_bad_host").isNotNull(), "block").otherwise("allow")
    return urls.join(blocked, reduce(Column.__and__, on_template), "left").select(
        id_column,
        "host",
        "path",
        "template",
        F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", learned).alias("verdict"),
    )
