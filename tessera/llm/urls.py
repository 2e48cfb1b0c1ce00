"""URL filters: rules for known hosts and paths, and path templates for the rest.

Per host, the paths form a tree of segments. A segment that holds few of its node's URLs varies (a number, a slug)
and becomes a wildcard, so few templates remain per host; but a segment whose URLs are labelled or blocked more or
less often than its siblings' stays literal, so that a blocked section says nothing about the others. Where two
segments in a row vary, places no longer tell sections apart: the rest of the path is searched for the next segment that
stays literal, and the tree goes on below it. So ``/*/*`` stands for two or more segments, and every segment is judged.

URLs are labelled by a table of judged pages and by the rules. Templates under the same parent whose labelled URLs are
blocked at statistically similar rates are merged to pool their evidence. A template is rejected when its blocked
share of labelled URLs, smoothed towards a low prior, reaches ``REJECT`` and enough of its URLs are labelled.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import read_table, shared_root

RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
LITERAL_SHARE = 0.05  # of a node's URLs that a segment needs to stay literal: at most 20 per node do
LITERAL_COUNT = 5
PRIOR, PRIOR_WEIGHT = 0.1, 5.0
REJECT = 0.5
LABELLED_SHARE = 0.2  # of a template's URLs that must be labelled to reject the others
SIMILAR = 1.96  # standard errors


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty if none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, capitals, capitals.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty if there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """struct(rule, verdict) of the longest rule that fits, else null.

    A rule is a host and the start of a path, such as ``example.com/de/``. It fits the host and its subdomains.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        domain, slash, start = rule.partition("/")
        fits = ((host == F.lit(domain)) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _differs(part: str) -> Column:
    """Whether the share of ``part`` in a segment's URLs is ``SIMILAR`` standard errors from that of its siblings."""
    own, others = F.col("_n"), F.col("_all") - F.col("_n")
    pooled = (F.col(f"_all{part}") + F.lit(1)) / (F.col("_all") + F.lit(2))
    error = F.sqrt(pooled * (F.lit(1) - pooled) * (F.lit(1) / own + F.lit(1) / others))
    apart = F.abs(F.col(part) / own - (F.col(f"_all{part}") - F.col(part)) / others)
    return F.when((own > F.lit(1)) & (others > F.lit(0)), apart >= F.lit(SIMILAR) * error).otherwise(F.lit(False))


def path_templates(urls: DataFrame) -> DataFrame:
    """``urls`` (host, path, _bad, ...) with ``template``, such as ``/en/*``; the host belongs to it.

    ``_bad`` is the label, null if there is none. One level at a time, URLs are counted per node and segment and looked
    up among the segments that stay literal. There are as many levels as the paths branch, however long they are: a path
    ends early only if all URLs below a literal segment are the same, or if none of its other segments stays literal.
    """
    labelled, blocked = F.count("_bad"), F.count_if("_bad")
    shared_root(urls.sparkSession)  # makes sure a checkpoint folder is set
    parts = F.filter(F.split("path", "/"), lambda s: s != F.lit(""))
    rows = urls.withColumns({"_url": F.monotonically_increasing_id(), "_rest": parts, "template": F.lit("")}).checkpoint()
    anywhere = F.col("template").endswith("/*/*")
    below = F.slice("_rest", F.lit(2), F.greatest(F.size("_rest"), F.lit(1)))
    while not (going := rows.where(F.size("_rest") > F.lit(0))).isEmpty():
        ahead = F.when(anywhere, F.array_distinct("_rest")).otherwise(F.slice("_rest", 1, 1))
        ending = F.when(~anywhere, F.xxhash64(below)).alias("_ending")
        segments = going.select("_url", "host", "template", "_bad", ending, F.posexplode(ahead).alias("_place", "_segment"))
        counts = segments.groupBy("host", "template", "_segment").agg(
            F.count(F.lit(1)).alias("_n"),
            labelled.alias("_labelled"),
            blocked.alias("_blocked"),
            F.coalesce(F.min("_ending") == F.max("_ending"), F.lit(False)).alias("_one_path"),
        )
        nodes = going.groupBy("host", "template").agg(
            F.count(F.lit(1)).alias("_all"), labelled.alias("_all_labelled"), blocked.alias("_all_blocked")
        )
        frequent = (F.col("_n") >= F.lit(LITERAL_COUNT)) & (F.col("_n") >= F.col("_all") * F.lit(LITERAL_SHARE))
        literal = (
            counts.where(F.col("_n") > F.lit(1))
            .join(nodes, ["host", "template"])
            .where(frequent | _differs("_labelled") | _differs("_blocked"))
            .select("host", "template", "_segment", "_one_path")
        )
        first = F.min_by(F.struct("_segment", "_one_path"), "_place").alias("_next")
        found = segments.join(literal, ["host", "template", "_segment"]).groupBy("_url").agg(first)
        rows = rows.join(found, "_url", "left")
        segment, one_path = F.col("_next._segment"), F.coalesce("_next._one_path", F.lit(False))
        ended = (F.size("_rest") == F.lit(0)) | (anywhere & segment.isNull())
        step = (
            F.when(ended, F.lit(""))
            .when(segment.isNull(), F.lit("/*"))
            .when(one_path, F.concat(F.lit("/"), F.array_join("_rest", "/")))
            .otherwise(F.concat(F.lit("/"), segment))
        )
        after = F.slice("_rest", F.array_position("_rest", segment).cast("int") + F.lit(1), F.size("_rest"))
        rest = F.when(ended | one_path, F.slice("_rest", 1, 0)).when(segment.isNull(), below).otherwise(after)
        rows = rows.select(
            *urls.columns, "_url", F.concat("template", step).alias("template"), rest.alias("_rest")
        ).checkpoint()
    return rows.drop("_url", "_rest")


def merge_similar(templates: pd.DataFrame) -> pd.DataFrame:
    """Pool the templates of one parent: (host, template, blocked_share, known).

    ``known`` says that enough of the template's own URLs are labelled.

    In order of their blocked share, neighbours are merged while the shares differ by less than ``SIMILAR`` standard
    errors. Templates without labels stay alone. A parent has at most ``1 / LITERAL_SHARE + 2`` of them, besides those
    kept apart for their labels.
    """
    groups: list[list] = []  # labelled, blocked, rows
    known = templates[templates.labelled > 0]
    for row in known.assign(share=known.blocked / known.labelled).sort_values(["share", "template"]).itertuples():
        if groups:
            n, b, rows = groups[-1]
            pooled = (b + row.blocked + 1) / (n + row.labelled + 2)
            error = (pooled * (1 - pooled) * (1 / n + 1 / row.labelled)) ** 0.5
            if row.share - b / n < SIMILAR * error:
                groups[-1] = [n + row.labelled, b + row.blocked, [*rows, row.Index]]
                continue
        groups.append([row.labelled, row.blocked, [row.Index]])
    labelled, blocked = templates.labelled.astype(float), templates.blocked.astype(float)
    for n, b, rows in groups:
        labelled[rows], blocked[rows] = n, b
    share = (blocked + PRIOR * PRIOR_WEIGHT) / (labelled + PRIOR_WEIGHT)
    return templates[["host", "template"]].assign(
        blocked_share=share, known=templates.labelled >= templates.urls * LABELLED_SHARE
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]] = RULES,
    key: str = "page_id",
    url: str = "url",
    labels: DataFrame | None = None,
) -> DataFrame:
    """(key, host, path, rule, verdict, template, blocked_share) for every row of ``pages``.

    The verdict, allow or block, is that of the longest rule that fits, else that of the URL's template. Templates learn
    from ``labels`` (key, blocked), pages that were judged before, and from the pages that a rule fits. A label goes
    before a rule as evidence but never changes what the rule says of the page itself; if a page has several labels, one
    that blocks it decides; null labels count for nothing.

    A null URL, or one without ``://``, has an empty host and path and is allowed unless a rule or the labels of such
    pages say otherwise. Repeated keys stay separate rows; other columns are ignored; an empty table gives an empty
    result.
    """
    urls = pages.select(F.col(key).alias("_key"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    urls = urls.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.col("_rule.verdict") == F.lit("block")
    if labels is None:
        urls = urls.withColumn("_bad", by_rule)
    else:
        judged = labels.groupBy(F.col(key).alias("_key")).agg(F.bool_or("blocked").alias("_judged"))
        urls = urls.join(judged, "_key", "left").withColumn("_bad", F.coalesce("_judged", by_rule)).drop("_judged")
    urls = path_templates(urls)
    templates = urls.groupBy("host", "template").agg(
        F.count(F.lit(1)).alias("urls"),
        F.count("_bad").alias("labelled"),
        F.count_if("_bad").alias("blocked"),
    )
    parent = F.regexp_replace("template", "/[^/]*$", "")
    shares = templates.groupBy("host", parent.alias("_parent")).applyInPandas(
        lambda group: merge_similar(group.drop(columns="_parent", errors="ignore")),
        "host string, template string, blocked_share double, known boolean",
    )
    rejected = F.col("known") & (F.col("blocked_share") >= F.lit(REJECT))
    judged = F.when(rejected, F.lit("block")).otherwise(F.lit("allow"))
    return urls.join(shares, ["host", "template"]).select(
        F.col("_key").alias(key),
        "host",
        "path",
        F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", judged).alias("verdict"),
        "template",
        "blocked_share",
    )


def run_url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URLs of all ``pages``."""
    return filter_urls(read_table(spark, tables_dir, "pages"))
