"""Judges web captures by the blocklist entries in force when they were fetched.

A list is kept as dated events that add or remove an entry: a host, which covers
its subdomains, or a host with a path, which covers all below it. Events become
intervals in which the entry holds, and every capture is compared with the entries
whose interval contains its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: List intervals up to which they are broadcast (about 100 MB at most); above, both are shuffled.
BROADCAST_INTERVALS = 500_000


def normal_address(url: Column) -> Column:
    """Host and path in lower-case host, without scheme, user, port, query and end slash."""
    bare = F.regexp_replace(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//", "")
    bare = F.regexp_replace(bare, r"[?#].*$", "")
    host = F.lower(F.regexp_replace(F.regexp_extract(bare, r"^([^/]*)", 1), r"^.*@|\.?(?::\d*)?$", ""))
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/]*(/.*)$", 1), r"/+$", "")
    return F.concat(host, path)


def validity_intervals(events: DataFrame) -> DataFrame:
    """Intervals [``start``, ``end``) in which each entry holds; ``end`` is NULL if it still does.

    ``events`` has ``entry``, ``listed_at`` and ``added`` (false: removed). A second
    addition changes nothing. At equal times a removal wins. Rows with a NULL are left out.
    """
    clean = (events.select(normal_address(F.col("entry")).alias("entry"), "listed_at", "added")
             .dropna().where("entry != ''")
             .groupBy("entry", "listed_at").agg(F.min("added").alias("added")))
    order = Window.partitionBy("entry").orderBy("listed_at")
    changes = clean.withColumn("before", F.lag("added", 1, False).over(order)).where(
        F.col("added") != F.col("before"))
    return (changes.withColumn("end", F.lead("listed_at").over(order)).where("added")
            .select("entry", F.col("listed_at").alias("start"), "end"))


def covering_entries(url: Column, depth: int) -> Column:
    """All entries that would cover ``url``: its host's parents, and its paths to ``depth`` parts."""
    parts = F.split(normal_address(url), "/", -1)
    host = F.split(F.get(parts, 0), r"\.", -1)
    hosts = F.transform(F.sequence(F.lit(1), F.size(host)),
                        lambda i: F.concat_ws(".", F.slice(host, i, F.size(host))))
    paths = F.when(F.size(parts) > 1, F.transform(
        F.sequence(F.lit(2), F.least(F.size(parts), F.lit(max(depth, 2)))),
        lambda i: F.concat_ws("/", F.slice(parts, 1, i)))).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(hosts, paths))


def judge_captures(captures: DataFrame, events: DataFrame) -> DataFrame:
    """Every capture with ``blocked`` and the sorted ``entries`` that cover it at its fetch time.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``. A NULL url or
    fetch time is covered by nothing.
    """
    intervals = validity_intervals(events).checkpoint()
    size = intervals.agg(F.count("*"), F.max(F.size(F.split("entry", "/", -1)))).first()
    known = F.broadcast(intervals) if size[0] <= BROADCAST_INTERVALS else intervals
    asked = captures.select("url", "fetched_at").distinct().select("url", "fetched_at", F.explode(
        covering_entries(F.col("url"), size[1] or 1)).alias("entry"))
    active = (F.col("fetched_at") >= F.col("start")) & (
        F.col("end").isNull() | (F.col("fetched_at") < F.col("end")))
    hits = asked.join(known, "entry").where(active).groupBy("url", "fetched_at").agg(
        F.sort_array(F.collect_set("entry")).alias("entries"))
    return captures.select("page_id", "url", "fetched_at").join(
        hits, ["url", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", F.col("entries").isNotNull().alias("blocked"),
        F.coalesce("entries", F.array().cast("array<string>")).alias("entries"))
