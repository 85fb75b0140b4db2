"""URL filter lists as they stood when each page was fetched.

A list is a dated log: an entry is added, removed, perhaps added again. Each
addition opens a validity interval that the entry's next event closes. A capture
is then joined as of its fetch time with the intervals of every entry that covers
its host: the host itself and each parent domain.

Of several events of an entry at one time the removal counts. Events without a
list, entry, action or time are ignored. A capture without a readable host or
without a time matches nothing. Rows that share a page key are judged apart. An
empty capture table gives no rows; without events nothing is blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """The lower-case host of an http or https address, without user, port and final dot; null if there is none."""
    host = F.regexp_extract(F.lower(url), r"^\s*https?://(?:[^/?#@]*@)?([^/?#:@\s]+)", 1)
    return F.nullif(F.regexp_replace(host, r"\.+$", ""), F.lit(""))


def validity_intervals(events: DataFrame) -> DataFrame:
    """(list, entry, valid_from, valid_to) of the events (list, entry, action, at); an open interval ends in null."""
    known = events.where(F.col("list").isNotNull() & F.col("entry").isNotNull() & F.col("at").isNotNull() & F.col("action").isin("add", "remove"))
    one = known.groupBy("list", F.lower("entry").alias("entry"), "at").agg(F.max("action").alias("action"))
    order = Window.partitionBy("list", "entry").orderBy("at")
    spans = one.withColumn("valid_to", F.lead("at").over(order)).where("action = 'add'")
    return spans.select("list", "entry", F.col("at").alias("valid_from"), "valid_to")


def judge(captures: DataFrame, events: DataFrame) -> DataFrame:
    """(page_id, url, fetched_at, host, blocked, matches) of each capture (page_id, url, fetched_at).

    ``matches`` lists the (list, entry, valid_from) in force at the fetch time, in order.
    """
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rows = captures.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", "fetched_at").withColumn("host", host_of(F.col("url")))
    keys = rows.select("*", F.explode_outer(parents).alias("entry"))
    spans = validity_intervals(events)
    active = (keys.fetched_at >= spans.valid_from) & (spans.valid_to.isNull() | (keys.fetched_at < spans.valid_to))
    joined = keys.join(spans, (keys.entry == spans.entry) & active, "left").drop(keys.entry)
    match = F.when(F.col("valid_from").isNotNull(), F.struct("list", "entry", "valid_from"))
    found = joined.groupBy("row").agg(*(F.first(c).alias(c) for c in ("page_id", "url", "fetched_at", "host")), F.array_sort(F.collect_list(match)).alias("matches"))
    return found.select("page_id", "url", "fetched_at", "host", (F.size("matches") > 0).alias("blocked"), "matches")
