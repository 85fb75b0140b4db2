"""What each quality filter removes under every order of the filters, from one pass over the documents.

**Counts.** A document is reduced to its mask: one bit for each filter it fails. All
orders are then worked out from the number of documents per part and mask, at most
``2 ** filters`` rows for each part, however many documents there are.

**Orders.** The orders of n filters are numbered as in a dictionary (their Lehmer
rank). All orders with one beginning are neighbours, so a mask is removed at step k in
a few runs of neighbouring ranks. The counts are added where such a run begins and
subtracted where it ends; running sums over the ranks give the totals of all orders.

Null texts count as empty. A text is a repeat if a smaller key has the same text;
rows with the same key are not repeats of one another, and rows without a key neither
are repeats nor make others repeats. A document labelled in several rows has a label
if any of them says so. A null part counts as the empty string. An empty table gives no rows.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def failed_text_filters(text: Column) -> dict[str, Column]:
    """Whether a text fails each filter that looks at nothing but the text."""
    words = F.array_remove(F.split(text, SPACE, -1), "")
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    return {
        "A": F.size(words) < 200,  # short
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),  # repetitive
        "C": 100 * capitals > 3 * F.length(text),  # many capitals
        "D": text.rlike("[#$%&*|]"),  # symbols of markup and code
    }


def mask_counts(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """(part, mask, docs, good, toxic): documents of each part by the filters they fail.

    Bits 0 to 3 stand for the text filters and bit 4 for repeats. ``good`` and
    ``toxic`` count those that ``labels`` marks with quality 1 and toxic 1.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), text.alias("text"))
    failed = failed_text_filters(F.col("text"))
    mask = sum((F.when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(failed.values())), F.lit(0))
    rows = texts.select("doc_id", "part", mask.alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest"))
    known = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    kinds = ["part", "mask", "good", "toxic"]
    marked = rows.join(known, "doc_id", "left").fillna(0, ["good", "toxic"])
    # A third of all documents may be copies of one text. They are counted before anything is grouped by text alone.
    per_key = marked.groupBy("doc_id", "digest", *kinds).agg(F.count("*").alias("n"))
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n")))
    keyed = F.sum(F.when(F.col("doc_id").isNotNull(), F.col("n")).otherwise(0))
    groups = per_key.groupBy("digest", *kinds).agg(F.sum("n").alias("n"), keyed.alias("keyed"), first.alias("first"))
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    originals = F.when(F.col("first.doc_id") == F.col("smallest"), F.col("first.n")).otherwise(0)
    repeats = F.col("keyed") - originals
    both = F.inline(F.array(F.struct(F.col("mask").alias("m"), (F.col("n") - repeats).alias("k")), F.struct((F.col("mask") + 16).alias("m"), repeats.alias("k"))))
    split = groups.withColumn("smallest", smallest).select("part", "good", "toxic", both)
    return split.groupBy("part", F.col("m").alias("mask")).agg(
        F.sum("k").alias("docs"), F.sum(F.col("k") * F.col("good")).alias("good"), F.sum(F.col("k") * F.col("toxic")).alias("toxic")
    )


def removal_ends(filters: int) -> list[tuple[int, int, int, int]]:
    """(mask, step, rank, sign): where the runs of orders begin (1) and end (-1) in which ``mask`` is removed at ``step``."""
    ends = []
    for mask in range(1, 1 << filters):
        for step in range(1, filters + 1):
            for head in permutations(range(filters), step):
                if mask >> head[-1] & 1 and not any(mask >> f & 1 for f in head[:-1]):
                    # Digit i counts the later filters that are smaller than the i-th.
                    rank = sum((f - sum(g < f for g in head[:i])) * factorial(filters - 1 - i) for i, f in enumerate(head))
                    ends += [(mask, step, rank, 1), (mask, step, rank + factorial(filters - step), -1)]
    return ends


def audit(counts: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """One row for each part, order and step, from ``mask_counts``; bit i of a mask is ``filters[i]``.

    ``kept`` documents are left after the step and ``removed`` ones go there, among them
    ``good_lost`` and ``toxic_lost``; ``redundant`` ones fail the step's filter but had gone
    before; ``unique_fails`` fail no other filter. ``shapley`` sums what the filter removes
    over all orders, so its share of all orders is the filter's mean contribution.
    """
    spark, n = counts.sparkSession, len(filters)
    measures = ["docs", "good", "toxic"]
    # The tables of orders depend on the number of filters alone: 600 and about 1,000 rows for five.
    ends = F.broadcast(spark.createDataFrame(removal_ends(n), "mask int, step int, rank int, sign int").where(F.col("rank") < factorial(n)))
    orders = [(rank, "".join(order), step + 1, f) for rank, order in enumerate(permutations(filters)) for step, f in enumerate(order)]
    orders = F.broadcast(spark.createDataFrame(orders, "rank int, filter_order string, step int, filter string"))

    fails = lambda f: F.sum(F.when(F.col("mask").bitwiseAND(1 << filters.index(f)) > 0, F.col("docs")).otherwise(0))
    alone = lambda f: F.sum(F.when(F.col("mask") == 1 << filters.index(f), F.col("docs")).otherwise(0))
    per_filter = F.array(*(F.struct(F.lit(f).alias("filter"), fails(f).alias("fails"), alone(f).alias("unique_fails")) for f in filters))
    parts = counts.groupBy("part").agg(F.sum("docs").alias("total"), per_filter.alias("f")).select("part", "total", F.inline("f"))
    steps = parts.join(orders, "filter")

    changes = counts.join(ends, "mask").groupBy("part", "step", "rank").agg(*(F.sum(F.col(m) * F.col("sign")).alias(m) for m in measures))
    by_rank = Window.partitionBy("part", "step").orderBy("rank")
    by_step = Window.partitionBy("part", "rank").orderBy("step")
    removed = steps.join(changes, ["part", "step", "rank"], "left").fillna(0, measures).select(
        "part", "filter_order", "rank", "step", "filter", "total", "fails", "unique_fails", *(F.sum(m).over(by_rank).alias(m) for m in measures)
    )
    return removed.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - F.sum("docs").over(by_step)).alias("kept"),
        F.col("docs").alias("removed"),
        (F.col("fails") - F.col("docs")).alias("redundant"),
        "unique_fails",
        F.col("good").alias("good_lost"),
        F.col("toxic").alias("toxic_lost"),
        F.sum("docs").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )
