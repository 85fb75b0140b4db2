"""Word tokens, word counts and term lookup over text lines.

Lookups join the line tokens with the query words. The query side is small and
bounded, so it is broadcast after its size is checked; beyond the limit the
join falls back to a shuffle join. Tokens are first reduced to the words that
occur in some query, so the later aggregation only sees matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.tokens import split_tokens
from tickwise.plans.joins import broadcast_if_small


def tokenize(lines: DataFrame, id_col: str = "line_id", text_col: str = "value") -> DataFrame:
    """One row per token: line id, 0-based ``token_index`` and ``token``."""
    return lines.select(
        F.col(id_col),
        F.posexplode(split_tokens(F.col(text_col))).alias("token_index", "token"),
    ).select(id_col, F.col("token_index").cast("int").alias("token_index"), "token")


def word_count(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Occurrences of each distinct token over all lines, compared exactly.

    The aggregate combines on the map side, so a word that makes up a tenth of
    all words never reaches one reducer as raw rows.
    """
    return (
        lines.select(F.explode(split_tokens(F.col(text_col))).alias("value"))
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def query_words(queries: DataFrame) -> DataFrame:
    """``query_id``, ``word_index`` and ``word`` for each word slot of each query; null queries have none."""
    return queries.select(
        "query_id", F.posexplode(split_tokens(F.col("query"))).alias("word_index", "word")
    ).select("query_id", F.col("word_index").cast("int").alias("word_index"), "word")


def _first_positions(lines: DataFrame, words: DataFrame, max_broadcast_rows: int) -> DataFrame:
    """(line_id, word, position) of each query word's first occurrence in each line."""
    vocabulary = broadcast_if_small(words.select("word").distinct(), max_broadcast_rows)
    tokens = tokenize(lines)
    return (
        tokens.join(vocabulary, tokens["token"] == vocabulary["word"], "inner")
        .groupBy("line_id", "word")
        .agg(F.min("token_index").alias("position"))
    )


def term_positions(lines: DataFrame, queries: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """For each query word slot and each line holding that word, its first 0-based position."""
    words = query_words(queries)
    firsts = _first_positions(lines, words, max_broadcast_rows)
    slots = broadcast_if_small(words, max_broadcast_rows)
    return firsts.join(slots, "word").select("query_id", "word_index", "word", "line_id", "position")


def query_all_terms(lines: DataFrame, queries: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Pairs of query and line where every word of the query occurs among the line's tokens.

    A query with a repeated word needs it once; null queries match nothing.
    """
    words = query_words(queries)
    firsts = _first_positions(lines, words, max_broadcast_rows)
    distinct_words = words.select("query_id", "word").distinct()
    needed = broadcast_if_small(
        distinct_words.groupBy("query_id").agg(F.count(F.lit(1)).alias("n_words")), max_broadcast_rows
    )
    slots = broadcast_if_small(distinct_words, max_broadcast_rows)
    return (
        firsts.join(slots, "word")
        .groupBy("query_id", "line_id")
        .agg(F.count(F.lit(1)).alias("n_found"))
        .join(needed, "query_id")
        .where(F.col("n_found") == F.col("n_words"))
        .select("query_id", "line_id")
    )
