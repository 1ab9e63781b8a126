"""Substring-matching joins, implemented as equi-joins to avoid nested loop joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askhouse.functions.sql import quoted
from askhouse.functions.tokens import (
    wrap_in_brackets,
    first_token,
    contains_name,
    tokens,
)
from askhouse.operators.joins import fits_broadcast, lookup_join
from askhouse.sources.scratch import materialize

_PREFIX_WIDTH = 4
_PREFIX_BUCKETS = 1 << 20
_CHUNK_WIDTH = 256


def join_packed_names(
    df: DataFrame, packed_col: str, names_df: DataFrame, name_col: str
) -> DataFrame:
    """Join the rows where ``packed_col`` contains the ``name_col`` value in angle brackets.

    The result has every column except ``packed_col``. Duplicates on either side fan out.

    The join key is a token. An ordinary name is its own token. A name that contains angle brackets
    can only occur in strings that contain its first token, so it is joined on that token and then
    compared in full.
    """
    tokens_df = df.withColumn("_token", F.explode(tokens(packed_col)))
    lookup_df = names_df.filter(F.col(name_col).isNotNull()).withColumn(
        "_token", first_token(wrap_in_brackets(name_col))
    )
    if not fits_broadcast(lookup_df):
        tokens_df = _prune_packed_text(
            tokens_df, packed_col, lookup_df.filter(F.col(name_col) != F.col("_token"))
        )
    is_match = (F.col(name_col) == F.col("_token")) | contains_name(
        packed_col, name_col
    )
    return (
        lookup_join(tokens_df, lookup_df, "_token")
        .filter(is_match)
        .drop("_token", packed_col)
    )


def _prune_packed_text(
    tokens_df: DataFrame, packed_col: str, names_with_brackets: DataFrame
) -> DataFrame:
    """Reduce shuffle size by nulling ``packed_col`` for tokens that need no full comparison."""
    first_tokens = materialize(
        names_with_brackets.selectExpr("_token", "TRUE AS _is_start").distinct(),
        "starts",
    )
    if not fits_broadcast(first_tokens):
        return tokens_df
    pruned_text = F.when(F.col("_is_start"), F.col(packed_col))
    return (
        lookup_join(tokens_df, first_tokens, "_token", "left")
        .withColumn(packed_col, pruned_text)
        .drop("_is_start")
    )


def find_substrings(
    df: DataFrame, text_col: str, names_df: DataFrame, name_col: str
) -> DataFrame:
    """Find the first occurrence of each distinct non-empty name in each row's text.

    The result has the other columns of ``df``, which must uniquely identify a row, followed by
    ``name_col`` and ``first_position`` (1-based, in code points).

    A prefix index maps each name prefix to the lengths of the names that share it. Every text
    position is looked up in the index, and only substrings of those lengths are joined to the
    names. The cost therefore scales with text length rather than with the number of names.
    """
    key_cols = [quoted(column) for column in df.columns if column != text_col]
    distinct_names = names_df.select(name_col).filter(F.length(name_col) > 0).distinct()
    name_length = F.length(name_col)
    prefix_widths = F.collect_set(F.least(name_length, F.lit(_PREFIX_WIDTH)))
    widths, max_length = distinct_names.agg(prefix_widths, F.max(name_length)).first()
    prefix_index = distinct_names.groupBy(_bucket(name_col, F.lit(_PREFIX_WIDTH))).agg(
        F.collect_set(name_length).alias("_lengths")
    )
    prefixes_df = (
        _explode_suffixes(df, text_col, max_length or 0)
        .withColumn("_width", F.explode(F.lit(widths).cast("array<int>")))
        .select("*", _bucket("_tail", F.col("_width")))
    )
    candidates_df = (
        lookup_join(prefixes_df, materialize(prefix_index, "prefixes"), "_bucket")
        .withColumn("_length", F.explode("_lengths"))
        .filter(F.col("_length") <= F.length("_tail"))
        .select(*key_cols, "_position", F.left("_tail", "_length").alias(name_col))
    )
    matches_df = lookup_join(candidates_df, distinct_names, name_col, "left_semi")
    return matches_df.groupBy(*key_cols, name_col).agg(
        F.min("_position").alias("first_position")
    )


def _bucket(text_col: str, width: Column) -> Column:
    return F.pmod(F.hash(F.left(text_col, width)), _PREFIX_BUCKETS).alias("_bucket")


def _explode_suffixes(df: DataFrame, text_col: str, max_length: int) -> DataFrame:
    """Explode the text into each ``_position`` and its suffix ``_tail``, capped at ``max_length``.

    Indexing into a string takes linear time, so suffixes are extracted from overlapping chunks.
    """
    chunk_start = F.col("_skipped")
    offset = F.col("_offset")
    chunk_starts = F.sequence(F.lit(0), F.length(text_col) - 1, F.lit(_CHUNK_WIDTH))
    offsets = F.sequence(F.lit(1), F.least(F.length("_section"), F.lit(_CHUNK_WIDTH)))
    return (
        df.filter(F.length(text_col) > 0)
        .withColumn("_skipped", F.explode(chunk_starts))
        .withColumn(
            "_section",
            F.substring(text_col, chunk_start + 1, _CHUNK_WIDTH + max_length),
        )
        .withColumn("_offset", F.explode(offsets))
        .withColumn("_position", chunk_start + offset)
        .withColumn("_tail", F.substring("_section", offset, max_length))
        .drop(text_col, "_skipped", "_section", "_offset")
    )
