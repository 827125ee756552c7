"""Cluster spelling variants of brand names without pairwise comparison.

Two names are within edit distance 1 if and only if both match a pattern ``prefix ? suffix``, where
``?`` stands for zero or one code point. These patterns serve as blocking keys for grouping names.
"""

import hashlib
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.numbers import argmax_label
from forecourt.functions.text import WHITE_SPACE
from forecourt.operators.components import connected_components
from forecourt.operators.joins import join_null_safe
from forecourt.runtime.scratch import materialize


def cluster_brand_spellings(sales: DataFrame) -> DataFrame:
    """Return each distinct make with its ``canonical_make`` and ``cluster_size``.

    Makes are linked if they are within edit distance 1 after normalizing Unicode form, case and
    whitespace. Each connected component is a cluster, and its most frequent spelling is canonical.
    """
    spellings = materialize(
        sales.groupBy("make")
        .agg(F.count("*").alias("row_count"))
        .withColumns(
            {
                "form": _normalize_name(F.col("make")),
                "id": F.monotonically_increasing_id(),
            }
        )
    )
    nodes = spellings.groupBy("form").agg(F.min("id").alias("node"))
    # Normalized names are distinct, so the alphabet size bounds the number of rows per blocking key.
    edges = nodes.select(
        "node", F.explode(_build_blocking_keys(F.col("form"))).alias("pattern")
    ).select("node", F.min("node").over(Window.partitionBy("pattern")).alias("least"))
    cluster_id = F.coalesce("root", "node").alias("cluster")
    name_clusters = nodes.join(connected_components(edges), "node", "left").select(
        "form", cluster_id
    )
    members = join_null_safe(spellings, name_clusters, ["form"])
    canonical_names = members.groupBy("cluster").agg(
        argmax_label(F.col("make"), F.col("row_count")).alias("canonical_make"),
        F.count("*").alias("cluster_size"),
    )
    resolved = join_null_safe(members, canonical_names, ["cluster"])
    return resolved.select("make", "row_count", "canonical_make", "cluster_size")


def _normalize_name(name: Column) -> Column:
    """Apply NFC, lowercase and remove whitespace. Spark has no built-in Unicode normalization."""
    whitespace_table = dict.fromkeys(map(ord, WHITE_SPACE))

    @F.pandas_udf("string")
    def normalize_udf(names: pd.Series) -> pd.Series:
        return names.map(
            lambda n: unicodedata.normalize("NFC", n)
            .lower()
            .translate(whitespace_table)
        )

    return normalize_udf(name)


def _build_blocking_keys(normalized_name: Column) -> Column:
    """Return a normalized name's blocking keys, each a prefix digest followed by a suffix digest.

    Incremental hashing keeps both run time and output size linear in the length of the name.
    """

    def hash_prefixes(text: str) -> list[bytes]:
        hasher = hashlib.blake2s(digest_size=12)
        digests = [hasher.digest()]
        for char in text:
            hasher.update(char.encode())
            digests.append(hasher.digest())
        return digests

    def build_keys(text: str) -> list[bytes]:
        prefixes = hash_prefixes(text)
        suffixes = hash_prefixes(text[::-1])[::-1]
        return [
            prefix + suffix
            for gap in (0, 1)
            for prefix, suffix in zip(prefixes, suffixes[gap:])
        ]

    @F.pandas_udf("array<binary>")
    def blocking_keys_udf(names: pd.Series) -> pd.Series:
        return names.map(build_keys)

    return blocking_keys_udf(normalized_name)
