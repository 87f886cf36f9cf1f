"""Cluster pages into layouts by markup structure.

A page's signature (the ``shape`` column) is the set of its tags and tag bigrams, such as ``tr td``.
It ignores text, attributes and the number of entries, so even a large crawl has few distinct
signatures, and only those are clustered. Each is linked to its nearest more frequent neighbour. A rare
truncated or malformed page therefore attaches to its layout but can never merge two layouts. Markup
with no similar signature forms a new layout, so the number of clusters need not be set in advance.
"""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_union,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    max_by,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    xxhash64,
)

from rollbook.functions.arrays import let
from rollbook.functions.markup import start_tags
from rollbook.operators.captures import union_successful_captures
from rollbook.operators.dedup import last_per_key
from rollbook.operators.graph import connected_components
from rollbook.operators.similarity import jaccard_self_join
from rollbook.operators.skew import salted_join
from rollbook.runtime import materialize

# Inline formatting tags, which vary with the content rather than the layout.
_INLINE_TAGS = ("b", "br", "em", "i", "img", "span", "strong", "u")


def _layout_signature(html: str) -> Column:
    def build_signature(tags: Column) -> Column:
        bigrams = transform(
            tags, lambda tag, index: concat_ws(" ", tag, get(tags, index + 1))
        )
        return array_join(sort_array(array_union(tags, bigrams)), "/")

    return let(
        F.filter(start_tags(html), lambda tag: ~tag.isin(*_INLINE_TAGS)),
        build_signature,
    )


def _assign_families(shapes: DataFrame, threshold: Fraction) -> DataFrame:
    """Add each signature's cluster id as ``family``. ``id`` is ``(n_pages, hash)``, so it sorts by frequency."""
    similar_pairs = jaccard_self_join(
        shapes.select("id", split("shape", "/").alias("tokens")), threshold
    )
    nearest = last_per_key(similar_pairs, ["id_a"], ["similarity", "id_b"])
    components = connected_components(nearest, col("id_a.hash"), col("id_b.hash"))
    clustered = shapes.join(components, col("id.hash") == col("node"), "left")
    return clustered.select(
        *shapes.columns, coalesce("component", "id.hash").alias("family")
    )


def cluster_layouts(
    captures: Mapping[str, DataFrame], threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Return each successful capture with its layout's id, tags, page count and first-seen time."""
    pages = materialize(
        union_successful_captures(
            captures, "captured_at", _layout_signature("html").alias("shape")
        )
    )
    shapes = pages.groupBy("shape").agg(
        count("*").alias("n_pages"), F.min("captured_at").alias("first_seen")
    )
    shapes = materialize(
        shapes.withColumn("id", struct("n_pages", xxhash64("shape").alias("hash")))
    )
    clustered = materialize(_assign_families(shapes, threshold))

    top_shape = max_by("shape", "id")
    layouts = clustered.groupBy("family").agg(
        substring(sha2(top_shape, 256), 1, 12).alias("layout_id"),
        array_join(
            F.filter(split(top_shape, "/"), lambda token: ~token.contains(" ")), " "
        ).alias("layout_tags"),
        F.sum("n_pages").alias("layout_pages"),
        F.min("first_seen").alias("layout_first_seen"),
    )
    shape_layouts = salted_join(
        clustered.select("shape", "family"), layouts, ["family"]
    ).drop("family")
    return salted_join(pages, shape_layouts, ["shape"]).drop("shape", "captured_at")
