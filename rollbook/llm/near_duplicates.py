"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk 2006; Christiani, SISAP 2019).

Each document has two collections of m half-keys. Each pair of a left and a right half-key is its bucket key in one of
m * m hash tables, so the number of MinHashes grows with the square root of the number of tables.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. Half-keys unique to one document are dropped, and the rest are paired into bucket keys.
3. Each bucket selects a pivot, and a pivot's candidate group is the union of its buckets. Documents that share a bucket
   therefore share a group, while each document joins only a few groups and candidate pairs are never materialized.
4. Groups are split into blocks of bounded size. Members are compared with the pivot on their full shingle sets. Those
   not connected to the pivot within their block (unmatched members) are compared with all members. Only spanning edges
   are emitted.
5. Boilerplate produces oversized groups with many unmatched members. These are first regrouped by their rarest shingles
   (prefix filtering), which separates documents that share only boilerplate without losing any edges.
6. The connected components of the edges are the duplicate clusters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rollbook.llm.batches import map_rows
from rollbook.llm.columns import restore_column_names, alias_by_position
from rollbook.llm.shingles import (
    compute_half_keys,
    make_hash_multipliers,
    find_edges_from_pivot,
    shingle_set,
    find_spanning_edges,
)
from rollbook.operators.dedup import first_per_key
from rollbook.operators.graph import connected_components
from rollbook.operators.skew import salted_join
from rollbook.runtime import (
    broadcast_if_small,
    get_shuffle_partitions,
    write_scratch_table,
)


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and LSH search parameters.

    The defaults build 400 hash tables of 8 MinHashes each from 160 MinHashes in total.
    """

    percent: int = 80
    shingle_words: int = 5
    collection_size: int = 20
    hashes_per_half: int = 4
    # Target size of the blocks a task compares. Blocks are also limited to about 1,000 documents.
    shingles_per_block: int = 500_000
    # A candidate group is oversized if its unmatched members fill more than this many blocks.
    stray_blocks: int = 2

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("The similarity must be above 0 and at most 100 percent")

    def miss_probability(self) -> float:
        """Return the probability that a pair at the threshold shares no bucket: 5e-5 at 80 percent, 8e-7 at 85."""
        half_miss_probability = (
            1 - (self.percent / 100) ** self.hashes_per_half
        ) ** self.collection_size
        return 1 - (1 - half_miss_probability) ** 2


def _prepare_texts(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "xxhash64(text) AS text_hash",
        "binary(text) AS text",
    )


def _compute_signatures(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return n_shingles, the shingle set digest, half-keys and n_rows per id, or per text where the id is null."""
    width = similarity.shingle_words
    multipliers = make_hash_multipliers(
        2 * similarity.collection_size, similarity.hashes_per_half
    )

    def hash_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text_hash, text in rows:
            shingles = shingle_set(text, width)
            digest = (
                xxhash.xxh3_128_digest(shingles)
                if len(shingles) and doc_id is not None
                else None
            )
            yield doc_id, text_hash, len(shingles), digest, compute_half_keys(
                shingles, multipliers
            )

    schema = "doc_id long, text_hash long, n_shingles long, digest binary, halves array<long>"
    signatures = map_rows(_prepare_texts(docs), hash_rows, schema)
    signatures = signatures.withColumn(
        "nameless", when(col("doc_id").isNull(), col("text_hash"))
    )
    deduplicated = first_per_key(
        signatures, ["doc_id", "nameless"], ["text_hash"], n_rows=count("*")
    )
    return write_scratch_table(deduplicated.drop("nameless"))


def _lsh_bucket_keys(distinct: DataFrame, collection_size: int) -> DataFrame:
    """Return ``(key, doc_id, centrality)`` for each hash table in which a document may collide with another."""
    half_keys = distinct.select("doc_id", posexplode("halves").alias("half_no", "half"))
    shared_half_keys = write_scratch_table(
        half_keys.groupBy("half").count().filter("count > 1")
    )
    is_left = col("half_no") < collection_size
    collections = (
        salted_join(half_keys, shared_half_keys, ["half"])
        .groupBy("doc_id")
        .agg(
            collect_list(when(is_left, col("half"))).alias("left"),
            collect_list(when(~is_left, col("half"))).alias("right"),
            F.sum("count").alias("centrality"),
        )
    )
    left_exploded = write_scratch_table(collections).withColumn("left", explode("left"))
    pairs = left_exploded.withColumn("right", explode("right"))
    return pairs.select(xxhash64("left", "right").alias("key"), "doc_id", "centrality")


def _build_candidate_groups(keys: DataFrame) -> DataFrame:
    """Return ``(pivot, doc_id)`` for the non-pivot members of each pivot's buckets.

    The pivot is the member whose content is most widely shared, since it is the most likely to match the others.
    """
    pivot = max_by("doc_id", struct("centrality", "doc_id")).alias("pivot")
    buckets = (
        keys.groupBy("key")
        .agg(pivot, count("*").alias("size"))
        .filter("size > 1")
        .drop("size")
    )
    members = salted_join(
        keys.drop("centrality"), write_scratch_table(buckets), ["key"]
    )
    return members.filter("pivot != doc_id").select("pivot", "doc_id").distinct()


def _assign_blocks(
    groups: DataFrame, distinct: DataFrame, shingles_per_block: int
) -> DataFrame:
    """Return the candidate group members, each with its group's n_blocks and its assigned block."""
    load = greatest("n_shingles", lit(shingles_per_block // 1000)).alias("load")
    members = write_scratch_table(
        groups.join(distinct.select("doc_id", load), "doc_id")
    )
    n_blocks = least(ceil(F.sum("load") / shingles_per_block), count("*")).alias(
        "n_blocks"
    )
    large_groups = write_scratch_table(
        members.groupBy("pivot").agg(n_blocks).filter("n_blocks > 1")
    )
    with_block_counts = salted_join(members, large_groups, ["pivot"], "left").fillna(
        1, ["n_blocks"]
    )
    return with_block_counts.withColumn("block", pmod(xxhash64("doc_id"), "n_blocks"))


def _tiles(seats: DataFrame, docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """Join tile assignments ``seats`` (tile, doc_id, is_probe) to their texts, partitioned by tile, probes first."""
    seats = write_scratch_table(
        seats.join(distinct.select("doc_id", "text_hash"), "doc_id")
    )
    with_texts = _prepare_texts(docs).join(
        broadcast_if_small(seats), ["doc_id", "text_hash"]
    )
    deduplicated = with_texts.groupBy("tile", "doc_id", "is_probe").agg(
        first("text").alias("text")
    )
    partitioned = deduplicated.repartition(
        get_shuffle_partitions(docs.sparkSession), "tile"
    )
    return partitioned.sortWithinPartitions("tile", desc("is_probe"), "doc_id")


def _assign_tiles(
    members: DataFrame, doc_id: str, is_probe: bool, probe_block: Column, block: Column
) -> DataFrame:
    tile = struct("pivot", "probe_block", "member_block").alias("tile")
    with_blocks = members.withColumn("probe_block", probe_block).withColumn(
        "member_block", block
    )
    return with_blocks.select(
        tile, col(doc_id).alias("doc_id"), lit(is_probe).alias("is_probe")
    )


def _compare_within_blocks(tiles: DataFrame, width: int, percent: int) -> DataFrame:
    """Return ``(doc_id, other, linked)``: true for edges in a block, false for an unmatched member and its pivot."""

    def compare(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, tile_rows in groupby(rows, itemgetter(0)):
            ids, sets = zip(
                *(
                    (doc_id, shingle_set(text, width))
                    for _, doc_id, _, text in tile_rows
                )
            )
            edges, unmatched = find_edges_from_pivot(sets, percent)
            yield from ((ids[i], ids[j], True) for i, j in edges)
            yield from ((ids[i], ids[0], False) for i in unmatched)

    return write_scratch_table(
        map_rows(tiles, compare, "doc_id long, other long, linked boolean")
    )


def _compare_across_blocks(tiles: DataFrame, width: int, percent: int) -> DataFrame:
    def compare(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, tile_rows in groupby(rows, itemgetter(0)):
            ids, probe_flags, sets = zip(
                *(
                    (doc_id, probe, shingle_set(text, width))
                    for _, doc_id, probe, text in tile_rows
                )
            )
            yield from (
                (ids[i], ids[j])
                for i, j in find_spanning_edges(sets, range(sum(probe_flags)), percent)
            )

    return map_rows(tiles, compare, "doc_id long, other long")


def _assign_unmatched_tiles(
    members: DataFrame, unmatched: DataFrame, counts: DataFrame
) -> DataFrame:
    """Assign tiles that pair each block of unmatched members with each member block, for the groups in ``counts``."""

    def explode_range(count_col: str) -> Column:
        return explode(sequence(lit(0).cast("long"), col(count_col) - 1))

    probe_block = pmod(xxhash64("doc_id"), "n_probe_blocks")
    probes = _assign_tiles(
        salted_join(unmatched, counts, ["pivot"]),
        "doc_id",
        True,
        probe_block,
        explode_range("n_blocks"),
    )
    targets = _assign_tiles(
        salted_join(members, counts, ["pivot"]),
        "doc_id",
        False,
        explode_range("n_probe_blocks"),
        col("block"),
    )
    return probes.unionByName(targets)


def _prefix_filter_keys(
    candidates: DataFrame, docs: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return ``(key, doc_id, centrality)`` for ``candidates`` (doc_id, text_hash) so any similar pair shares a key.

    With shingles sorted by ascending frequency, the first shingle that two similar sets share precedes the rest of
    their overlap (Bayardo, Ma and Srikant, WWW 2007). A set's most frequent shingles therefore need not be keys.
    """
    width = similarity.shingle_words

    def compute_shingles(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (doc_id, shingle_set(text, width).view("int64")) for doc_id, text in rows
        )

    texts = _prepare_texts(docs).join(
        broadcast_if_small(write_scratch_table(candidates)),
        ["doc_id", "text_hash"],
        "left_semi",
    )
    deduplicated = texts.groupBy("doc_id").agg(first("text").alias("text"))
    shingle_sets = write_scratch_table(
        map_rows(deduplicated, compute_shingles, "doc_id long, shingles array<long>")
    )
    shingles = shingle_sets.withColumn("n_shingles", size("shingles")).withColumn(
        "key", explode("shingles")
    )
    shared_shingles = write_scratch_table(
        shingles.groupBy("key").count().filter("count > 1")
    )
    ranked = (
        salted_join(shingles.drop("shingles"), shared_shingles, ["key"])
        .groupBy("doc_id", "n_shingles")
        .agg(
            sort_array(collect_list(struct("count", "key")))["key"].alias("keys"),
            (F.sum("count") / col("n_shingles")).alias("centrality"),
        )
    )
    min_overlap = expr(f"({similarity.percent} * bigint(n_shingles) + 99) div 100")
    n_keys = greatest(size("keys") - min_overlap + 1, lit(0)).cast("int")
    prefixes = write_scratch_table(
        ranked.select("doc_id", "centrality", F.slice("keys", 1, n_keys).alias("keys"))
    )
    return prefixes.select(explode("keys").alias("key"), "doc_id", "centrality")


def _find_verified_links(
    keys: DataFrame,
    docs: DataFrame,
    distinct: DataFrame,
    similarity: SimilaritySettings,
    may_regroup: bool = True,
) -> DataFrame:
    """Return verified ``(doc_id, other)`` edges that connect all similar documents sharing a key in ``keys``."""
    width = similarity.shingle_words
    percent = similarity.percent
    block = col("block")
    members = _assign_blocks(
        _build_candidate_groups(keys), distinct, similarity.shingles_per_block
    )
    pivots = _assign_tiles(members, "pivot", True, block, block).distinct()
    assignments = pivots.unionByName(
        _assign_tiles(members, "doc_id", False, block, block)
    )
    comparisons = _compare_within_blocks(
        _tiles(assignments, docs, distinct), width, percent
    )
    edges = comparisons.filter("linked").drop("linked")

    multi_block = members.filter("n_blocks > 1")
    unlinked = comparisons.filter("NOT linked").select(
        "doc_id", col("other").alias("pivot")
    )
    if (
        multi_block.isEmpty()
        or (
            unmatched := write_scratch_table(
                multi_block.join(unlinked, ["pivot", "doc_id"])
            )
        ).isEmpty()
    ):
        return edges
    n_probe_blocks = least(
        ceil(F.sum("load") / similarity.shingles_per_block), count("*")
    )
    counts = write_scratch_table(
        unmatched.groupBy("pivot").agg(n_probe_blocks.alias("n_probe_blocks"))
    )
    is_oversized = lit(may_regroup) & (col("n_probe_blocks") > similarity.stray_blocks)
    if not (regular_groups := counts.filter(~is_oversized)).isEmpty():
        tiles = _tiles(
            _assign_unmatched_tiles(multi_block, unmatched, regular_groups),
            docs,
            distinct,
        )
        edges = edges.unionByName(_compare_across_blocks(tiles, width, percent))
    if not (oversized_groups := counts.filter(is_oversized)).isEmpty():
        to_regroup = distinct.join(
            salted_join(multi_block, oversized_groups, ["pivot"], "left_semi"),
            "doc_id",
            "left_semi",
        )
        prefix_keys = _prefix_filter_keys(
            to_regroup.select("doc_id", "text_hash"), docs, similarity
        )
        edges = edges.unionByName(
            _find_verified_links(
                prefix_keys, docs, distinct, similarity, may_regroup=False
            )
        )
    return edges


def _assign_components(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return the rows of ``_compute_signatures`` with their component_id."""
    signatures = _compute_signatures(docs, similarity)
    distinct = write_scratch_table(
        first_per_key(signatures.filter("digest IS NOT NULL"), ["digest"], ["doc_id"])
    )
    edges = _find_verified_links(
        _lsh_bucket_keys(distinct, similarity.collection_size),
        docs,
        distinct,
        similarity,
    )
    labels = connected_components(edges, col("doc_id"), col("other"))
    labelled = distinct.select("digest", col("doc_id").alias("node")).join(
        labels, "node", "left"
    )
    nodes = write_scratch_table(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    min_ids = (
        nodes.groupBy("component")
        .agg(F.min("node").alias("smallest"))
        .filter("smallest != component")
    )
    with_min_ids = salted_join(
        nodes, write_scratch_table(min_ids), ["component"], "left"
    )
    component_by_digest = with_min_ids.select(
        "digest", coalesce("smallest", "component").alias("component_id")
    )
    documents = salted_join(
        signatures.drop("halves"), component_by_digest, ["digest"], "left"
    )
    return documents.withColumn("component_id", coalesce("component_id", "doc_id"))


def find_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each document in ``docs`` (doc_id, text).

    Two documents match if the Jaccard similarity of their full shingle sets is at or above the threshold.
    component_id is the smallest id in the connected component, and that document is kept. Shingles are compared as
    64-bit hashes. A text that is null or has no words matches nothing.

    Rows with the same id count as one document, represented by the text with the lowest hash. Rows with a null id match
    nothing and yield one kept row per distinct text. Other columns are ignored. Empty input returns an empty result.
    """
    is_kept = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    return _assign_components(docs, similarity).select(
        "doc_id", "n_shingles", "component_id", is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return one row per document kept by ``find_near_duplicates``, plus all null-id rows, with all input columns.

    Among rows with the same id and text, the one that sorts first when cast to a string is kept.
    """
    groups = _assign_components(docs, similarity).filter(
        "doc_id != component_id OR (doc_id IS NOT NULL AND n_rows > 1)"
    )
    duplicates = write_scratch_table(
        groups.select(
            "doc_id", "text_hash", expr("doc_id = component_id").alias("kept")
        )
    )
    rows = docs.select(
        *alias_by_position(docs), "doc_id", xxhash64("text").alias("text_hash")
    )
    unique_rows = rows.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_rows = rows.join(
        broadcast_if_small(duplicates.filter("kept")),
        ["doc_id", "text_hash"],
        "left_semi",
    )
    deduplicated = first_per_key(
        repeated_rows, ["doc_id"], [struct(*rows.columns).cast("string")]
    )
    return unique_rows.unionByName(deduplicated).select(*restore_column_names(docs))
