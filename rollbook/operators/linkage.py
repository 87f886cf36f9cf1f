"""Record linkage between licenses and between addresses, for matches that deduplication by license misses."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    element_at,
    explode,
    greatest,
    least,
    length,
    lit,
    min_by,
    regexp_replace,
    struct,
    upper,
)

from rollbook.functions.text import cleaned, pieces, trigrams
from rollbook.operators.graph import connected_components
from rollbook.operators.records import get_latest_profiles, filter_valid_records
from rollbook.operators.similarity import jaccard_self_join, self_join_within_two_edits
from rollbook.operators.skew import many_to_many_join, salted_join
from rollbook.runtime import materialize, write_scratch_table
from rollbook.schemas import ADDRESS_FIELD, PLACE_FIELD

_MIN_PHONE_DIGITS = 8


def _group_by_shared_keys(
    members: DataFrame, edges: DataFrame, member_col: str, representative: Column
) -> DataFrame:
    """Group members transitively by shared keys, adding each group's representative (``leader``) and ``n_members``."""
    # Use a bipartite graph of members and keys, distinguished by prefix, so a key with n members has n edges, not n^2.
    node_id = concat(lit("m"), member_col)
    components = connected_components(edges, node_id, concat(lit("t"), "tie"))
    labelled = members.withColumn("node", node_id).join(components, "node", "left")
    labelled = write_scratch_table(
        labelled.select(
            *members.columns, coalesce("component", "node").alias("component")
        )
    )
    groups = labelled.groupBy("component").agg(
        representative.alias("leader"), count("*").alias("n_members")
    )
    return salted_join(labelled, groups, ["component"]).drop("component")


def find_practice_networks(records: DataFrame) -> DataFrame:
    """Assign each license to a network of licenses connected by shared places of practice."""
    valid_records = filter_valid_records(records)
    places = array(
        cleaned("primary_place_of_practice"),
        element_at(pieces(cleaned(PLACE_FIELD)), -1),
    )
    edges = valid_records.select(
        "license", explode(array_remove(places, "")).alias("place")
    )
    edges = edges.withColumn("tie", upper("place"))
    networks = _group_by_shared_keys(
        valid_records.select("license").distinct(), edges, "license", F.min("license")
    )
    return networks.toDF("license", "network_id", "network_size")


def _with_address(records: DataFrame) -> DataFrame:
    return (
        filter_valid_records(records)
        .withColumn("address", upper(cleaned(ADDRESS_FIELD)))
        .filter(col("address") != "")
    )


def resolve_organisations(records: DataFrame) -> DataFrame:
    """Group addresses into organisations connected by shared telephone and fax numbers."""
    rows = _with_address(records)
    phone_numbers = array(
        *(regexp_replace(name, "[^0-9]", "") for name in ("tel", "fax"))
    )
    edges = rows.select("address", explode(phone_numbers).alias("tie")).filter(
        length("tie") >= _MIN_PHONE_DIGITS
    )
    addresses = rows.groupBy("address").agg(count("*").alias("n_records"))
    most_frequent_address = min_by("address", struct(-col("n_records"), "address"))
    grouped = _group_by_shared_keys(addresses, edges, "address", most_frequent_address)
    return grouped.toDF("address", "n_records", "main_address", "n_addresses")


def find_similar_addresses(
    records: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return all pairs of distinct addresses whose trigram Jaccard similarity is at least ``threshold``."""
    addresses = _with_address(records).select(col("address").alias("id")).distinct()
    pairs = jaccard_self_join(addresses.withColumn("tokens", trigrams("id")), threshold)
    return pairs.toDF("address_a", "address_b", "similarity")


def find_similar_names(records: DataFrame) -> DataFrame:
    """Return all pairs of licenses with the same postal code whose current names are within edit distance 2.

    Distinct names are matched first and then joined back to their licenses, so duplicate names add
    no cost to the similarity join.
    """
    licensees = materialize(
        get_latest_profiles(records, ["name", "practice_postal_code"])
        .select(
            "license",
            col("practice_postal_code").alias("postal_code"),
            upper("name").alias("text"),
        )
        .filter((col("postal_code") != "") & (col("text") != ""))
    )
    keys = ["postal_code", "text"]
    name_counts = licensees.groupBy(keys).count()
    exact_matches = name_counts.filter(col("count") > 1).select(*keys, "text", lit(0))
    pairs = self_join_within_two_edits(name_counts.select(keys), ["postal_code"]).union(
        exact_matches
    )
    for side in "ab":
        side_licensees = licensees.toDF(
            f"license_{side}", "postal_code", f"text_{side}"
        )
        pairs = many_to_many_join(
            side_licensees, pairs, ["postal_code", f"text_{side}"]
        )
    return pairs.filter(
        (col("distance") > 0) | (col("license_a") < col("license_b"))
    ).select(
        least("license_a", "license_b").alias("license_a"),
        greatest("license_a", "license_b").alias("license_b"),
        "postal_code",
        "distance",
    )
