"""Queries that run each corpus operator with its production settings on a full table from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    format_string,
    sha2,
    size,
    transform,
)

from rollbook.llm import (
    articles,
    jaccard_join,
    language,
    licenses,
    mixing,
    near_duplicates,
    periodic_runs,
    pieces,
    quality,
    spelling,
    url_filters,
    warc,
)
from rollbook.llm.piece_model import load_model
from rollbook.llm.url_filters import ALLOW, BLOCK, UrlRule
from rollbook.runtime import new_scratch_dir, repartition_if_small
from rollbook.sources.tables import table_path

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def get_trusted_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents that are labeled high quality and not labeled toxic."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1)).select(
        "doc_id"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents"))


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, data_dir, "pages"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses mentioned in each document by matching key phrases and notice templates."""
    return licenses.scan_licenses(_read_documents(spark, data_dir))


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to SentencePiece ids and check whether they decode to the original text."""
    return pieces.encode_and_verify(_read_documents(spark, data_dir), load_model())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch in which each source's share is proportional to the square root of its size."""
    return mixing.mix_sources(read_corpus_table(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training by doc_id checksum."""
    docs = _read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return articles.extract_articles(_pages(spark, data_dir))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to deduplicated WARC archives and read them back, resolving revisit records to their responses."""
    path = new_scratch_dir(spark)
    warc.write_archives(_pages(spark, data_dir), path)
    records = warc.resolve_revisits(
        warc.read_archives(spark, path).drop("archive", "http_headers", "payload")
    )
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each page's URL is allowed, using the URL rules and falling back to host reputation."""
    return url_filters.filter_urls(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text metrics and whether it passes the base rules and the importance weight threshold."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return quality.assess_quality(docs, get_trusted_doc_ids(spark, data_dir)).drop(
        "text"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group at an 85% similarity threshold."""
    return near_duplicates.find_near_duplicates(
        _read_documents(spark, data_dir), near_duplicates.SimilaritySettings(percent=85)
    )


def shingle_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents using an exact Jaccard similarity join on three-word shingles at a 90% threshold."""
    settings = jaccard_join.JoinSettings(percent=90, shingle_words=3)
    return jaccard_join.similarity_groups(_read_documents(spark, data_dir), settings)


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, most repeated run, and digests of all runs and the collapsed text."""
    docs_with_runs = periodic_runs.find_runs(docs).withColumn(
        "strongest", periodic_runs.most_repeated_run(col("runs"))
    )
    run_lines = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return docs_with_runs.select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        sha2(array_join(run_lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``summarize_periodic_runs`` to every document."""
    return summarize_periodic_runs(_read_documents(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent words in the corpus, mapping each spelling variant to its more common form."""
    return spelling.group_spellings(_read_documents(spark, data_dir))
