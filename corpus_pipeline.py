"""Pipeline that turns raw documents into a shuffled, tokenised training mix.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns, whatever their names. Nulls in any column, empty and very long texts, duplicate rows and
empty tables are all accepted; each stage documents how it handles them.
"""

from pyspark.sql import DataFrame, SparkSession

from rollbook.llm import language, mixing, near_duplicates, pieces, quality
from rollbook.llm.piece_model import load_model
from rollbook.llm.queries import read_corpus_table, get_trusted_doc_ids
from rollbook.runtime import repartition_if_small, write_scratch_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages fitted on the labelled documents.

    Unlabelled documents are scored like any other, and labels are never changed. Ties resolve to the first language.
    """
    docs = repartition_if_small(docs)
    return language.drop_unidentified(docs, language.fit_languages(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or dissimilar to those marked good in the labels table.

    Null text counts as short. If no document is labelled good, only the first two rules apply.
    Identical texts are kept or dropped together.
    """
    return quality.drop_low_quality(
        repartition_if_small(docs), get_trusted_doc_ids(spark, sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per cluster of documents with at least 80% five-word shingle similarity.

    Rows with no id or no words are not clustered and are always kept. The threshold is inclusive.
    """
    return near_duplicates.drop_near_duplicates(repartition_if_small(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents so that each source's share is proportional to the square root of its size.

    Copies keep their doc_id, and null is treated as a separate source. Duplicate rows get the same number of copies.
    """
    return mixing.mix_sources(docs, added=())


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids and check that they decode back to its text. Null text has no ids.

    Each document is encoded once for all its copies. Each copy then gets its own shuffle_key, the key that ordered the
    mix, and the result is sorted by it. Copies therefore do not tie, and long documents are spread across the output.
    """
    distinct_docs = mixing.collapse_copies(docs)
    return mixing.expand_copies(
        pieces.encode_and_verify(distinct_docs, load_model(), carry="copies")
    )


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materialising each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_scratch_table(stage(spark, docs, sf_dir))
    return docs
