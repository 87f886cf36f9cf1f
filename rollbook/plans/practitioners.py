"""Plans for analyzing practitioners and their places of practice from detail records."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs.result import finish_job
from rollbook.models import matcher, persons, specialty
from rollbook.operators import linkage, practitioners
from rollbook.sources.tables import read_table


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detail_records")


def profile_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly fill rate of each profile field to detect broken extractors early."""
    return practitioners.field_completeness(_records(spark, data_dir))


def certificate_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each practising certificate as valid, expiring, expired, future or unknown (missing or invalid dates)."""
    return practitioners.certificate_status(_records(spark, data_dir))


def specialty_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count practitioners by specialty and postal sector, with subtotals for each dimension and a grand total."""
    return practitioners.specialty_headcount(_records(spark, data_dir))


def top_practice_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three places of practice by practitioner count in each postal sector."""
    return practitioners.top_places(_records(spark, data_dir))


def split_qualifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each practitioner's qualifications into one row each, with the award year and institution."""
    return practitioners.qualifications(_records(spark, data_dir))


def similar_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate registrations: different licenses with near-identical names and the same postal code."""
    return linkage.find_similar_names(_records(spark, data_dir))


def near_duplicate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate practice addresses that likely refer to the same location."""
    return linkage.find_similar_addresses(_records(spark, data_dir))


def practice_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group practitioners into connected components linked directly or transitively by shared places of practice."""
    return linkage.find_practice_networks(_records(spark, data_dir))


def resolve_practice_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group address variants and branches into organisations by shared telephone and fax numbers."""
    return linkage.resolve_organisations(_records(spark, data_dir))


def learn_record_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a record matcher and predict the probability that each candidate pair refers to the same person."""
    scored_pairs = matcher.score_pairs(
        read_table(spark, data_dir, "review_pairs"), _records(spark, data_dir)
    )
    return finish_job(
        "match records",
        scored_pairs.drop("same_person"),
        matcher.evaluate(scored_pairs),
    ).table


def resolve_practitioners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve licenses to persons, merging duplicate registrations but not people who only share a name or education."""
    records = _records(spark, data_dir)
    review_pairs = read_table(spark, data_dir, "review_pairs")
    resolved = persons.resolve_persons(records, review_pairs)
    return finish_job(
        "resolve practitioners",
        resolved,
        persons.evaluate(resolved, records, review_pairs),
    ).table


def predict_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a specialty for every practitioner, to impute missing values and validate existing ones."""
    predictions = specialty.predict(_records(spark, data_dir))
    return finish_job(
        "predict specialty", predictions, specialty.evaluate(predictions)
    ).table
