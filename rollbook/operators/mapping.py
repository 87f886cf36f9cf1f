"""Map profile data to the flat output schema delivered to users."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, greatest, lit, size, struct

from rollbook.functions import fields, profile
from rollbook.functions.arrays import let
from rollbook.functions.text import cleaned, or_empty
from rollbook.operators.captures import is_success
from rollbook.operators.profiles import page_segments
from rollbook.operators.requests import answers
from rollbook.runtime import repartition_if_small
from rollbook.schemas import ADDRESS_FIELD, PLACE_FIELD, SPECIALTY_FIELD
from rollbook.site import DEFAULT_SITE, Site

SPECIALTY_SLOTS = 5
PRACTICE_SLOTS = 7

_PRACTICE_PARTS = {"ParentHCO_Name": "place_name", "ParentHCO_Address": "address"}


def _slot_column_name(name: str, index: int) -> str:
    return f"{name}_{index + 1}" if index else name


# Maps each output column, in output order, to its source column in the detail table. A detail record
# has one specialty field and one practice, so the remaining slots have no source.
OUTPUT_COLUMN_MAPPING = {
    "Full_name": "name",
    "Reg_number": "license",
    "Specialty": SPECIALTY_FIELD,
    "Specialty_Entry_Date": SPECIALTY_FIELD,
    **{
        _slot_column_name("Specialty", index): None
        for index in range(1, SPECIALTY_SLOTS)
    },
    "Entry_date_family_physician_register": "entry_date_into_register_of_family_physicians",
    "MedicalDegrees": "qualifications",
    "Practicing_cert_start_date": "practising_certificate_start_date",
    "Practicing_cert_end_date": "practising_certificate_end_date",
    "ParentHCO_Name": PLACE_FIELD,
    "ParentHCO_Address": ADDRESS_FIELD,
    **{
        _slot_column_name(name, index): None
        for index in range(1, PRACTICE_SLOTS)
        for name in _PRACTICE_PARTS
    },
    "Primary_place_of_practice": "primary_place_of_practice",
    "Postal_Code": "practice_postal_code",
    "Tel": "tel",
    "Email": "email",
    "Fax": "fax",
    "Type_of_first_registration_date": "type_of_first_registration_date",
    "Type_of_current_registration_date": "type_of_current_registration_date",
    "Type_of_register_medical_professional": "type_of_register_medical_professional",
    "details": "raw_text_snapshot",
    "final_detail_url": "final_detail_url",
    "page_error_flag": "page_error_flag",
}

_FIELD_EXTRACTORS = {
    "Specialty": fields.value_before_date,
    "Specialty_Entry_Date": fields.trailing_date,
}


def map_profiles(
    details: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Select ``passthrough_columns`` and the cleaned ``OUTPUT_COLUMN_MAPPING`` columns. Missing sources yield ''."""
    available_columns = set(details.columns)

    def map_column(name: str, source: str | None) -> Column:
        value = cleaned(source) if source in available_columns else lit("")
        return (
            _FIELD_EXTRACTORS[name](value) if name in _FIELD_EXTRACTORS else value
        ).alias(name)

    return repartition_if_small(details).select(
        *passthrough_columns,
        *(map_column(name, source) for name, source in OUTPUT_COLUMN_MAPPING.items()),
    )


def fill_slots(captures: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Flatten the specialties and practices on each record key's selected page into slots, with overflow counts."""
    repeated_fields = let(
        page_segments(site),
        lambda segments: struct(
            profile.specialties(segments).alias("specialties"),
            profile.practices(segments).alias("practices"),
        ),
    )
    specialties = col("repeated.specialties")
    practices = col("repeated.practices")
    first_specialty, *other_specialties = (
        fields.value_before_date(or_empty(get(specialties, index))).alias(
            _slot_column_name("Specialty", index)
        )
        for index in range(SPECIALTY_SLOTS)
    )
    return (
        answers(captures.filter(is_success()), repeated_fields, site)
        .withColumnRenamed("found", "repeated")
        .select(
            "record_key",
            first_specialty,
            fields.trailing_date(or_empty(get(specialties, 0))).alias(
                "Specialty_Entry_Date"
            ),
            *other_specialties,
            *(
                or_empty(get(practices, index)[field]).alias(
                    _slot_column_name(name, index)
                )
                for index in range(PRACTICE_SLOTS)
                for name, field in _PRACTICE_PARTS.items()
            ),
            greatest(size(specialties) - SPECIALTY_SLOTS, lit(0)).alias(
                "extra_specialties"
            ),
            greatest(size(practices) - PRACTICE_SLOTS, lit(0)).alias("extra_practices"),
        )
    )
