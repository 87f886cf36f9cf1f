"""Registry-specific configuration: URLs, page text, regex patterns and limits."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

# Maps each profile page label to its output column.
PROFILE_LABELS = {
    "Qualifications": "qualifications",
    "Type of first registration / date": "type_of_first_registration_date",
    "Type of current registration / date": "type_of_current_registration_date",
    "Practising Certificate Start Date": "practising_certificate_start_date",
    "Practising Certificate End Date": "practising_certificate_end_date",
    "Type of Register: Medical Professional": "type_of_register_medical_professional",
    "Type of Register Medical Professional": "type_of_register_medical_professional",
    "Specialty / Entry date into the Register of Specialists": "specialty_entry_date_register_of_specialists",
    "Entry date into Register of Family Physicians": "entry_date_into_register_of_family_physicians",
    "Primary Place of Practice": "primary_place_of_practice",
    "Department / Name of Practice Place": "department_name_of_practice_place",
    "Address of Place of Practice": "address_of_place_of_practice",
    "Tel": "tel",
    "Fax": "fax",
    "Email": "email",
}

# Accepted feed and worklist header names for each logical column, in priority order.
COLUMN_ALIASES = {
    "license": ("license", "regNo", "registration_no", "license_no"),
    "name": ("name", "doctor_name", "practitioner_name"),
    "letter": ("query_letter", "letter", "search_letter"),
    "board": ("hpe", "board", "council"),
}


@dataclass(frozen=True)
class Site:
    """Configuration for one registry site. Patterns are Java regular expressions."""

    base_url: str = "https://registry.example"
    detail_path: str = "/detail"
    license_parameter: str = "regNo"
    default_board: str = "SMC"

    # The general license pattern and a stricter one for matching free text. Neither may contain capture groups.
    license_pattern: str = "M[0-9]+[A-Z]"
    listed_license_pattern: str = "M[0-9]{4,6}[A-Z]"

    # Listing pages.
    link_phrase: str = "View more details"
    banner_words: Sequence[str] = ("Displaying", "records")
    last_link_text: str = "Last"
    total_pattern: str = "Displaying [0-9]+ - [0-9]+ of ([0-9]{1,9}) records"
    pager_pattern: str = r"gotoPageDEFAULT\(([0-9]{1,9})\)"
    ancestor_depth: int = 8
    block_tags: Sequence[str] = ("div", "td", "tr")
    page_size: int = 10
    max_page_attempts: int = 4

    # Profile pages.
    labels: Mapping[str, str] = field(default_factory=PROFILE_LABELS.copy)
    error_phrases: Sequence[str] = (
        "the system encountered an error processing your request",
        "please email us at registry_helpdesk",
    )
    postal_code_prefix: str = "Singapore"
    heading_lines: int = 30
    snapshot_lines: int = 250
    max_request_attempts: int = 5

    column_aliases: Mapping[str, Sequence[str]] = field(
        default_factory=COLUMN_ALIASES.copy
    )

    @property
    def detail_url(self) -> str:
        """The URL of the profile endpoint."""
        return self.base_url + self.detail_path

    @classmethod
    def from_json(cls, path: str) -> Site:
        """Load settings from a local JSON file, using defaults for missing keys."""
        return cls(**json.loads(Path(path).read_text(encoding="utf-8")))


DEFAULT_SITE = Site()
