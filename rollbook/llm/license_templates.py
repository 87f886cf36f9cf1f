"""Default notice templates and key phrases for license scanning."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice and its label. Notices in a family differ by only a few words, so only the best match counts."""

    family: str
    label: str
    text: str


# Key phrase to label. A phrase matches wherever its words appear consecutively.
KEY_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Creative Commons licenses: short code to full name.
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# GNU licenses: label to full name.
_GNU = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}
_GNU_VERSIONS = (
    ("gpl", "2"),
    ("gpl", "3"),
    ("lgpl", "2.1"),
    ("lgpl", "3"),
    ("agpl", "3"),
)

# Common one-line license statements and the opening sentences of standard license notices.
TEMPLATES = (
    Template("apache", "apache-2.0", "Licensed under the Apache License, Version 2.0"),
    Template("mit", "mit", "Released under the MIT License"),
    Template("mit", "mit", "Licensed under the MIT License"),
    Template(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
    ),
    Template("bsd", "bsd", "Licensed under the BSD License"),
    Template(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    Template(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
    ),
    Template(
        "mozilla",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    Template(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("copyright", "reserved", "All rights reserved"),
    Template("cc", "cc0", "CC0 1.0 Universal Public Domain Dedication"),
    *(
        Template("cc", f"cc-{code}", f"Licensed under CC {code}")
        for code in _CREATIVE_COMMONS
    ),
    *(
        Template("cc", f"cc-{code}", f"Creative Commons {name} License")
        for code, name in _CREATIVE_COMMONS.items()
    ),
    *(Template("gnu", label, f"under the {name}") for label, name in _GNU.items()),
    *(
        Template(
            "gnu",
            f"{label}-{float(version)}",
            f"under the {_GNU[label]}, version {version}",
        )
        for label, version in _GNU_VERSIONS
    ),
)
