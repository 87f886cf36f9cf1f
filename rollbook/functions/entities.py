"""Decode HTML character entities in the JVM, following the HTML standard."""

import json
from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
)

from rollbook.functions.arrays import let

# Some legacy names are valid without a semicolon, so "&notin;" is one entity but "&notit;" is "&not" plus "it;".
_LEGACY_ENTITY_NAMES = tuple(name for name in html5 if not name.endswith(";"))
_AMBIGUOUS_NAMES = sorted(
    (name for name in html5 if name.startswith(_LEGACY_ENTITY_NAMES)),
    key=len,
    reverse=True,
)
_TOKEN_PATTERN = rf"[^&]++|&(?:#[0-9]++;?|#[xX][0-9a-fA-F]++;?|{'|'.join(_AMBIGUOUS_NAMES)}|[A-Za-z0-9]++;)?"

# Spark map lookups are linear scans, so put the most common names first.
_NAMED_ENTITIES_JSON = json.dumps(
    {f"&{name}": html5[name] for name in [*reversed(_AMBIGUOUS_NAMES), *html5]}
)

# Numeric entities in the C1 control range map to the corresponding Windows-1252 characters.
_C1_CONTROLS = "".join(map(chr, range(0x80, 0xA0)))
_WINDOWS_1252 = "".join(unescape(f"&#{ord(control)};") for control in _C1_CONTROLS)


def _decode_code_point(code: Column) -> Column:
    is_valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    utf32 = unhex(concat(lit("0000FEFF"), lpad(F.hex(code), 8, "0")))
    return when(
        is_valid, translate(decode(utf32, "UTF-32"), _C1_CONTROLS, _WINDOWS_1252)
    ).otherwise("\ufffd")


def _decode_numeric_entity(piece: Column) -> Column:
    decimal = regexp_extract(piece, "#([0-9]+)", 1)
    hexadecimal = conv(regexp_extract(piece, r"#[xX]0*(\w{1,6});?\z", 1), 16, 10)
    return let(coalesce(hexadecimal, decimal).try_cast("int"), _decode_code_point)


def _decode_token(piece: Column) -> Column:
    named_value = try_element_at(
        from_json(lit(_NAMED_ENTITIES_JSON), "map<string,string>"), piece
    )
    return (
        when(piece.startswith("&#"), _decode_numeric_entity(piece))
        .when(piece.startswith("&"), coalesce(named_value, piece))
        .otherwise(piece)
    )


def decode_entities(text: Column) -> Column:
    """Decode named and numeric entities in a single, non-recursive pass."""
    decoded = array_join(
        transform(regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), _decode_token), ""
    )
    return when(text.contains("&"), decoded).otherwise(text)
