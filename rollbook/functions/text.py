"""String helpers that handle whitespace and missing values consistently across the library."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    expr,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    split,
    trim,
)

# Whitespace for use inside a regex character class. Java's \s does not match the no-break space.
SPACE = r"\t-\r\x1c-\x20\x85\p{Z}"
_SPACE_CHARACTERS = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Delimiter between the lines of a multiline field.
PIECE_SEPARATOR = " | "


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Convert an empty string to null. Unlike ``nullif``, this evaluates ``text`` once, even inside a lambda."""
    return get(array_remove(array(text), ""), 0)


def trimmed(text: Column | str) -> Column:
    return btrim(text, lit(_SPACE_CHARACTERS))


def cleaned(text: Column | str) -> Column:
    """Replace null with '', collapse consecutive whitespace to a single space, and trim both ends.

    When given a column name, printable ASCII values without repeated spaces skip the expensive regex replacement.
    """
    if isinstance(text, Column):
        return trim(regexp_replace(or_empty(text), f"[{SPACE}]+", " "))
    name = quoted(text)
    needs_normalization = f"{name} RLIKE '[^ -~]' OR contains({name}, '  ')"
    return expr(
        f"coalesce(trim(if({needs_normalization}, regexp_replace({name}, r'[{SPACE}]+', ' '), {name})), '')"
    )


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Avoids ``$``, which would allow a trailing newline."""
    return regexp_like(text, lit(rf"\A(?:{pattern})\z"))


def first_match(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Return a capture group from the first match, or null if there is no match or the group is empty."""
    return empty_to_null(regexp_extract(text, pattern, group))


def pieces(text: Column | str) -> Column:
    """Split a field joined with ``PIECE_SEPARATOR`` back into its lines."""
    return split(text, r" \| ")


def trigrams(text: Column | str) -> Column:
    """Return the distinct three-character substrings of a string."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))
