"""Column expressions for item names, which mix Cyrillic and Latin words with edition markers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by cleaning: Unicode decimal digits, edition symbols and uppercase B and D.
NOISE_PATTERN = r"[\p{Nd}()*/!+BD]"

# Java's \w matches ASCII only, so the Unicode categories are listed explicitly.
WORD_PATTERN = r"[\p{L}\p{N}_]+"
LATIN_LETTER_PATTERN = "[a-z]"

# Substrings that identify Blu-ray and regional editions.
BLU_RAY_MARKER = "BD"
REGIONAL_MARKER = "регион"


def _null_to_empty(name: Column) -> Column:
    return F.coalesce(name, F.lit(""))


def lower_name(name: Column) -> Column:
    """Lowercase the name, treating null as an empty string."""
    return F.lower(_null_to_empty(name))


def clean_name(name: Column) -> Column:
    """Remove noise characters, then lowercase: "DVD" becomes "v", while "dvd" is unchanged."""
    return lower_name(F.regexp_replace(name, NOISE_PATTERN, ""))


def star_count(name: Column) -> Column:
    """Count the asterisks in the raw name."""
    return F.regexp_count(_null_to_empty(name), F.lit(r"\*"))


def blu_ray_flag(name: Column) -> Column:
    """Return 1 for a Blu-ray edition, else 0. Pass the raw name, as cleaning removes the marker."""
    return _null_to_empty(name).contains(BLU_RAY_MARKER).cast("int")


def regional_flag(cleaned_name: Column) -> Column:
    """Return 1 if the cleaned name contains the regional edition marker, else 0."""
    return cleaned_name.contains(REGIONAL_MARKER).cast("int")


def extract_words(text: Column) -> Column:
    """Tokenize into runs of letters, numbers and underscores, preserving order and duplicates."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def terms(
    text: Column, pattern: str = LATIN_LETTER_PATTERN, stop_words: Sequence[str] = ()
) -> Column:
    """Return the words of lowercase ``text`` that contain a ``pattern`` match, except stop words.

    The default pattern requires a Latin letter, which already excludes all Russian stop words.
    """
    return F.filter(
        extract_words(text),
        lambda word: word.rlike(pattern) & ~word.isin(list(stop_words)),
    )
