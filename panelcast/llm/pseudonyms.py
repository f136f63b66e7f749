"""Replace PII with format-preserving pseudonyms.

A pseudonym depends only on the key and the value, so equal values map consistently across
documents and runs without a lookup table. The operator is a single projection of built-in
functions and needs no shuffle or Python worker.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.columns import let, with_struct_fields
from panelcast.llm.feistel import Feistel
from panelcast.llm.pii_formats import PII_FORMATS, interleave

PII_TYPES = tuple(PII_FORMATS)

# A match must not be part of a longer word or number, except that a time may follow a date.
_LEFT_BOUNDARY_PATTERN = r"(?<![\p{Lu}\p{Ll}\p{N}])(?<!\d\.)"
_RIGHT_BOUNDARY_PATTERN = r"(?:(?=T\d\d:)|(?![\p{Lu}\p{Ll}\p{N}]|\.\d))"


def pseudonymize(
    docs: DataFrame, key: str, kinds: Sequence[str] = PII_TYPES
) -> DataFrame:
    """Pseudonymize the given ``kinds`` of PII in ``text`` and list those replaced in ``pii_kinds``.

    Card numbers, IBANs, social security numbers, IPv4 addresses, dates, phone numbers and email
    addresses are replaced with other valid values in the same format. Distinct values get distinct
    pseudonyms. Matches that fail validation and all other text are left unchanged, and null text
    stays null.
    """
    return with_struct_fields(docs, _replace_pii(F.col("text"), Feistel(key), kinds))


def restore(docs: DataFrame, key: str, kinds: Sequence[str] = PII_TYPES) -> DataFrame:
    """Reverse ``pseudonymize`` using the same key.

    A pseudonymized date that also matches a higher-priority format is parsed with that format.
    For example, an ambiguous day-first date is parsed as month-first.
    """
    return with_struct_fields(
        docs, _replace_pii(F.col("text"), Feistel(key, inverse=True), kinds)
    )


def key_fingerprint(key: str) -> str:
    """Return a key identifier to store with the output. Uses a slow hash to resist brute force."""
    return hashlib.scrypt(
        key.encode(), salt=b"key fingerprint", n=1 << 14, r=8, p=1, dklen=8
    ).hex()


def _replace_pii(text: Column, cipher: Feistel, kinds: Sequence[str]) -> Column:
    if not kinds or not set(kinds) <= set(PII_TYPES):
        raise ValueError(f"Choose one or more kinds of {', '.join(PII_TYPES)}.")
    formats = {kind: PII_FORMATS[kind] for kind in PII_TYPES if kind in kinds}
    pattern = f"{_LEFT_BOUNDARY_PATTERN}(?:{'|'.join(fmt.pattern for fmt in formats.values())}){_RIGHT_BOUNDARY_PATTERN}"

    def build_replacement(value: Column) -> Column:
        case_expr = F.when(F.lit(False), None)
        for kind, fmt in formats.items():
            replacement = F.struct(
                F.lit(kind).alias("kind"), fmt.pseudonym(value, cipher).alias("new")
            )
            case_expr = case_expr.when(value.rlike(f"^(?:{fmt.pattern})$"), replacement)
        return F.struct(value.alias("old"), case_expr.alias("as"))

    def apply_replacements(matches: Column) -> Column:
        values = F.transform(
            matches, lambda value: F.coalesce(value["as"]["new"], value["old"])
        )
        replaced = F.filter(matches["as"], lambda value: value["new"].isNotNull())
        return build_result(
            interleave(F.split(text, pattern), values), replaced["kind"]
        )

    def build_result(new_text: Column, replaced_kinds: Column) -> Column:
        return F.struct(new_text.alias("text"), replaced_kinds.alias("pii_kinds"))

    candidates = F.transform(
        F.regexp_extract_all(text, F.lit(pattern), 0), build_replacement
    )
    unchanged = build_result(text, F.array().cast("array<string>"))
    return F.when(text.rlike("[0-9@]"), let(candidates, apply_replacements)).otherwise(
        unchanged
    )
