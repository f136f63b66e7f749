"""PII formats: detection patterns, validation and format-preserving pseudonymization.

Each ``pseudonym`` function takes a string that matches the PII type's pattern. It returns another
valid value in the same format, or null if the string fails validation.
"""

import string
from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.llm.columns import let
from panelcast.llm.feistel import Feistel

# The years 1900 to 2099 have exactly 17 * 4297 days, so dates map one-to-one to pairs of symbols.
FIRST_DATE = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)
# Dates are parsed with the first format that round-trips, so ambiguous slash dates are month-first.
_DATE_LAYOUTS = (
    *("yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy", "d.M.yyyy", "dd-MM-yyyy"),
    *(
        "MM/dd/yyyy",
        "M/d/yyyy",
        "dd/MM/yyyy",
        "d/M/yyyy",
        "MMMM d, yyyy",
        "d MMMM yyyy",
    ),
)
_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"

# Each email character is permuted within its alphabet; all other characters are left unchanged.
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
)

_NATIONAL_PHONE_DIGITS = 10


def interleave(separators: Column, values: Column) -> Column:
    """Return the string ``separators[0] + values[0] + separators[1] + ...``."""
    return F.array_join(
        F.zip_with(separators, values, lambda sep, x: F.concat_ws("", sep, x)), ""
    )


def _find_all(value: Column, pattern: str) -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0)


def _extract_digits(value: Column) -> Column:
    return _find_all(value, r"\d").cast("array<bigint>")


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits in ``value`` with ``digits``, preserving all other characters."""
    return interleave(F.split(value, r"\d"), digits.cast("array<string>"))


def _permute_tail(
    digits: Column, prefix_len: Column | int, cipher: Feistel, domain: str
) -> Column:
    """Permute all but the first ``prefix_len`` digits."""

    def permute(all_digits: Column) -> Column:
        count = F.size(all_digits) - prefix_len
        tail = F.slice(all_digits, prefix_len + 1, count)
        radices = F.array_repeat(F.lit(10), count)
        return F.concat(
            F.slice(all_digits, 1, prefix_len), cipher.permute(tail, radices, domain)
        )

    return let(digits, permute)


def _append_luhn_digit(payload: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])

    def luhn_term(digit: Column, index: Column) -> Column:
        return F.when(index % 2 == 0, doubled[digit]).otherwise(digit)

    terms = F.transform(F.reverse(payload), luhn_term)
    total = F.aggregate(terms, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    return F.concat(payload, F.array(F.pmod(-total, F.lit(10))))


def _pseudonymize_card(value: Column, cipher: Feistel) -> Column:
    """Return a Luhn-valid card number, preserving the leading network digit (2 to 6)."""
    digits = _extract_digits(value)
    payload = F.slice(digits, 1, F.size(digits) - 1)
    permuted = let(_permute_tail(payload, 1, cipher, "card"), _append_luhn_digit)
    is_valid = value.rlike("^[2-6]") & (let(payload, _append_luhn_digit) == digits)
    return F.when(is_valid, _replace_digits(value, permuted))


def _set_iban_check_digits(iban: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(2)), F.lit("00"))
    check_digits = 98 - F.aggregate(
        _find_all(rotated, r"\w"), F.lit(0), update_remainder
    )
    return F.overlay(iban, F.format_string("%02d", check_digits), 3, 2)


def _pseudonymize_iban(value: Column, cipher: Feistel) -> Column:
    """Return an IBAN that passes the mod-97 check, preserving the letters."""
    permuted = _replace_digits(
        value, _permute_tail(_extract_digits(value), 2, cipher, "iban")
    )
    return F.when(
        _set_iban_check_digits(value) == value, let(permuted, _set_iban_check_digits)
    )


def _pseudonymize_phone(value: Column, cipher: Feistel) -> Column:
    """Permute the last ten digits, so a number maps consistently with or without a country code."""
    digits = _extract_digits(value)
    min_prefix_len = value.startswith("+").cast("int")
    prefix_len = F.greatest(F.size(digits) - _NATIONAL_PHONE_DIGITS, min_prefix_len)
    return _replace_digits(value, _permute_tail(digits, prefix_len, cipher, "phone"))


def _pseudonymize_ssn(value: Column, cipher: Feistel) -> Column:
    """Return a valid SSN: area 1 to 899 excluding 666, with a nonzero group and serial."""
    area, group, serial = (F.split(value, "-")[part].cast("int") for part in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    symbols = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    return F.when(
        is_valid,
        let(cipher.permute(symbols, F.lit([898, 99, 9999]), "ssn"), format_ssn),
    )


def _pseudonymize_ip_address(value: Column, cipher: Feistel) -> Column:
    """Return a valid IPv4 address, preserving each octet's digit count and leading zeros."""

    def select_by_width(
        octet: Column, one_digit: int, two_digit: int, three_digit: int
    ) -> Column:
        return (
            F.when(octet < 10, one_digit)
            .when(octet < 100, two_digit)
            .otherwise(three_digit)
        )

    def format_octet(original: Column, symbol: Column) -> Column:
        octet = symbol + select_by_width(original.cast("int"), 0, 10, 100)
        return F.lpad(octet.cast("string"), F.length(original), F.lit("0"))

    parts = F.split(value, r"\.")
    octets = parts.cast("array<int>")
    symbols = F.transform(
        octets, lambda octet: octet - select_by_width(octet, 0, 10, 100)
    )
    radices = F.transform(octets, lambda octet: select_by_width(octet, 10, 90, 156))
    permuted = F.zip_with(parts, cipher.permute(symbols, radices, "ip"), format_octet)
    return F.when(F.array_max(octets) <= 255, F.array_join(permuted, "."))


def _pseudonymize_date(value: Column, cipher: Feistel) -> Column:
    """Permute a date within the years 1900 to 2099. The mapping is the same for every format."""

    def try_parse(date_format: str) -> Column:
        day = F.try_to_date(value, date_format)
        day_offset = F.datediff(day, F.lit(FIRST_DATE.isoformat()).cast("date"))
        parsed = F.struct(day_offset.alias("day"), F.lit(date_format).alias("layout"))
        return F.when(F.date_format(day, date_format) == value, parsed)

    def permute(parsed: Column) -> Column:
        num_blocks, block_days = _DAY_RADICES
        symbols = F.array(
            F.floor(parsed["day"] / block_days), parsed["day"] % block_days
        )
        permuted = cipher.permute(symbols, F.lit(list(_DAY_RADICES)), "date")
        day_offset = let(permuted, lambda pair: pair[0] * block_days + pair[1]).cast(
            "int"
        )
        day = F.date_add(F.lit(FIRST_DATE.isoformat()).cast("date"), day_offset)
        formatted = F.call_function("date_format", day, parsed["layout"])
        return F.when(parsed["day"].between(0, num_blocks * block_days - 1), formatted)

    return let(F.coalesce(*map(try_parse, _DATE_LAYOUTS)), permute)


def _pseudonymize_email(value: Column, cipher: Feistel) -> Column:
    """Permute letters and digits, preserving case, punctuation and the top-level domain."""

    def attach_alphabet(character: Column) -> Column:
        lower = F.lower(character)
        matches = (
            F.when(F.lit(alphabet).contains(lower), alphabet) for alphabet in _ALPHABETS
        )
        return F.struct(
            character.alias("old"), F.coalesce(*matches, character).alias("alphabet")
        )

    def to_character(entry: Column, symbol: Column) -> Column:
        new_char = F.substr(entry["alphabet"], (symbol + 1).cast("int"), F.lit(1))
        return F.when(entry["old"] == F.lower(entry["old"]), new_char).otherwise(
            F.upper(new_char)
        )

    def to_symbol(entry: Column) -> Column:
        return F.greatest(
            F.instr(entry["alphabet"], F.lower(entry["old"])) - 1, F.lit(0)
        )

    def permute(entries: Column) -> Column:
        radices = F.transform(entries, lambda entry: F.length(entry["alphabet"]))
        permuted = cipher.permute(F.transform(entries, to_symbol), radices, "email")
        return F.array_join(F.zip_with(entries, permuted, to_character), "")

    chars = _find_all(F.regexp_extract(value, r".*\.", 0), ".")
    return F.concat(
        let(F.transform(chars, attach_alphabet), permute),
        F.substring_index(value, ".", -1),
    )


class PiiFormat(NamedTuple):
    pattern: str
    pseudonym: Callable[[Column, Feistel], Column]


PII_FORMATS = {
    "email": PiiFormat(
        r"[\p{L}\p{N}._%+-]{1,64}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
        _pseudonymize_email,
    ),
    "iban": PiiFormat(
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,6} (?=[A-Z]{0,3}\d)[A-Z\d]{1,4})",
        _pseudonymize_iban,
    ),
    "card": PiiFormat(
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}", _pseudonymize_card
    ),
    "ssn": PiiFormat(r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "ip": PiiFormat(r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ip_address),
    "date": PiiFormat(
        r"\d{4}[-/]\d\d[-/]\d\d|\d\d?[-./]\d\d?[-./]\d{4}"
        rf"|{_MONTH_PATTERN} \d\d?, \d{{4}}|\d\d? {_MONTH_PATTERN} \d{{4}}",
        _pseudonymize_date,
    ),
    "phone": PiiFormat(
        r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}"
        r"|\+1(?:[ ().-]{0,2}\d){10}|\+[2-9](?:[ ().-]{0,2}\d){7,14}"
        rf"(?![-/]\d|(?<= \d| \d\d) {_MONTH_PATTERN} \d{{4}})",
        _pseudonymize_phone,
    ),
}
