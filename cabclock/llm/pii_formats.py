"""PII types with their detection patterns, validation rules and pseudonymisation functions.

Pseudonyms are format-preserving: valid values of the same type, length and punctuation. Each
pseudonymisation function returns null for a value that matches the pattern but fails validation.
"""

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    decode,
    element_at,
    floor,
    format_string,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    reverse,
    split,
    substr,
    substring,
    unhex,
    when,
    zip_with,
)

from cabclock.llm.feistel import Cipher, let

# Inclusive digit and letter ranges. A character is always replaced by one from the same range.
_ALPHABETS = (
    "09",
    "AZ",
    "az",
    "ÀÖ",
    "ØÞ",
    "ßö",
    "øÿ",
    "Āſ",
    "αω",
    "АЯ",
    "ая",
    "ぁゖ",
    "一鿆",
    "가힣",
)
_ALPHABET_PATTERN = "[" + "".join(f"{first}-{last}" for first, last in _ALPHABETS) + "]"

# The two centuries starting on this date contain 17 * 4297 days.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)
_DATE_LAYOUTS = {"-": "yyyy-MM-dd", ".": "dd.MM.yyyy", "/": "MM/dd/yyyy"}

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_SECRET_LABEL = r"(?i:password|passwd|secret|token|api[_-]?key)[\"']? ?[=:] ?[\"']?"


class PiiType(NamedTuple):
    """A PII type definition. ``pattern`` is a Java regular expression without capturing groups."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, Cipher], Column]


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of ``pattern`` in ``text`` with the n-th item of ``replacements``."""
    parts = zip_with(
        split(text, pattern),
        replacements.cast("array<string>"),
        lambda segment, replacement: concat_ws("", segment, replacement),
    )
    return array_join(parts, "")


def _extract_numbers(value: Column, pattern: str = r"\d") -> Column:
    return regexp_extract_all(value, lit(pattern), 0).cast("array<bigint>")


def _permute_digits(digits: Column, cipher: Cipher) -> Column:
    return cipher.permute(digits, array_repeat(lit(10), F.size(digits)))


def _pseudonymise_digits(value: Column, cipher: Cipher) -> Column:
    return replace_matches(
        value, r"\d", _permute_digits(_extract_numbers(value), cipher)
    )


def _pseudonymise_characters(value: Column, cipher: Cipher) -> Column:
    """Replace digits with digits, and letters with letters of the same script and case."""
    alphabets = lit(
        [[ord(first), ord(last) - ord(first) + 1] for first, last in _ALPHABETS]
    )

    def find_alphabet(code: Column) -> Column:
        return element_at(F.filter(alphabets, lambda alphabet: alphabet[0] <= code), -1)

    def to_character(code: Column) -> Column:
        return decode(unhex(lpad(F.hex(code), 4, "0")), "UTF-16BE")

    chars = regexp_extract_all(value, lit(_ALPHABET_PATTERN), 0)
    codes = _permute_within_ranges(
        F.transform(chars, lambda char: F.ascii(char)), find_alphabet, cipher
    )
    return replace_matches(value, _ALPHABET_PATTERN, F.transform(codes, to_character))


def _permute_within_ranges(
    numbers: Column, get_range: Callable[[Column], Column], cipher: Cipher
) -> Column:
    """Permute numbers, keeping each within the ``[minimum, size]`` range from ``get_range``."""

    def permute(ranges: Column) -> Column:
        offsets = zip_with(numbers, ranges, lambda number, span: number - span[0])
        offsets = cipher.permute(offsets, F.transform(ranges, lambda span: span[1]))
        return zip_with(offsets, ranges, lambda offset, span: offset + span[0])

    return let(F.transform(numbers, get_range), permute)


def _preserve_affixes(
    prefix_pattern: str,
    suffix_pattern: str,
    transform: Callable[[Column, Cipher], Column],
) -> Callable[[Column, Cipher], Column]:
    """Wrap ``transform`` so that it leaves the matching prefix and suffix unchanged."""

    def pseudonymise(value: Column, cipher: Cipher) -> Column:
        prefix, middle, suffix = (
            regexp_extract(value, f"^({prefix_pattern})(.*?)({suffix_pattern})$", group)
            for group in (1, 2, 3)
        )
        return concat(
            prefix, let(middle, lambda inner: transform(inner, cipher)), suffix
        )

    return pseudonymise


def _luhn_digit(digits: Column) -> Column:
    """Compute the Luhn check digit for ``digits``."""
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        reverse(digits),
        lambda digit, index: when(index % 2 == 0, doubled[digit]).otherwise(digit),
    )
    return pmod(
        -aggregate(terms, lit(0).cast("bigint"), lambda acc, x: acc + x), lit(10)
    )


def _pseudonymise_card(value: Column, cipher: Cipher) -> Column:
    """Pseudonymise a card number, keeping the network digit and recomputing the check digit."""

    def pseudonymise(digits: Column) -> Column:
        size = F.size(digits)
        is_valid = _luhn_digit(F.slice(digits, 1, size - 1)) == element_at(digits, -1)
        network = F.slice(digits, 1, 1)
        account = F.slice(digits, 2, size - 2)
        payload = concat(network, _permute_digits(account, cipher))
        new_digits = let(payload, lambda x: array_append(x, _luhn_digit(x)))
        return when(is_valid, replace_matches(value, r"\d", new_digits))

    return let(_extract_numbers(value), pseudonymise)


def _pseudonymise_iban(value: Column, cipher: Cipher) -> Column:
    """Pseudonymise an IBAN, keeping the country and letters and recomputing the check digits."""
    country = substring(value, 1, 2)
    account = substr(value, lit(5))

    def update_mod97(remainder: Column, symbol: Column) -> Column:
        return concat(remainder.cast("string"), conv(symbol, 36, 10)).cast("int") % 97

    def build_iban(bban: Column) -> Column:
        symbols = regexp_extract_all(concat(bban, country, lit("00")), lit(r"\w"), 0)
        check_digits = 98 - aggregate(symbols, lit(0), update_mod97)
        return concat(country, lpad(check_digits.cast("string"), 2, "0"), bban)

    return when(
        build_iban(account) == value,
        let(_pseudonymise_digits(account, cipher), build_iban),
    )


def _pseudonymise_ssn(value: Column, cipher: Cipher) -> Column:
    """Pseudonymise an SSN within the valid ranges: area 1-899 (not 666), group 1-99, serial 1-9999."""
    area, group, serial = (_extract_numbers(value, r"\d+")[index] for index in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    ranks = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    return when(is_valid, let(cipher.permute(ranks, lit([898, 99, 9999])), format_ssn))


def _pseudonymise_ip_address(value: Column, cipher: Cipher) -> Column:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""

    def get_octet_range(octet: Column) -> Column:
        return lit([[0, 10], [10, 90], [100, 156]])[length(octet.cast("string")) - 1]

    octets = _permute_within_ranges(
        _extract_numbers(value, r"\d+"), get_octet_range, cipher
    )
    return replace_matches(value, r"\d+", octets)


def _pseudonymise_date(value: Column, cipher: Cipher) -> Column:
    """Map a date in 1900-2099 to another in that range, consistently across date formats."""

    def apply_matching_format(convert: Callable[[str], Column]) -> Column:
        formats = _DATE_LAYOUTS.items()
        return coalesce(
            *(when(value.contains(sep), convert(fmt)) for sep, fmt in formats)
        )

    def parse_date(fmt: str) -> Column:
        fields = (
            substring(value, fmt.index(f) + 1, len(f)) for f in ("yyyy", "MM", "dd")
        )
        return concat_ws("-", *fields).try_cast("date")

    high, low = _DAY_RADICES

    def format_date(permuted: Column) -> Column:
        day = date_add(lit(_FIRST_DAY), (permuted[0] * low + permuted[1]).cast("int"))
        return apply_matching_format(lambda fmt: date_format(day, fmt))

    def pseudonymise(day_offset: Column) -> Column:
        digits = cipher.permute(
            array(floor(day_offset / low), day_offset % low), lit([high, low])
        )
        return when(day_offset.between(0, high * low - 1), let(digits, format_date))

    return let(
        datediff(apply_matching_format(parse_date), lit(_FIRST_DAY)), pseudonymise
    )


def _pseudonymise_phone(value: Column, cipher: Cipher) -> Column:
    """Pseudonymise a phone number of 8 to 15 digits, preserving its country code if delimited."""
    country_code = r"\+\d{1,3}(?=\D)|\+\d|1(?=\D)|"
    pseudonym = _preserve_affixes(country_code, "", _pseudonymise_digits)(value, cipher)
    return when(F.size(_extract_numbers(value)).between(8, 15), pseudonym)


def _standalone_pattern(pattern: str) -> str:
    """Wrap ``pattern`` so it can't match inside a word, a decimal or a longer number sequence."""
    return rf"(?<![\w+])(?<!\d[./-])(?:{pattern})(?![./-]\d)(?!(?!T\d\d:)\w)"


# If two patterns match at the same position, the first one listed takes precedence.
PII_TYPES = (
    PiiType(
        "email",
        r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]++@(?:[\p{L}\d-]++\.){1,8}\p{L}{2,}",
        _preserve_affixes("", r"\.\p{L}+", _pseudonymise_characters),
    ),
    PiiType(
        "credential",
        rf"\b(?:AKIA|ASIA)[A-Z\d]{{16}}\b|{_SECRET_LABEL}(?=[A-Za-z_+/-]*+\d)[\w+/-]{{8,}}+",
        _preserve_affixes(f"AKIA|ASIA|{_SECRET_LABEL}", "", _pseudonymise_characters),
    ),
    PiiType(
        "iban",
        r"\b[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)\b",
        _pseudonymise_iban,
    ),
    PiiType(
        "ip_address",
        _standalone_pattern(rf"{_OCTET}(?:\.{_OCTET}){{3}}"),
        _pseudonymise_ip_address,
    ),
    PiiType(
        "card",
        _standalone_pattern(
            r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
        ),
        _pseudonymise_card,
    ),
    PiiType("ssn", _standalone_pattern(r"\d{3}-\d\d-\d{4}"), _pseudonymise_ssn),
    PiiType(
        "date",
        _standalone_pattern(r"\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}"),
        _pseudonymise_date,
    ),
    PiiType(
        "phone",
        _standalone_pattern(
            r"(?:\+1[ .-]?|1[ .-])?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}"
            r"|\+[1-9]\d{0,2}(?:[ -]?\(\d{1,4}\))?(?:[ -]?\d){6,14}"
        ),
        _pseudonymise_phone,
    ),
)
