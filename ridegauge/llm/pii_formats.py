"""PII formats: detection patterns, validation and format-preserving pseudonymization.

A value is parsed into numerals, each with its own radix. A cipher permutes them, and the result is
formatted with the original separators and any check digits recomputed.
"""

import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridegauge.functions.logic import let

# Dates are permuted within the 270 x 270 days starting at MIN_DATE and ending in August 2099.
MIN_DATE = date(1900, 1, 1)
DAY_RADIX = 270
_MAX_CYCLE_WALK_STEPS = 128

MONTHS = "January February March April May June July August September October November December"
# Ambiguous dates are parsed with the first matching layout.
DATE_LAYOUTS = (
    *("yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy", "d.M.yyyy"),
    *(
        "MM/dd/yyyy",
        "dd/MM/yyyy",
        "M/d/yyyy",
        "d/M/yyyy",
        "d MMMM yyyy",
        "MMMM d, yyyy",
    ),
)
_DATE_FIELDS = {
    "yyyy": r"19\d\d|20\d\d",
    "MMMM": MONTHS.replace(" ", "|"),
    "MM": r"0[1-9]|1[0-2]",
    "M": r"1[0-2]|0?[1-9]",
    "dd": r"0[1-9]|[12]\d|3[01]",
    "d": r"[12]\d|3[01]|0?[1-9]",
}

# One- and two-digit country calling codes are listed explicitly. All others have three digits.
_CALLING_CODE = r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
# Calling codes of countries with short numbers, keyed by maximum national number length.
NATIONAL_DIGITS = {
    8: "45 47 65",
    9: "27 31 32 33 34 36 40 41 46 48 51 56 61",
    10: "1 7 20 30 44 57 81 82 90 91",
    11: "39 52 55 86",
}
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

# Takes numerals, their radices and a tweak, and returns the permuted numerals.
Cipher = Callable[[Column, Column, Column], Column]


def extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    pairs = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda gap, replacement: F.concat_ws("", gap, replacement),
    )
    return F.array_join(pairs, "")


def _digits(text: Column) -> Column:
    return extract_matches(text, r"\d").cast("array<long>")


def _permute_digits(text: Column, cipher: Cipher, tweak: Column) -> Column:
    radices = F.array_repeat(F.lit(10), F.size(_digits(text)))
    return replace_matches(text, r"\d", cipher(_digits(text), radices, tweak))


def _luhn_remainder(number: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return F.when((index % 2 == 1) & (digit < 9), 2 * digit % 9).otherwise(digit)

    terms = F.transform(F.reverse(_digits(number)), weight_digit)
    return F.aggregate(terms, F.lit(0).cast("long"), lambda acc, x: acc + x) % 10


def _pseudonymize_card(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a card, keeping the leading network digit and recomputing the check digit."""
    network = F.left(value, F.lit(1))
    account = value.substr(F.lit(2), F.length(value) - 2)
    pseudonym = let(
        F.concat(network, _permute_digits(account, cipher, network)),
        lambda payload: F.concat(
            payload, F.pmod(-_luhn_remainder(F.concat(payload, F.lit("0"))), 10)
        ),
    )
    return F.when(_luhn_remainder(value) == 0, pseudonym)


def _iban_check_digits(country: Column, account: Column) -> Column:
    def update_remainder(remainder: Column, symbol: Column) -> Column:
        return F.concat(remainder, F.conv(symbol, 36, 10)).cast("int") % 97

    symbols = extract_matches(F.concat(account, country, F.lit("00")), "[0-9A-Z]")
    return F.lpad(
        (98 - F.aggregate(symbols, F.lit(0), update_remainder)).cast("string"), 2, "0"
    )


def _pseudonymize_iban(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize an IBAN, keeping the country code and letters and recomputing check digits."""
    country = F.substring(value, 1, 2)
    account = F.substr(value, F.lit(5))
    pseudonym = let(
        _permute_digits(account, cipher, country),
        lambda permuted: F.concat(
            country, _iban_check_digits(country, permuted), permuted
        ),
    )
    return F.when(
        F.substring(value, 3, 2) == _iban_check_digits(country, account), pseudonym
    )


def _pseudonymize_ssn(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize an SSN within valid ranges: area 1-899 (not 666), group 1-99, serial 1-9999."""
    area, group, serial = (
        F.split(value, "-")[index].cast("int") - 1 for index in range(3)
    )
    numerals = F.array(area - (area > 665).cast("int"), group, serial)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    return let(cipher(numerals, F.lit([898, 99, 9999]), F.lit("")), format_ssn)


def _pseudonymize_phone(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a phone number, keeping the calling code and any ``(0)`` trunk prefix.

    A number without a calling code is treated as North American.
    """
    prefix = F.regexp_extract(
        value, rf"^(?:\+(?:{_CALLING_CODE})(?: ?\(0\))?|1(?=\D))?", 0
    )
    code = F.coalesce(
        F.nullif(F.regexp_extract(prefix, r"\d+", 0), F.lit("")), F.lit("1")
    )
    return F.concat(
        prefix, _permute_digits(F.substr(value, F.length(prefix) + 1), cipher, code)
    )


def _phone_pattern() -> str:
    """Build the phone regex. Matches never extend past the digit group that reaches full length."""
    national_template = r"(?: ?\(0\))?+(?:(?: ?\(|\)?[ .-]?)\d){{7,{}}}\d*"
    codes = {
        max_digits: code_list.replace(" ", "|")
        for max_digits, code_list in NATIONAL_DIGITS.items()
    }
    known_patterns = [
        f"(?:{code_pattern}){national_template.format(max_digits)}"
        for max_digits, code_pattern in codes.items()
    ]
    fallback_pattern = f"(?!{'|'.join(codes.values())})(?:{_CALLING_CODE}|[2-9]){national_template.format(14)}"
    international = rf"\+(?!0|(?:[ .()-]*\d){{16}})(?:{'|'.join([*known_patterns, fallback_pattern])})"
    return (
        rf"{international}|(?:1[ .-])?(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}"
    )


def _pseudonymize_ip_address(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    octets = F.split(value, r"\.")
    lower_bounds = F.transform(
        octets, lambda octet: F.lit([0, 10, 100])[F.length(octet) - 1]
    )
    radices = F.transform(
        octets, lambda octet: F.lit([10, 90, 156])[F.length(octet) - 1]
    )
    numerals = F.zip_with(
        octets, lower_bounds, lambda octet, low: octet.cast("int") - low
    )
    permuted = cipher(numerals, radices, F.lit(""))
    return F.array_join(
        F.zip_with(permuted, lower_bounds, lambda numeral, low: numeral + low), "."
    )


@cache
def alphabets() -> list[range]:
    """Return the contiguous code point ranges of letters or digits.

    Pinned to Unicode 3.2, which ships with every Python version, to keep pseudonyms stable.
    """

    def get_category(code_point: int) -> str:
        category = unicodedata.ucd_3_2_0.category(chr(code_point))
        return "L" if category.startswith("L") else category

    runs = (
        list(code_points)
        for category, code_points in groupby(range(2**16), get_category)
        if category in ("L", "Nd")
    )
    return [range(code_points[0], code_points[-1] + 1) for code_points in runs]


def _pseudonymize_email(value: Column, cipher: Cipher) -> Column:
    """Permute the local part's letters and digits within their alphabets, keeping the domain."""
    local_part = F.substring_index(value, "@", 1)
    domain = F.substring_index(value, "@", -1)
    alphabets_sql = ", ".join(
        f"array({alphabet.start}, {len(alphabet)})" for alphabet in alphabets()
    )

    def parse_symbol(symbol: Column) -> Column:
        def has_symbol(alphabet: Column) -> Column:
            return F.ascii(symbol).between(alphabet[0], alphabet[0] + alphabet[1] - 1)

        alphabet = F.get(F.filter(F.expr(f"array({alphabets_sql})"), has_symbol), 0)
        return F.struct(symbol.alias("text"), alphabet.alias("run"))

    def format_symbol(symbol: Column, numeral: Column) -> Column:
        code_unit = F.unhex(F.lpad(F.hex(symbol["run"][0] + numeral), 4, "0"))
        return F.coalesce(F.decode(code_unit, "UTF-16BE"), symbol["text"])

    def permute_symbols(symbols: Column) -> Column:
        """Permute letters and digits. Any other symbol has radix 1, so it is unchanged."""
        numerals = F.transform(
            symbols, lambda s: F.nvl(F.ascii(s["text"]) - s["run"][0], F.lit(0))
        )
        radices = F.transform(symbols, lambda s: F.nvl(s["run"][1], F.lit(1)))
        return F.zip_with(
            symbols, cipher(numerals, radices, F.lower(domain)), format_symbol
        )

    symbols = F.transform(extract_matches(local_part, "."), parse_symbol)
    return F.concat(F.array_join(let(symbols, permute_symbols), ""), F.lit("@"), domain)


def _date_pattern(layout: str) -> str:
    return re.sub(
        "y+|M+|d+", lambda field: f"({_DATE_FIELDS[field[0]]})", re.escape(layout)
    )


def _parse_date(value: Column, layout: str) -> Column:
    """Parse a date in the given layout, returning null if the day is invalid for the month."""
    fields = {
        field[0]: F.regexp_extract(value, f"^{_date_pattern(layout)}$", group)
        for group, field in enumerate(re.findall("y+|M+|d+", layout), start=1)
    }
    if "MMMM" in layout:
        fields["M"] = F.find_in_set(fields["M"], F.lit(MONTHS.replace(" ", ",")))
    return F.concat_ws("-", *(fields[letter] for letter in "yMd")).try_cast("date")


def _date(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a date consistently across layouts.

    Cycle walking repeats the permutation until the day of the month is in the same range as the
    original (1-12 or above 12). This preserves whether the day and month order is ambiguous.
    """

    def apply_by_layout(compute: Callable[[str], Column]) -> Column:
        matches = {
            layout: value.rlike(f"^{_date_pattern(layout)}$") for layout in DATE_LAYOUTS
        }
        return F.coalesce(
            *(F.when(matches[layout], compute(layout)) for layout in DATE_LAYOUTS)
        )

    def permute_date(day: Column) -> Column:
        day_offset = F.datediff(day, F.lit(MIN_DATE))
        numerals = F.array(F.floor(day_offset / DAY_RADIX), day_offset % DAY_RADIX)
        return let(
            cipher(numerals, F.lit([DAY_RADIX] * 2), F.lit("")),
            lambda permuted: F.date_add(
                F.lit(MIN_DATE), (permuted[0] * DAY_RADIX + permuted[1]).cast("int")
            ),
        )

    def cycle_walk(day: Column) -> Column:
        def step(candidate: Column, _: Column) -> Column:
            in_same_range = (F.day(candidate) > 12) == (F.day(day) > 12)
            return F.when(in_same_range, candidate).otherwise(
                permute_date(F.coalesce(candidate, day))
            )

        result = F.aggregate(
            F.array_repeat(day, _MAX_CYCLE_WALK_STEPS), F.lit(None).cast("date"), step
        )
        return F.when(F.datediff(day, F.lit(MIN_DATE)) < DAY_RADIX**2, result)

    pseudonym = let(
        apply_by_layout(lambda layout: _parse_date(value, layout)), cycle_walk
    )
    return let(
        pseudonym,
        lambda day: apply_by_layout(lambda layout: F.date_format(day, layout)),
    )


@dataclass(frozen=True)
class PiiFormat:
    """A regex for PII candidates and a pseudonym function that returns null if validation fails.

    The ``before`` and ``after`` lookarounds inspect at most two characters next to a candidate.
    """

    kind: str
    pattern: str
    pseudonym: Callable[[Column, Cipher], Column]
    before: str = "(?<![0-9A-Za-z])"
    after: str = "(?![0-9A-Za-z])"


_IN_NAME = r"\p{L}\p{M}\p{N}_.%+'-"
_IN_DOMAIN = r"\p{L}\p{M}\p{N}_-"
EMAIL_FORMAT = PiiFormat(
    "email",
    rf"[{_IN_NAME}]++@(?:[{_IN_DOMAIN}]{{1,63}}\.){{1,126}}(?:[A-Za-z]{{2,}}|\p{{L}}{{2,}})",
    _pseudonymize_email,
    before=rf"(?<![\p{{Cs}}{_IN_NAME}])",
    after="",
)

# Formats made of digit groups, and their maximum length (an IBAN with spaces).
MAX_NUMBER_LENGTH = 42
NUMBER_FORMATS = (
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7} [0-9A-Z]{1,4})",
        _pseudonymize_iban,
    ),
    PiiFormat(
        "card",
        r"(?:2[2-7]|[3-6]\d)\d\d(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymize_card,
    ),
    PiiFormat("ssn", r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", _pseudonymize_ssn),
    PiiFormat(
        "ip",
        rf"(?:{_OCTET}\.){{3}}{_OCTET}",
        _pseudonymize_ip_address,
        before=r"(?<![0-9A-Za-z]|\d\.)",
        after=r"(?![0-9A-Za-z]|\.\d)",
    ),
    PiiFormat("phone", _phone_pattern(), _pseudonymize_phone),
    PiiFormat(
        "date",
        "|".join(map(_date_pattern, DATE_LAYOUTS)),
        _date,
        after=r"(?=T\d|[^0-9A-Za-z]|$)",
    ),
)
