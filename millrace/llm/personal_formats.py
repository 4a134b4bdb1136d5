"""PII formats: detection patterns, validation and format-preserving permutation.

Each rewrite function returns an equally valid value of the same length and format, or None if the
match is invalid. Separators are not permuted, so formatting variants of a value map consistently.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from string import ascii_lowercase, digits

from millrace.llm.feistel import FeistelPermutation

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
MONTHS = (
    "January February March April May June July August September October November December"
).split()
SHORT_MONTHS = [month[:3] for month in MONTHS]
# Countries whose IBANs end with a full four-character group, keyed by IBAN length. The length is
# the only way to separate such an IBAN from an uppercase word or a number that follows it.
IBAN_COUNTRIES = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
    32: "LC",
}
# Valid leading digits of payment card numbers.
CARD_NETWORK_PREFIXES = "23456"
# Valid IPv4 octet values, keyed by digit count.
OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers of a US Social Security number.
SSN_FIELDS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
# Valid values for the ten digits of a North American phone number. Area codes start with 2-9.
PHONE_FIELDS = ("23456789", *[digits] * 9)

# Boundary assertions: a number must not continue on either side with a letter, digit or decimal point.
BEFORE = r"(?<![A-Za-z0-9])(?<!\d\.)"
AFTER = r"(?![A-Za-z0-9]|\.\d)"

YEAR = r"(?P<year>\d{4})"
MONTH = r"(?P<month>\d\d?)"
DAY = r"(?P<day>\d\d?)"
MONTH_NAME = f"(?P<month>{'|'.join(MONTHS + SHORT_MONTHS)})"
# Dates with slashes or hyphens are parsed month-first, unless the first number exceeds 12.
UNAMBIGUOUS_DAY = r"(?P<day>1[3-9]|[23]\d)"
DATE_PATTERNS = (
    rf"{DAY}\.{MONTH}\.{YEAR}",
    rf"{MONTH}/{DAY}/{YEAR}",
    rf"{UNAMBIGUOUS_DAY}/{MONTH}/{YEAR}",
    rf"(?<!\d/){YEAR}/{MONTH}/{DAY}(?!/\d)",
    rf"(?<!\d-){MONTH}-{DAY}-{YEAR}(?!-\d)",
    rf"(?<!\d-){UNAMBIGUOUS_DAY}-{MONTH}-{YEAR}(?!-\d)",
    rf"{MONTH_NAME}\.? {DAY},? {YEAR}",
    rf"{DAY}[ -]{MONTH_NAME}[.,]?[ -]{YEAR}",
)


@dataclass(frozen=True)
class PiiFormat:
    """The detection pattern and rewrite function for one format of a PII type."""

    kind: str
    pattern: re.Pattern
    rewrite: Callable[[re.Match, FeistelPermutation], str | None]


def luhn_remainder(number: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN without spaces, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _rewrite_email(match: re.Match, permutation: FeistelPermutation) -> str:
    """Permute the local part and domain separately, so addresses that share a domain still do."""
    local_part, domain, tld = match.groups()
    local_part = _permute_alphanumerics(local_part, permutation, "mailbox")
    return f"{local_part}@{_permute_alphanumerics(domain, permutation, 'domain')}{tld}"


def _rewrite_iban(match: re.Match, permutation: FeistelPermutation) -> str | None:
    iban = match[0].replace(" ", "")
    if len(iban) < 15 or not 2 <= int(iban[2:4]) <= 98 or iban_remainder(iban) != 1:
        return None
    country = iban[:2]
    account = _permute_alphanumerics(iban[4:], permutation, f"iban {iban[:2]}")
    check_digits = 98 - iban_remainder(f"{country}00{account}")
    return _fill_template(match[0], f"{country}{check_digits:02d}{account}", r"\w")


def _rewrite_card(match: re.Match, permutation: FeistelPermutation) -> str | None:
    """Permute a card number, preserving its first digit and Luhn remainder.

    16-digit numbers are rewritten even if invalid, since a mistyped one leaks most of the real one.
    """
    number = re.sub(r"\D", "", match[0])
    remainder = luhn_remainder(number)
    if len(number) != 16 and (remainder or number[0] not in CARD_NETWORK_PREFIXES):
        return None
    payload = number[0] + _permute_alphanumerics(
        number[1:-1], permutation, f"card {number[0]} {remainder}"
    )
    return _fill_template(
        match[0], f"{payload}{(remainder - luhn_remainder(payload + '0')) % 10}"
    )


def _rewrite_ipv4(match: re.Match, permutation: FeistelPermutation) -> str | None:
    octets = match[0].split(".")
    return _permute_numbers(
        match[0], [OCTET_RANGES[len(octet)] for octet in octets], permutation, "ipv4"
    )


def _rewrite_ipv6(match: re.Match, permutation: FeistelPermutation) -> str | None:
    """Preserve the first group and leading zeros, so compressed and full forms map consistently."""
    try:
        ipaddress.IPv6Address(match[0])
    except ValueError:
        return None
    prefix = match[0][:4]
    suffix = match[0][4:]
    significant_pattern = r"[^0:][^:]*"
    groups = re.findall(significant_pattern, suffix.lower())
    alphabets = [
        "abcdef" if char.isalpha() else digits if position else digits[1:]
        for group in groups
        for position, char in enumerate(group)
    ]
    permuted_chars = iter(permutation.fields("".join(groups), alphabets, "ipv6"))
    new_suffix = re.sub(
        significant_pattern,
        lambda group: _fill_template(group[0], permuted_chars, "."),
        suffix,
    )
    return prefix + "".join(_match_case(suffix, new_suffix)) if groups else None


def _rewrite_ssn(match: re.Match, permutation: FeistelPermutation) -> str | None:
    return _permute_numbers(match[0], SSN_FIELDS, permutation, "ssn")


def _rewrite_north_american_phone(
    match: re.Match, permutation: FeistelPermutation
) -> str:
    number = re.sub(r"\D", "", match[0])
    permuted_digits = permutation.fields(number[-10:], PHONE_FIELDS, "phone")
    return _fill_template(match[0], [*number[:-10], *permuted_digits])


def _rewrite_international_phone(
    match: re.Match, permutation: FeistelPermutation
) -> str:
    number = re.sub(r"\D", "", match[0])
    return _fill_template(
        match[0],
        number[:2] + _permute_alphanumerics(number[2:], permutation, f"+{number[:2]}"),
    )


def _rewrite_date(match: re.Match, permutation: FeistelPermutation) -> str | None:
    """Permute a date, cycle walking until the result fits the original format and field widths."""
    old_fields = match.groupdict()
    try:
        date_value = date(
            **{name: _parse_date_field(field) for name, field in old_fields.items()}
        )
    except ValueError:
        return None
    if not FIRST_DAY <= date_value <= LAST_DAY:
        return None
    while True:
        day_offset = permutation.number(
            (date_value - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1, "date"
        )
        date_value = FIRST_DAY + timedelta(day_offset)
        new_fields = [
            _format_date_field(old, getattr(date_value, name))
            for name, old in old_fields.items()
        ]
        if all(
            len(new) == len(old) for new, old in zip(new_fields, old_fields.values())
        ):
            formatted = _fill_template(match[0], "".join(new_fields), r"\w")
            if match.re.fullmatch(formatted):
                return formatted


def _parse_date_field(field: str) -> int:
    return int(field) if field.isdigit() else SHORT_MONTHS.index(field[:3]) + 1


def _format_date_field(original: str, value: int) -> str:
    """Format a date field like ``original``: zero-padded digits, or a short or full month name."""
    if original.isdigit():
        return f"{value:0{len(original)}d}"
    return (SHORT_MONTHS if original in SHORT_MONTHS else MONTHS)[value - 1]


def _permute_alphanumerics(
    text: str, permutation: FeistelPermutation, tweak: str
) -> str:
    """Map digits to digits and ASCII letters to same-case letters. Other characters are unchanged."""
    chars = re.findall("[A-Za-z0-9]", text)
    alphabets = [digits if char in digits else ascii_lowercase for char in chars]
    permuted_chars = permutation.fields(
        [char.lower() for char in chars], alphabets, tweak
    )
    return _fill_template(text, _match_case(chars, permuted_chars), "[A-Za-z0-9]")


def _match_case(old_chars: Iterable[str], new_chars: Iterable[str]) -> Iterable[str]:
    return (
        new.upper() if old.isupper() else new for old, new in zip(old_chars, new_chars)
    )


def _permute_numbers(
    text: str,
    valid_ranges: Sequence[Sequence[int]],
    permutation: FeistelPermutation,
    tweak: str,
) -> str | None:
    """Permute each run of digits within its valid range. Return None if any is out of range."""
    runs = re.findall(r"\d+", text)
    if any(int(run) not in valid_range for run, valid_range in zip(runs, valid_ranges)):
        return None
    permuted = permutation.fields([int(run) for run in runs], valid_ranges, tweak)
    return _fill_template(
        text, "".join(f"{value:0{len(run)}d}" for run, value in zip(runs, permuted))
    )


def _fill_template(
    template: str, chars: Iterable[str], slot_pattern: str = r"\d"
) -> str:
    """Replace each match of ``slot_pattern`` in ``template`` with the next character of ``chars``."""
    char_iter = iter(chars)
    return re.sub(slot_pattern, lambda _: next(char_iter), template)


def _build_iban_pattern() -> str:
    group = "(?: ?[A-Z0-9]{4})"
    country_patterns = [
        rf"(?:{codes})\d\d{group}{{{n // 4 - 1}}}"
        for n, codes in IBAN_COUNTRIES.items()
    ]
    return "|".join(
        [*country_patterns, rf"[A-Z][A-Z]\d\d{group}{{2,7}}(?: ?[A-Z0-9]{{1,3}})?"]
    )


def _build_number_format(
    kind: str, pattern: str, rewrite: Callable, lookahead: str = AFTER
) -> PiiFormat:
    return PiiFormat(
        kind, re.compile(f"{BEFORE}(?:{pattern}){lookahead}", re.ASCII), rewrite
    )


# Ordered by precedence: when matches overlap, the earlier format wins.
PII_FORMATS = (
    PiiFormat(
        "email",
        re.compile(
            r"(?<![\w.%+-])([\w.%+-]{1,256}+)@((?:[\w-]{1,63}\.){1,8})([A-Za-z]{2,24})"
        ),
        _rewrite_email,
    ),
    _build_number_format("iban", _build_iban_pattern(), _rewrite_iban),
    _build_number_format(
        "ipv6",
        r"(?i:(?:[23][0-9a-f]{3}|f[cd][0-9a-f]{2}|fe80)(?:::?[0-9a-f]{1,4}){1,7}+)",
        _rewrite_ipv6,
    ),
    _build_number_format("ipv4", r"\d{1,3}(?:\.\d{1,3}){3}", _rewrite_ipv4),
    _build_number_format("card", r"(?<!\+)\d{13,19}", _rewrite_card),
    _build_number_format(
        "card", r"[2-6]\d{3}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})", _rewrite_card
    ),
    _build_number_format("ssn", r"\d{3}-\d\d-\d{4}", _rewrite_ssn),
    _build_number_format(
        "date",
        r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)",
        _rewrite_date,
        r"(?!\d)",
    ),
    *(
        _build_number_format("date", pattern, _rewrite_date)
        for pattern in DATE_PATTERNS
    ),
    _build_number_format(
        "phone",
        r"\+1[ .-]?\(?[2-9]\d\d\)?[ .-]?\d{3}[ .-]?\d{4}"
        r"|(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])\d{3}[.-]\d{4}"
        r"|\([2-9]\d\d\) ?\d{3} \d{4}"
        r"|(?<!\d )(?<!\+)[2-9]\d\d \d{3} \d{4}(?! \d)",
        _rewrite_north_american_phone,
    ),
    _build_number_format(
        "phone", r"\+[1-9](?:[ ().-]{0,2}\d){7,14}", _rewrite_international_phone
    ),
)
