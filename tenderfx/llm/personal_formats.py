"""Detection, validation and format-preserving permutation for each PII type.

Each handler takes the text matched by its pattern and returns a valid value in the same format, or
None if the match fails validation. Separators are excluded from the permutation, so a number maps
to the same pseudonym regardless of how it is formatted.
"""

import re
import unicodedata
from datetime import date
from functools import cache
from ipaddress import IPv6Address
from string import digits as DIGITS

from tenderfx.llm.feistel import Permutation

FIRST_DAY = date(1900, 1, 1).toordinal()
LAST_DAY = date(2099, 12, 31).toordinal()
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
# Days of the month whose ordinal suffix is not "th".
ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
# A hex digit is only replaced by another digit from the same alphabet.
HEX_ALPHABETS = "123456789", "abcdef", "ABCDEF"
# Valid IPv4 octet values, keyed by digit count.
OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers of a US Social Security number.
SOCIAL_SECURITY_PARTS = (
    [*range(1, 666), *range(667, 900)],
    range(1, 100),
    range(1, 10_000),
)

_SHORT_MONTHS = [name[:3] for name in MONTH_NAMES]
_MONTH = rf"(?:{'|'.join(MONTH_NAMES)}|(?:{'|'.join(_SHORT_MONTHS)})\.?)"
_DAY = r"\d\d?(?:st|nd|rd|th)?"
_DATE_PART = re.compile("[0-9]+[a-z]*|[A-Z][a-z]+")


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _fill_template(template: str, placeholder: str | re.Pattern, values) -> str:
    """Replace each match of ``placeholder`` in the template with the next value."""
    remaining = iter(values)
    return re.sub(placeholder, lambda _: next(remaining), template)


def _permute_digits(digits: str, permutation: Permutation, tweak: str) -> str:
    return "".join(permutation.symbols(digits, [DIGITS] * len(digits), tweak))


@cache
def _get_replacement_alphabet(character: str) -> str:
    """Return the characters with the same Unicode category in the same 128-code-point block.

    Non-alphanumeric characters map only to themselves.
    """
    if not character.isalnum():
        return character
    block_start = ord(character) & ~127
    category = unicodedata.category(character)
    block = map(chr, range(block_start, block_start + 128))
    return "".join(other for other in block if unicodedata.category(other) == category)


def _permute_characters(text: str, permutation: Permutation, tweak: str) -> str:
    return "".join(
        permutation.symbols(text, list(map(_get_replacement_alphabet, text)), tweak)
    )


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(payload))
    )
    return str(-sum(sum(divmod(value, 10)) for value in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - number % 97:02}"


def email(text: str, permutation: Permutation) -> str:
    """Permute an email address, preserving punctuation, letter case and the top-level domain."""
    body, _, tld = text.rpartition(".")
    return f"{_permute_characters(body, permutation, 'email')}.{tld}"


def iban(text: str, permutation: Permutation) -> str | None:
    """Permute an IBAN, preserving the country code and recomputing the check digits."""
    compact = text.replace(" ", "")
    country = compact[:2]
    check_digits = compact[2:4]
    account = compact[4:]
    if len(account) < 11 or check_digits != _iban_check_digits(country, account):
        return None
    account = _permute_characters(account, permutation, f"iban {country}")
    return _fill_template(
        text, r"\w", country + _iban_check_digits(country, account) + account
    )


def card(text: str, permutation: Permutation) -> str | None:
    """Permute a card number, preserving the leading industry digit and Luhn validity."""
    number = _extract_digits(text)
    if number[-1] != _luhn_check_digit(number[:-1]):
        return None
    payload = number[0] + _permute_digits(
        number[1:-1], permutation, f"card {number[0]}"
    )
    return _fill_template(text, "[0-9]", payload + _luhn_check_digit(payload))


def phone(text: str, permutation: Permutation) -> str | None:
    """Permute a phone number, preserving the North American 1 or else the first two digits."""
    number = _extract_digits(text)
    if not 8 <= len(number) <= 15:
        return None
    is_north_american = not text.startswith("+") or (
        number[0] == "1" and len(number) == 11
    )
    prefix = number[:-10] if is_north_american else number[:2]
    tweak = f"phone {'1' if is_north_american else prefix}"
    return _fill_template(
        text,
        "[0-9]",
        prefix + _permute_digits(number[len(prefix) :], permutation, tweak),
    )


def social_security(text: str, permutation: Permutation) -> str | None:
    """Permute an SSN, keeping the area, group and serial numbers within their valid ranges."""
    parts = list(map(int, text.split("-")))
    if any(
        part not in valid_values
        for part, valid_values in zip(parts, SOCIAL_SECURITY_PARTS)
    ):
        return None
    return "{:03}-{:02}-{:04}".format(
        *permutation.symbols(parts, SOCIAL_SECURITY_PARTS, "ssn")
    )


def ip_address(text: str, permutation: Permutation) -> str | None:
    """Permute an IPv4 address, preserving the digit count of each octet."""
    parts = text.split(".")
    octets = list(map(int, parts))
    ranges = [OCTETS[len(part)] for part in parts]
    if any(octet not in valid_range for octet, valid_range in zip(octets, ranges)):
        return None
    return ".".join(map(str, permutation.symbols(octets, ranges, "ip")))


def ipv6_address(text: str, permutation: Permutation) -> str | None:
    """Permute an IPv6 address, preserving the first group and all zeros.

    Because zeros are preserved, compressed and expanded forms map to the same address.
    """
    try:
        IPv6Address(text)
    except ValueError:
        return None
    first_group, _, rest = text.partition(":")
    digits = re.findall("[^0:]", rest)
    alphabets = [next(a for a in HEX_ALPHABETS if digit in a) for digit in digits]
    return f"{first_group}:{_fill_template(rest, '[^0:]', permutation.symbols(digits, alphabets, 'ipv6'))}"


def calendar_date(text: str, permutation: Permutation) -> str | None:
    """Permute a date within the years 1900 to 2099, preserving its format.

    Slash-separated dates are parsed month first where possible. Days 1-12 only map to days 1-12,
    so a pseudonym is always parsed with the same field order as the original.
    """
    parts = _DATE_PART.findall(text)
    values = [
        _SHORT_MONTHS.index(p[:3]) + 1 if p.isalpha() else int(_extract_digits(p))
        for p in parts
    ]
    if parts[0].isalpha() or ("/" in text and parts[1].isdigit() and values[0] <= 12):
        field_order = "month", "day", "year"
    elif len(_extract_digits(parts[0])) == 4:
        field_order = "year", "month", "day"
    else:
        field_order = "day", "month", "year"
    try:
        parsed_date = date(**dict(zip(field_order, values)))
    except ValueError:
        return None
    if not FIRST_DAY <= parsed_date.toordinal() <= LAST_DAY:
        return None

    def preserves_field_order(day_offset: int) -> bool:
        return (date.fromordinal(FIRST_DAY + day_offset).day <= 12) == (
            parsed_date.day <= 12
        )

    n_days = LAST_DAY - FIRST_DAY + 1
    day_offset = permutation.number(
        parsed_date.toordinal() - FIRST_DAY, n_days, "date", preserves_field_order
    )
    return _format_date_like(
        text, field_order, date.fromordinal(FIRST_DAY + day_offset)
    )


def _format_date_like(
    template: str, field_order: tuple[str, ...], new_date: date
) -> str:
    """Format a date with the template's separators, zero padding, ordinal and month name style."""
    parts = _DATE_PART.findall(template)
    has_leading_zero = any(part.startswith("0") for part in parts)
    is_padded = min(map(len, parts)) > 1 and (has_leading_zero or " " not in template)

    def format_field(field: str, part: str) -> str:
        if part.isdigit():
            return f"{getattr(new_date, field):0{2 if is_padded else 1}}"
        if not part.isalpha():
            return f"{new_date.day}{ORDINAL_SUFFIXES.get(new_date.day, 'th')}"
        # Treat "May" as an abbreviation when it is followed by a period, hyphen or slash.
        is_full_name = part in MONTH_NAMES and not re.search("May[./-]", template)
        return (MONTH_NAMES if is_full_name else _SHORT_MONTHS)[new_date.month - 1]

    return _fill_template(template, _DATE_PART, map(format_field, field_order, parts))


def _build_number_pattern(
    *patterns: str, joiners: str = ".-", not_before: str = r"\w"
) -> str:
    """Build a regex that matches any of the patterns, except inside a word or a longer number.

    PII types that can appear in hyphenated ranges omit the hyphen from ``joiners``.
    """
    alternation = f"(?a:{'|'.join(patterns)})"
    return (
        rf"(?<!\w)(?<![0-9][{joiners}]){alternation}(?!{not_before}|[{joiners}][0-9])"
    )


# Order matters: if several PII types match at the same position, the first valid one is used.
PII_FORMATS = {
    "email": (
        r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,6}[^\W\d_]{2,24}",
        email,
    ),
    "iban": (
        _build_number_pattern(r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?"),
        iban,
    ),
    "phone": (
        _build_number_pattern(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
            r"\+[1-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ -]?\d){6,12}",
        ),
        phone,
    ),
    "card": (
        _build_number_pattern(
            r"\d{13,19}", r"\d{4}(?:[ -]\d{4}){3}", r"\d{4}[ -]\d{6}[ -]\d{4,5}"
        ),
        card,
    ),
    "ssn": (_build_number_pattern(r"\d{3}-\d\d-\d{4}"), social_security),
    "ip": (_build_number_pattern(r"\d{1,3}(?:\.\d{1,3}){3}", joiners="."), ip_address),
    "ipv6": (
        _build_number_pattern(
            r"(?i:[23][\da-f]{3}:[\da-f]{1,4}(?:::?[\da-f]{1,4}){1,6})", joiners="."
        ),
        ipv6_address,
    ),
    "date": (
        _build_number_pattern(
            r"\d{4}[-/]\d\d?[-/]\d\d?",
            r"\d{4}\.\d\d\.\d\d",
            r"\d\d?[-/.]\d\d?[-/.]\d{4}",
            rf"\d\d?[-/]{_MONTH}[-/]\d{{4}}",
            rf"{_DAY} (?:of )?{_MONTH},? \d{{4}}",
            rf"{_MONTH} {_DAY},? \d{{4}}",
            joiners=".",
            not_before="[0-9]",
        ),
        calendar_date,
    ),
}
