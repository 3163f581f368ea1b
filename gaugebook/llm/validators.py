"""Column expressions that validate matched identifiers using checksums and range checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    forall,
    left,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    substr,
    transform,
    when,
)

# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

IBAN_PATTERN = "(?:{})".format(
    "|".join(
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    )
)


def extract_digits(match: Column) -> Column:
    """Remove all non-digit characters from ``match``."""
    return regexp_replace(match, "[^0-9]", "")


def is_ipv4(match: Column) -> Column:
    """Check that no octet of a dotted-decimal address exceeds 255."""
    return forall(split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def is_card_number(match: Column) -> Column:
    """Check that ``match`` has 12 to 19 digits and a valid Luhn checksum."""

    def luhn_value(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 0, digit).when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        )

    digits = extract_digits(match)
    total = _array_sum(transform(_digit_values(reverse(digits)), luhn_value))
    return when(F.length(digits).between(12, 19), total % 10 == 0).otherwise(False)


def passes_mod_97(match: Column) -> Column:
    """Check an IBAN's ISO 7064 mod-97 checksum.

    The first four characters are moved to the end, and A-Z map to 10-35.
    """

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    compact = replace(match, lit(" "))
    rotated = concat(substr(compact, lit(5)), left(compact, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def is_routing_number(match: Column) -> Column:
    """Check a US bank routing number's 3-7-1 weighted checksum, rejecting all zeros."""
    weights = lit([3, 7, 1])
    total = _array_sum(
        transform(_digit_values(match), lambda digit, i: digit * weights[i % 3])
    )
    return (total % 10 == 0) & (match != "000000000")


def is_social_security_number(match: Column) -> Column:
    """Check that an SSN's area, group and serial numbers are within the issued ranges."""
    return ~match.rlike("^(?:000|666|9)|-00-|-0000$")


def _digit_values(digits: Column) -> Column:
    return split(digits, "").cast("array<int>")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0), lambda acc, x: acc + x)
