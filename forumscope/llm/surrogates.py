"""Generate keyed, format-preserving surrogates for personal data as built-in Spark expressions."""

from __future__ import annotations

import hmac

from pyspark.sql import Column
from pyspark.sql import functions as F

from forumscope.functions.binding import bind
from forumscope.llm.personal_data import (
    CASE_INSENSITIVE_KINDS,
    DIGIT_KINDS,
    GIVEN_NAMES,
    HEX_KINDS,
    KEY_PREFIX,
    extract_digits,
)

# Number of attempts that preserve the exact format. Later attempts generate longer candidates, in
# case the format's value space is exhausted.
FORMAT_PRESERVING_ATTEMPTS = 9

# Maps each character pattern to its replacement alphabet: digits, then the vowels and the
# consonants of each script.
_ALPHABETS = {
    r"\d": "0123456789",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрст",
    "[αάεέηήιίοόυύωώ]": "αεηιο",
    r"\p{IsGreek}": "βγδκλμνπρστφχ",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    r"\p{L}": "bcdfghjklmnprstvwz",
}
_HEX_LETTERS = "abcdef"
# Suffixes that indicate gender in Slavic, Greek and Romance names.
_GENDERED_SUFFIXES = """ова ева ина ская ов ев ин ский ova eva ov ev ska ski
    ου ος ης ας η а я α a o""".split()


def build_given_name_mapping(key: str) -> dict[str, str]:
    """Map each known given name to another of the same script and gender, in lower case.

    The key defines a cyclic permutation of each list, so the mapping is one-to-one and no name maps
    to itself.
    """
    mapping = {}
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            (name.lower() for name in names),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        mapping.update(zip(cycle, cycle[1:] + cycle[:1]))
    return mapping


def _hash_to_index(digest: Column, position: Column, n_choices: Column) -> Column:
    return F.pmod(F.xxhash64(digest, position), n_choices).cast("int")


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("."), 0)


def _match_case(original: Column, character: Column) -> Column:
    return F.when(original != F.lower(original), F.upper(character)).otherwise(
        character
    )


def _randomize_characters(template: Column, digest: Column, is_hex: Column) -> Column:
    """Replace each digit and letter with one of the same character class, script and case."""

    def replace_character(original: Column, position: Column) -> Column:
        alphabet = F.when(is_hex & original.rlike("[a-fA-F]"), _HEX_LETTERS)
        for pattern, letters in _ALPHABETS.items():
            alphabet = alphabet.when(original.rlike(f"(?iu){pattern}"), letters)
        sampled = bind(
            alphabet,
            lambda a: F.substring(
                a, 1 + _hash_to_index(digest, position, F.length(a)), 1
            ),
        )
        return bind(
            F.coalesce(sampled, original), lambda char: _match_case(original, char)
        )

    return F.array_join(F.transform(_split_characters(template), replace_character), "")


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 1, doubled).otherwise(digit).try_cast("int")

    weighted_digits = F.transform(_split_characters(F.reverse(digits)), weight_digit)
    return F.aggregate(weighted_digits, F.lit(0), lambda acc, term: acc + term)


def _with_luhn_check_digit(number: Column, original: Column) -> Column:
    """Set the last digit so ``number`` passes the Luhn check if and only if ``original`` does."""
    payload = F.left(number, F.length(number) - 1)
    check_digit = F.pmod(
        _luhn_sum(original) - _luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)
    )
    return F.concat(payload, check_digit.cast("string"))


def _iban_remainder(iban: Column) -> Column:
    """Return the ISO 13616 mod-97 remainder, which is 1 for a valid IBAN."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(char, 36, 10)).try_cast("int")
            % 97
        )

    rotated = F.concat(F.substr(iban, F.lit(5)), F.substring(iban, 1, 4))
    return F.aggregate(_split_characters(rotated), F.lit(0), update_remainder)


def _with_iban_check_digits(iban: Column, original: Column) -> Column:
    """Set the check digits (02 to 98) so ``iban`` is valid if and only if ``original`` is."""
    delta = _iban_remainder(original) - _iban_remainder(F.overlay(iban, F.lit("02"), 3))
    return F.overlay(
        iban, F.lpad((2 + F.pmod(delta, F.lit(97))).cast("string"), 2, "0"), 3
    )


def _generate_ipv4_surrogate(
    value: Column, digest: Column, preserve_format: Column
) -> Column:
    def replace_octet(octet: Column, position: Column) -> Column:
        width = F.when(preserve_format, F.length(octet)).otherwise(0)
        min_value = F.get(F.lit([0, 1, 10, 100]), width)
        n_choices = F.get(F.lit([256, 9, 90, 155]), width)
        return (min_value + _hash_to_index(digest, position, n_choices)).cast("string")

    return F.array_join(F.transform(F.split(value, r"\."), replace_octet), ".")


def generate_candidate(
    kind: Column, value: Column, attempt: Column, key: str
) -> Column:
    """Generate a candidate surrogate for a canonical value, determined only by the arguments.

    Preserves a card number's first digit, an IBAN's country code, an IPv6 address's first group, an
    access key's prefix, an email address's top-level domain and a family name's gendered suffix.
    """
    inner_digest = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, value, attempt), 256)
    suffix_pattern = "|".join(_GENDERED_SUFFIXES)
    affix_pattern = (
        F.when(kind == "card", "^(.)(.*)()$")
        .when(kind.isin("iban", "ipv6"), "^(.{4})(.*)()$")
        .when(kind == "secret", f"^({KEY_PREFIX}|)(.*)()$")
        .when(kind == "email", r"^()(.*)(\..*)$")
        .when(kind == "family_name", f"^()(.{{2,}}?)({suffix_pattern}|)$")
        .otherwise("^()(.*)()$")
    )
    prefix, body, suffix = (
        F.get(F.regexp_extract_all(value, affix_pattern, i), 0) for i in (1, 2, 3)
    )
    pad_char = F.coalesce(F.regexp_substr(body, F.lit(r"[\p{L}\d]")), F.lit("0"))
    template = F.concat(
        F.repeat(pad_char, attempt - FORMAT_PRESERVING_ATTEMPTS + 1), body
    )
    is_hex = kind.isin(*HEX_KINDS) | (
        (kind == "secret") & value.rlike(r"^\p{XDigit}+$")
    )

    def with_check_digits(candidate: Column) -> Column:
        card = _with_luhn_check_digit(candidate, value)
        iban = _with_iban_check_digits(candidate, value)
        return (
            F.when(kind == "card", card).when(kind == "iban", iban).otherwise(candidate)
        )

    def generate(digest: Column) -> Column:
        ipv4 = _generate_ipv4_surrogate(
            value, digest, attempt < FORMAT_PRESERVING_ATTEMPTS
        )
        generic = bind(
            F.concat(prefix, _randomize_characters(template, digest, is_hex), suffix),
            with_check_digits,
        )
        return F.when(kind == "ipv4", ipv4).otherwise(generic)

    return bind(F.sha2(F.concat(F.lit(key), inner_digest), 256), generate)


def apply_mention_format(
    mention: Column, kind: Column, value: Column, surrogate: Column
) -> Column:
    """Format ``surrogate`` with the case, separators and country code of ``mention``."""
    digits = extract_digits(mention)
    new_digits = F.concat(F.left(digits, F.length(digits) - F.length(value)), surrogate)
    formatted_digits = interleave(
        F.split(mention, r"\d"), _split_characters(new_digits)
    )
    cased = F.array_join(
        F.zip_with(
            _split_characters(mention), _split_characters(surrogate), _match_case
        ),
        "",
    )
    return (
        F.when(kind.isin(*DIGIT_KINDS), formatted_digits)
        .when(
            kind == "iban",
            interleave(F.split(mention, r"\S"), _split_characters(surrogate)),
        )
        .when(kind == "mac", F.replace(cased, F.lit(":"), F.substring(mention, 3, 1)))
        .when(kind.isin(*CASE_INSENSITIVE_KINDS), cased)
        .otherwise(surrogate)
    )


def interleave(segments: Column, replacements: Column) -> Column:
    """Concatenate alternating elements of two string arrays, starting with ``segments``."""
    return F.array_join(
        F.zip_with(segments, replacements, lambda a, b: F.concat_ws("", a, b)), ""
    )
