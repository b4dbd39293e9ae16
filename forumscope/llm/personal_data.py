"""Regex-based detection of PII and credentials in text, using built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names by script and gender. Names that are also common words are excluded.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        Alice Amelia Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Hannah
        Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Maria Marie Mary
        Monika Olivia Patricia Sarah Sophie Susan Ursula""".split(),
    (
        "latin",
        "male",
    ): """
        Andrew Antonio Carlos Charles Daniel David François George Hans Henry Jacques James Javier
        John José Joseph Juan Jürgen Klaus Louis Lukas Matthew Michael Miguel Oliver Paul Peter
        Pierre Richard Robert Stefan Thomas William Wolfgang""".split(),
    (
        "cyrillic",
        "female",
    ): """
        Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна""".split(),
    (
        "cyrillic",
        "male",
    ): """
        Александр Алексей Андрей Владимир Дмитрий Иван Михаил Павел Сергей""".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ειρήνη Ελένη Μαρία Σοφία".split(),
    ("greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}
# Honorifics that precede a name.
HONORIFICS = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()
)
# Config keys that hold credentials, and prefixes of well-known access key formats.
SECRET_KEYWORDS = "password passwd secret token api_key apikey access_key".split()
KEY_PREFIX = "AKIA|ASIA|gh[pousr]_|sk-|xox[abp]-"
# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    20: "AT|LU",
    21: "CH",
    22: "DE|GB|IE",
    24: "CZ|ES|SE",
    25: "PT",
    27: "FR|GR|IT",
    28: "PL",
}

# Digits and letters from the Latin, Greek and Cyrillic Unicode blocks.
_ALNUM_CHARS = r"0-9A-Za-zÀ-ӿ"
_START = f"(?<![{_ALNUM_CHARS}])"
_END = f"(?![{_ALNUM_CHARS}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX_GROUP = r"(?::\p{XDigit}{1,4}+)"
_IBAN = "|".join(
    rf"(?:{codes})\d\d(?: ?[A-Z\d]){{{n - 4}}}" for n, codes in IBAN_COUNTRIES.items()
)
# The first matching pattern determines the kind. All quantifiers are bounded, so scans are linear.
PATTERNS = {
    "email": rf"[{_ALNUM_CHARS}][{_ALNUM_CHARS}._%+-]{{0,63}}+"
    rf"@(?:[{_ALNUM_CHARS}-]{{1,63}}+\.){{1,8}}\p{{L}}{{2,24}}?",
    "ipv4": rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": rf"[23]\p{{XDigit}}{{3}}(?:{_HEX_GROUP}{{7}}|{_HEX_GROUP}{{1,5}}:{_HEX_GROUP}{{1,5}})",
    "mac": r"\p{XDigit}{2}(?:(?::\p{XDigit}{2}){5}|(?:-\p{XDigit}{2}){5})",
    "iban": rf"(?=[A-Z]{{2}}\d)(?:{_IBAN})",
    "card": r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+\d{1,3}(?:[ .-]?\d){7,12}",
}
DIGIT_KINDS = ("card", "ssn", "phone")
HEX_KINDS = ("ipv6", "mac")
CASE_INSENSITIVE_KINDS = (*HEX_KINDS, "email", "given_name", "family_name")

_NATIONAL_PHONE_DIGITS = 10
# Credentials can be any length. Their quantifiers consume all of _ALNUM_CHARS, so _END never
# forces backtracking over a long match.
_ACCESS_KEY = (
    rf"(?:{KEY_PREFIX})(?=[\w-]{{0,15}}[A-Z\d])[\w-]{{16}}[{_ALNUM_CHARS}_-]*+"
)
_SECRET_CHARS = rf"{_ALNUM_CHARS}_+/!@#$%^&*\-"
# Secrets may contain dots. In an unquoted value, an early dot indicates code like ``self.token``.
_SECRET_VALUE = (
    rf"""(?:(?<=["'])|(?=[{_SECRET_CHARS}]{{8}}))"""
    rf"[{_SECRET_CHARS}][{_SECRET_CHARS}.]{{6,}}[{_SECRET_CHARS}]"
)
_SECRET_ASSIGNMENT = rf"""(?i:{"|".join(SECRET_KEYWORDS)})["']?(?: ?= ?["']?|: ?["'])"""
_NAME_PART = (
    rf"(?=[{_ALNUM_CHARS}])\p{{Lu}}\p{{Ll}}{{1,30}}+(?:\p{{Lu}}\p{{Ll}}{{1,30}}+)?"
)
_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
_HONORIFIC = rf"(?:{'|'.join(HONORIFICS)})\.? "
_PERSON = (
    rf"(?=\p{{Lu}}\p{{Ll}}{{1,12}}+\.? \p{{Lu}})"
    rf"(?:(?:{_HONORIFIC}){{1,3}}|(?=(?:{'|'.join(_ALL_GIVEN_NAMES)}) {_NAME_PART}))"
    rf"({_NAME_PART}(?:[ -]{_NAME_PART}){{0,2}})"
)
_CONTEXT_INDEPENDENT_PATTERN = "|".join([*PATTERNS.values(), _ACCESS_KEY])


def may_contain_entities(text: Column) -> Column:
    """Check whether a text may contain an entity. This scan accounts for most of the runtime."""
    return text.rlike(
        f"{_START}(?:{_CONTEXT_INDEPENDENT_PATTERN}|{_SECRET_ASSIGNMENT}|{_PERSON})"
    )


def extract_name_parts(text: Column) -> Column:
    """Extract the words of names that start with a known given name or follow an honorific."""
    names = F.regexp_extract_all(text, F.lit(f"{_START}{_PERSON}{_END}"), 1)
    return F.array_distinct(
        F.flatten(F.transform(names, lambda name: F.split(name, "[ -]")))
    )


def build_mention_pattern(name_parts: Column) -> Column:
    """Build a regex for all entities in a text, including standalone and uppercase name parts."""
    name_variants = F.concat(
        F.lit([""]), name_parts, F.transform(name_parts, lambda part: F.upper(part))
    )
    name_pattern = F.array_join(name_variants, "|")
    secret_pattern = rf"""(?<=[="']|= )(?<={_SECRET_ASSIGNMENT}){_SECRET_VALUE}"""
    # Try assigned secrets first, since the access key pattern might match only a prefix of one.
    static_pattern = f"{_START}(?:" + "|".join(
        [*PATTERNS.values(), secret_pattern, _ACCESS_KEY]
    )
    return F.concat(F.lit(static_pattern), name_pattern, F.lit(f"){_END}"))


def classify_mention(mention: Column, name_parts: Column) -> Column:
    """Classify a mention as a :data:`PATTERNS` key, ``given_name``, ``family_name`` or ``secret``."""
    is_given_name = F.lower(mention).isin([name.lower() for name in _ALL_GIVEN_NAMES])
    is_name = F.exists(name_parts, lambda part: mention.isin(part, F.upper(part)))
    return F.coalesce(
        *(
            F.when(mention.rlike(f"^(?:{pattern})$"), kind)
            for kind, pattern in PATTERNS.items()
        ),
        F.when(~is_name, "secret")
        .when(is_given_name, "given_name")
        .otherwise("family_name"),
    )


def extract_digits(mention: Column) -> Column:
    return F.regexp_replace(mention, r"\D", "")


def canonicalize_mention(mention: Column, kind: Column) -> Column:
    """Normalize a mention's case and separators, and strip any phone country code.

    The compressed and expanded forms of an IPv6 address are treated as different entities.
    """
    national_number = extract_digits(F.regexp_replace(mention, r"^\+\d{1,3}(?=\D)", ""))
    return (
        F.when(kind == "phone", F.right(national_number, F.lit(_NATIONAL_PHONE_DIGITS)))
        .when(kind.isin(*DIGIT_KINDS), extract_digits(mention))
        .when(kind == "iban", F.translate(mention, " ", ""))
        .when(kind == "mac", F.translate(F.lower(mention), "-", ":"))
        .when(kind.isin(*CASE_INSENSITIVE_KINDS), F.lower(mention))
        .otherwise(mention)
    )
