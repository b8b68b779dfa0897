"""Generate format-preserving surrogate values, derived deterministically from a secret key."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprelay.llm.entities import HAN_SURNAMES, get_entity_type_field
from shoprelay.llm.frames import split_code_points, bind_once
from shoprelay.llm.names import FALLBACK_NAMES

# Replacement alphabets by character class. The first match wins; unmatched characters are kept.
_ALPHABETS = {
    r"\d": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхш",
    "[αάεέηήιίοόυύωώ]": "αεηιοω",
    r"\p{IsGreek}": "βγδθκλμνπρτφχ",
    r"\p{IsArabic}": "بتجحدرزسشصطعفقكلمنهوي",
    r"\p{IsHan}": HAN_SURNAMES,
    r"\p{L}": "bcdfghjklmnprstvwz",
}
# From this attempt on, the format is widened because it may have too few values for all entities.
_STRICT_ATTEMPTS = 6


def hmac_sha256(secret: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of the message."""
    padded_key = (
        secret if len(secret) <= 64 else hashlib.sha256(secret).digest()
    ).ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_digest = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, inner_digest), 256)


def draw(entities: DataFrame, secret: bytes, attempt: int) -> DataFrame:
    """Add a `surrogate` to each (`kind`, `value`, `gender`) row, using a new seed per attempt.

    A value with a gender is a given name and is replaced with a real name, or with a hyphenated
    one once those are exhausted. The seed excludes the kind's prefix (`head`) and suffix (`tail`),
    so the surrogate is consistent for a phone number with or without its country code, and across
    the gendered forms of a surname.
    """
    kind, value = F.col("kind"), F.col("value")
    parts_pattern = F.format_string(
        "(?s)^(%s|)(.+?)(%s|)$",
        get_entity_type_field(kind, "head"),
        get_entity_type_field(kind, "tail"),
    )
    parsed_df = entities.withColumn("parts", parts_pattern).selectExpr(
        "kind",
        "value",
        "gender",
        "regexp_extract(value, parts, 1) AS head",
        "regexp_extract(value, parts, 2) AS body",
        "regexp_extract(value, parts, 3) AS tail",
    )
    seeded_df = parsed_df.withColumns(
        {
            "seed": hmac_sha256(secret, F.concat_ws(" ", kind, F.lit(attempt), "body")),
            "real_names": _get_candidate_names(value),
            "is_hex": kind.isin("secret", "ipv6")
            & F.col("body").rlike("^[0-9a-f:-]+$"),
        }
    )
    n_extra_chars = max(attempt - _STRICT_ATTEMPTS + 1, 0)
    body_chars = split_code_points(
        F.concat("body", F.repeat(F.right("body", F.lit(1)), n_extra_chars))
    )
    substituted = F.concat(
        "head", F.array_join(F.transform(body_chars, _substitute_char), ""), "tail"
    )
    surrogate = (
        F.when(
            kind == "ipv4", _build_surrogate_ip(value, keeps_widths=not n_extra_chars)
        )
        .when(F.isnotnull("real_names"), _build_hyphenated_name(max(attempt - 1, 1)))
        .when(kind == "card", _with_luhn_check_digit(F.col("drawn")))
        .when(kind == "iban", _with_iban_check_digits(F.col("drawn")))
        .otherwise(F.col("drawn"))
    )
    return seeded_df.withColumn("drawn", substituted).select(
        *entities.columns, surrogate.alias("surrogate")
    )


def _get_candidate_names(value: Column) -> Column:
    """Return the fallback names for the value's script and gender, or null if there are none."""
    name_lists = []
    for (script, gender), names in FALLBACK_NAMES.items():
        is_match = (F.col("gender") == gender) & value.rlike(rf"^\p{{Is{script}}}")
        name_lists.append(
            F.when(is_match, F.split(F.lit(" ".join(names).lower()), " "))
        )
    return F.coalesce(*name_lists)


def _build_hyphenated_name(n_parts: int) -> Column:
    indices = (
        _seeded_random_int(F.size("real_names"), F.lit(i)) for i in range(n_parts)
    )
    return F.concat_ws("-", *[F.get("real_names", index) for index in indices])


def _seeded_random_int(upper_bound: Column, position: Column) -> Column:
    return F.pmod(F.xxhash64("seed", position), upper_bound).cast("int")


def _substitute_char(char: Column, position: Column) -> Column:
    cases = [
        F.when(char.rlike(pattern), letters) for pattern, letters in _ALPHABETS.items()
    ]
    alphabet = F.coalesce(
        F.when(F.col("is_hex") & char.rlike("[a-f]"), "abcdef"), *cases, char
    )
    return bind_once(
        alphabet,
        lambda chars: chars.substr(
            _seeded_random_int(F.length(chars), position) + 1, F.lit(1)
        ),
    )


def _build_surrogate_ip(value: Column, keeps_widths: bool) -> Column:
    def substitute_octet(octet: Column, position: Column) -> Column:
        width = F.length(octet) if keeps_widths else F.lit(0)
        min_value = F.lit([1, 1, 10, 100])[width]
        n_values = F.lit([254, 9, 90, 155])[width]
        return (min_value + _seeded_random_int(n_values, position)).cast("string")

    return F.array_join(F.transform(F.split(value, r"\."), substitute_octet), ".")


def _with_luhn_check_digit(number: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.try_cast("int") * (2 - position % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    payload = F.left(number, F.length(number) - 1)
    terms = F.transform(F.reverse(split_code_points(payload)), luhn_term)
    total = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
    return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))


def _with_iban_check_digits(iban: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        char_value = F.conv(char, 36, 10).try_cast("int")
        return (remainder * F.when(char_value > 9, 100).otherwise(10) + char_value) % 97

    country = F.left(iban, F.lit(2))
    account = F.substr(iban, F.lit(5))
    remainder = F.aggregate(
        split_code_points(F.concat(account, country, F.lit("00"))),
        F.lit(0),
        update_mod97,
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)
