"""Spark regex patterns for detecting personally identifiable information (PII) in text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoprelay.llm.names import NAME_WORD_PATTERN

_NO_ALNUM_BEFORE = "(?<![A-Za-z0-9])"
_NO_LETTER_AFTER = r"(?![A-Za-z0-9])"
_NO_DIGIT_AFTER = r"(?!\.?\d)"
_MAILBOX = r"[\p{Lu}\p{Ll}\p{M}\d._%+-]"
_HOST = r"[\p{Lu}\p{Ll}\d-]++"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_SECRET_NAME = r"""(?i:api[_-]?key|passw(?:or)?d|secret(?:_key)?|token)["']?"""
_SECRET_LABEL = rf"""{_SECRET_NAME} *+[:=] *+["']?"""
# A value is either a whole quoted string or the text up to the next space, excluding trailing
# punctuation. It must contain a digit or a symbol to avoid matching ordinary words.
_SECRET_VALUE = (
    r"""(?<=["'])(?=[^"'\r\n]*?[\d!#$%&*@^~])[^"'\r\n]{6,}+(?=["'])"""
    r"""|(?=[^\s"']*?(?:[\d#$%&*@^~]|!\S))[^\s"']{5,}[^\s"'.,;:)\]}]"""
)
_HAN_TITLE = "(?:先生|女士|小姐)"
HAN_SURNAMES = "王李张刘陈杨黄赵吴周徐孙朱胡郭何林罗郑梁"


@dataclass(frozen=True)
class EntityType:
    """The pattern and normalisation rules for one type of PII entity.

    Mentions refer to the same entity if they are equal ignoring case and `separators`. The `head`
    (prefix) and `tail` (suffix) of the normalised value describe the type rather than the person,
    and are preserved.
    """

    pattern: str
    separators: str = ""
    head: str = ""
    tail: str = ""


ENTITY_TYPES = {
    "email": EntityType(
        rf"(?<!{_MAILBOX}){_MAILBOX}++@{_HOST}(?:\.{_HOST}){{1,8}}", tail=r"\.[^.]+"
    ),
    "secret": EntityType(
        rf"AKIA[A-Z0-9]{{16}}{_NO_LETTER_AFTER}|(?:gh[opsru]_|sk-|xox[abp]-)[\w-]{{20,}}+",
        head="akia|gh._|sk-|xox.-",
    ),
    "iban": EntityType(
        rf"[A-Z]{{2}}\d\d(?: ?[A-Z0-9]{{4}}){{3,7}}(?: ?\d{{1,3}})?{_NO_LETTER_AFTER}",
        " ",
        "....",
    ),
    "card": EntityType(
        r"(?<!\d\.)(?:\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})"
        + _NO_LETTER_AFTER,
        separators=" -",
        head=".",
    ),
    "ipv4": EntityType(rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}{_NO_DIGIT_AFTER}"),
    "ipv6": EntityType(
        f"(?:(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}})"
        + _NO_LETTER_AFTER
    ),
    "national_id": EntityType(r"\d{3}-\d\d-\d{4}(?!\d)"),
    "phone": EntityType(
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\d)"
        r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){7,12}" + _NO_DIGIT_AFTER,
        separators=" .-()",
        head=r"\+(?:[17]|\d\d)",
    ),
    "han_name": EntityType(
        rf"[{HAN_SURNAMES}]\p{{IsHan}}{{0,2}}{_HAN_TITLE}", tail=_HAN_TITLE
    ),
}
# Every mention of the `ENTITY_TYPES` must contain a match for its type's prefilter, and each such
# match must begin with a `_PREFILTER_START` character. These are rare in prose, so the prefilters
# are much faster to search for than the full patterns.
_PREFILTER_PATTERNS = {
    "email": rf"@{_HOST}\.",
    "secret": r"AKIA|[_-][\w-]{20}",
    "iban": r"\d\d(?: ?[A-Z0-9]{4}){3}",
    "card": r"\d{4}[ -]?\d{4}",
    "ipv4": r"\d(?:\.\d{1,3}){3}",
    "ipv6": f":{_HEXTET}:",
    "national_id": r"-\d\d-\d{4}",
    "phone": r"\d{3}[ .-]\d{4}|\+\d",
    "han_name": _HAN_TITLE,
}
# Lookbehinds must have bounded length, so four spaces match regardless of the preceding label.
_LABEL_PREFILTER = f"(?=[:=])(?<={_SECRET_NAME} {{0,3}}| {{4}})"
_PREFILTER_START = "[0123456789@:=+_A先女小-]"
# A single word of a person's name. `tail` matches gendered surname suffixes.
NAME_ENTITY_TYPE = EntityType(
    NAME_WORD_PATTERN,
    tail="ова|ева|ина|ская|ов|ев|ин|ский|ος|ου|ης|ová|ova|eva|ov|ev|ska|ski|dóttir|son",
)


def extract_labelled_secrets(text: Column) -> Column:
    """Extract the full values labelled as a password, token or key in the text."""
    pattern = f"(?=[APSTapst]){_NO_ALNUM_BEFORE}{_SECRET_LABEL}({_SECRET_VALUE})"
    return F.regexp_extract_all(text, F.lit(pattern), 1)


def may_have_mentions(text: Column, names: Column) -> Column:
    """Prefilter for `build_mention_pattern`, with false positives but no false negatives or nulls."""
    prefilters = "|".join(_PREFILTER_PATTERNS[type_name] for type_name in ENTITY_TYPES)
    matches_prefilter = text.rlike(
        f"(?={_PREFILTER_START})(?:{prefilters}|{_LABEL_PREFILTER})"
    )
    return F.coalesce(matches_prefilter | (F.size(names) > 0), F.lit(False))


def build_mention_pattern(secrets: Column, names: Column) -> Column:
    """Build the regex for candidate mentions in a text with the given secrets and names.

    It matches any occurrence of those secrets, any of the `ENTITY_TYPES`, and, if `names` is not
    empty, every capitalised word. A later join decides which words are names, keeping time linear.
    """
    sorted_secrets = F.array_join(
        F.sort_array(F.array_distinct(secrets), asc=False), "\n"
    )
    secrets_pattern = F.translate(
        F.regexp_replace(sorted_secrets, r"\p{Punct}", r"\\$0"), "\n", "|"
    )
    entity_pattern = F.lit(
        "|".join(entity_type.pattern for entity_type in ENTITY_TYPES.values())
    )
    combined_pattern = F.concat_ws(
        "|", F.nullif(secrets_pattern, F.lit("")), entity_pattern
    )
    name_pattern = F.when(F.size(names) > 0, f"|{NAME_WORD_PATTERN}")
    return F.concat_ws(
        "", F.lit(f"{_NO_ALNUM_BEFORE}(?:"), combined_pattern, F.lit(")"), name_pattern
    )


def classify_mention(mention: Column) -> Column:
    """Return the mention's entity type name. One that matches no pattern is a labelled secret."""
    entity_types = ENTITY_TYPES | {"name": NAME_ENTITY_TYPE}
    matches = [
        F.when(mention.rlike(f"^(?:{entity_type.pattern})$"), name)
        for name, entity_type in entity_types.items()
    ]
    return F.coalesce(*matches, F.lit("secret"))


def get_entity_type_field(type_name: Column, field_name: str) -> Column:
    """Look up a field of the `EntityType` identified by the `type_name` column."""
    entity_types = ENTITY_TYPES | {"name": NAME_ENTITY_TYPE}
    values = [getattr(entity_type, field_name) for entity_type in entity_types.values()]
    return F.map_from_arrays(F.lit(list(entity_types)), F.lit(values))[type_name]
