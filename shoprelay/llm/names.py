"""Detect person names in text with Spark regular expressions.

A name starts with a title or a listed given name, followed by capitalised words, initials and
particles. Its words are then also matched wherever else they appear capitalised in the same text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import chain, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEMALE, MALE = "female", "male"
NameLists = Mapping[tuple[str, str], Sequence[str]]

# Common given names by script and gender, excluding those that are also ordinary words.
GIVEN_NAMES = {
    (
        "latin",
        FEMALE,
    ): """Alice Amanda Anna Barbara Camille Carmen Charlotte Claudia Elizabeth
        Emily Emma Gabriela Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía
        Margaret Maria María Marie Mary Monika Nathalie Olivia Patricia Sabine Sarah Sophie
        Susan""".split(),
    (
        "latin",
        MALE,
    ): """Alejandro Andrew Antonio Carlos Charles Christopher Daniel David François
        George Hans Jacques James Javier John José Joseph Juan Jürgen Klaus Luis Matthew Michael
        Miguel Pablo Paul Peter Philippe Pierre Richard Robert Stefan Steven Thomas William
        Wolfgang""".split(),
    (
        "cyrillic",
        FEMALE,
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана".split(),
    (
        "cyrillic",
        MALE,
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("greek", FEMALE): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία".split(),
    ("greek", MALE): "Γεώργιος Γιώργος Δημήτρης Ιωάννης Κώστας Νίκος".split(),
    ("arabic", FEMALE): "خديجة زينب عائشة فاطمة ليلى مريم".split(),
    ("arabic", MALE): "إبراهيم أحمد خالد محمد مصطفى يوسف".split(),
}
# Additional given names, used as surrogates for names that are not listed above.
FALLBACK_NAMES = {
    (
        "latin",
        FEMALE,
    ): """Agnes Beatrice Cecilia Clara Diana Edith Eleanor Fiona Greta Helen Ingrid
        Irene Judith Louise Lydia Martha Miriam Nora Pauline Rebecca Sylvia Teresa Vera""".split(),
    (
        "latin",
        MALE,
    ): """Albert Arthur Bernard Bruno Conrad Dennis Edgar Edward Felix Gilbert Henry
        Hugo Isaac Jonas Leonard Marcus Nathan Oliver Oscar Philip Samuel Simon Walter""".split(),
    (
        "cyrillic",
        FEMALE,
    ): "Валентина Галина Дарья Ксения Людмила Полина Татьяна Юлия".split(),
    ("cyrillic", MALE): "Борис Вадим Виктор Григорий Максим Николай Павел Юрий".split(),
    ("greek", FEMALE): "Αγγελική Αναστασία Ιωάννα Κατερίνα Σοφία Χριστίνα".split(),
    ("greek", MALE): "Ανδρέας Αντώνης Βασίλης Μιχάλης Πέτρος Στέφανος".split(),
    ("arabic", FEMALE): "رقية سارة سعاد سلمى سمية هند".split(),
    ("arabic", MALE): "إسماعيل بلال حمزة سليمان طارق عثمان".split(),
}
_TITLES = {
    FEMALE: "Frau Madame Miss Mlle Mme Mrs Ms Señora Sra".split(),
    MALE: "Herr Monsieur Mr Señor Sr".split(),
    None: "Dr Prof".split(),
}
_PARTICLES = (
    "al bin bint da de del della den der di do dos du el ibn la le ten ter van von zu"
)
# Stop words that often start a sentence and are rarely names.
_SENTENCE_STARTERS = """About After All An And Are As At Because Before But By Dans Des Diese Ein Eine Elle Es
    Et For From Her Here His How Ich If Il In Is It Its Les Los My Not Nous Of On Or Our Please
    She Sie Thank Thanks That The Their Then There These They This Those To Und Une Vous Was We What
    When Where Which While Who Why Wir With Yes You Your"""

_CASED_LETTER = r"[\p{Lu}\p{Ll}\p{M}]"
_CAPITALISED = rf"(?:\p{{Lu}}['’])?\p{{Lu}}{_CASED_LETTER}++"
_ARABIC = r"\p{IsArabic}{2,}+"
NAME_WORD_PATTERN = rf"(?<!{_CASED_LETTER})(?:{_CAPITALISED}|{_ARABIC})"


def extract_full_names(text: Column, given_names: NameLists) -> Column:
    """Extract the full names in a text, including their titles."""
    titles = list(chain(*_TITLES.values()))
    stop_word = rf"(?:{_build_alternation_pattern([*titles, *_SENTENCE_STARTERS.split()])})(?!\p{{L}})"
    particles = f"(?:(?:{'|'.join(_PARTICLES.split())})[ -])"
    initials = r"(?:\p{Lu}\. ?)"
    next_word = (
        f"(?:(?: {initials}{{0,3}}{particles}{{0,2}}|-)(?!{stop_word}){_CAPITALISED})"
    )
    # An uppercase title must end with a full stop, to avoid matching acronyms.
    title = rf"(?:{_build_alternation_pattern(titles)})(?:\.|(?<=\p{{Ll}}))"
    given_name = _build_alternation_pattern(chain(*given_names.values()))
    first_word = rf"(?=[\p{{Lu}}\p{{Lo}}])(?<!\p{{L}})(?:{title}|{given_name})"
    return F.regexp_extract_all(
        text, F.lit(f"{first_word}(?:{next_word}{{1,4}}| {_ARABIC})"), 0
    )


def explode_name_words(names: DataFrame, given_names: NameLists) -> DataFrame:
    """Explode each full `name` into one row per `word`, with `is_given` and `gender` columns.

    Titles are dropped, and every word except the surname counts as a given name. The gender comes
    from the title or the listed given name.
    """
    gender_markers = {gender: list(_TITLES[gender]) for gender in (FEMALE, MALE)}
    for (_, gender), name_list in given_names.items():
        gender_markers.get(gender, []).extend(name_list)
    prefix_template = (
        rf"^(?:(?:{_build_alternation_pattern(_TITLES[None])})\.? )?(?:%s)(?!\p{{L}})"
    )
    genders = [
        F.when(
            F.col("name").rlike(
                prefix_template % _build_alternation_pattern(gender_markers[g])
            ),
            g,
        )
        for g in gender_markers
    ]
    words, given_words = (
        F.regexp_extract_all("name", F.lit(NAME_WORD_PATTERN + lookahead), 0)
        for lookahead in ("", r"(?=\S* )")
    )
    return (
        names.withColumns({"gender": F.coalesce(*genders), "word": F.explode(words)})
        .filter(
            ~F.col("word").rlike(
                f"^(?:{_build_alternation_pattern(chain(*_TITLES.values()))})$"
            )
        )
        .withColumn("is_given", F.array_contains(given_words, F.col("word")))
        .drop("name")
    )


def infer_gender(name: Column) -> Column:
    """Infer the gender of a lowercase given name from its suffix."""
    return F.when(
        name.rlike("(?:[aаяαηήة]|ah|elle|ette|ie|ine|lyn)$"), FEMALE
    ).otherwise(MALE)


def _build_alternation_pattern(words: Iterable[str]) -> str:
    """Build a regex matching the words as given or in uppercase, grouped by first letter."""
    variants = sorted({variant for word in words for variant in (word, word.upper())})
    branches = (
        f"{re.escape(first_letter)}(?:{'|'.join(re.escape(word[1:]) for word in group)})"
        for first_letter, group in groupby(variants, lambda word: word[0])
    )
    return "|".join(branches) or "(?!)"
