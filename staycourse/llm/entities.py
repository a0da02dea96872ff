"""Regex patterns, given names and alphabets for detecting and replacing PII."""

from __future__ import annotations

import re
from collections.abc import Iterable

# Common given names, keyed by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Amelia Anna Camille Carmen Charlotte Chloé Claire Elena Elizabeth
        Emily Emma Fatima Hannah Isabel Jane Jennifer Julia Laura Linda Lucía Maria Marie Mary
        Monika Olivia Patricia Priya Sabine Sarah Sophie Susan Ursula""".split(),
    (
        "latin",
        "male",
    ): """Ahmed Antonio Carlos Charles Daniel David Diego François George Hans Henry
        Jacques James Javier John José Joseph Juan Jürgen Klaus Louis Lukas Michael Miguel Oliver
        Paul Peter Pierre Richard Robert Stefan Thomas William""".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Андрей Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("greek", "female"): "Αγγελική Γεωργία Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}

TITLES = (
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
)

# Name suffixes that indicate gender. Surrogates preserve them.
GENDERED_SUFFIX_PATTERN = (
    "(?:[оеё]ва?|ина?|ский|ская|ος|ου|ης|ας|ová|sk[ai]|dóttir|sson|[aаяαη])$"
)

# A character in one of these classes is replaced with a character from the same class.
DIGITS = "0123456789"
HEX_LETTERS = "abcdef"
CONSONANTS = "bcdfghjklmnpqrstvwxyz"
LETTER_CLASSES = (
    "aeiou",
    CONSONANTS,
    "àáâäèéêëíîïóôöùúûü",
    "аеёиоуыэюя",
    "бвгджзйклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
    "ς",
)

# Fallback for other letters: inclusive Unicode ranges of lower-case or caseless letters.
SCRIPT_RANGES = {
    "greek": "αώ",
    "cyrillic": "аџ",
    "armenian": "աֆ",
    "hebrew": "\N{HEBREW LETTER ALEF}\N{HEBREW LETTER TAV}",
    "arabic, first half": "\N{ARABIC LETTER HAMZA}\N{ARABIC LETTER GHAIN}",
    "arabic, second half": "\N{ARABIC LETTER FEH}\N{ARABIC LETTER YEH}",
    "devanagari vowels": "अऔ",
    "devanagari consonants": "कह",
    "thai": "กฮ",
    "georgian": "აჰ",
    "hiragana": "ぁゖ",
    "katakana": "ァヺ",
    "han": "一龥",
    "hangul": "가힣",
}

# Access token prefixes of widely used services. Surrogates preserve the prefix.
TOKEN_PREFIX_PATTERN = "(?:AIza|AKIA|gh[oprsu]_|glpat-|sk-|sk_live_|xox[abp]-)"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "(?::[0-9a-fA-F]{1,4}+)"

# Patterns by identifier type. If several match, the first takes precedence.
IDENTIFIER_PATTERNS = {
    "email": r"[\w\p{L}][\w\p{L}\p{M}.%+-]{0,127}+@(?:[\w\p{L}-]{1,63}\.){1,8}\p{L}{2,24}",
    "secret": r"[0-9a-fA-F]{32,128}+",
    "token": rf"{TOKEN_PREFIX_PATTERN}(?=[a-z_-]{{0,254}}+[A-Z\d])[\w-]{{16,255}}+",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?",
    "card": r"\d{16}|[2-6]\d{12,18}|\d{4}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{5}",
    "social_security": r"\d{3}-\d{2}-\d{4}",
    "ip": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": rf"[23][0-9a-fA-F]{{3}}(?:{_HEXTET}{{7}}|{_HEXTET}{{1,5}}:{_HEXTET}{{1,5}})",
    "phone": r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}|\+[2-9](?:[ ()-]{0,2}\d){7,14}",
}

WORD_START = r"(?<![\w\p{L}])"
WORD_END = r"(?![\w\p{L}])"
CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}{1,30}+(?:\p{Lu}\p{Ll}{1,30}+)?"


def build_person_pattern(given_names: Iterable[str]) -> str:
    """Build a regex for a known given name plus a family name, or for any name after a title.

    The title is not included in the match.
    """
    after_title = rf"(?<=\b(?:{'|'.join(TITLES)})\.? )"
    given_name = "|".join(map(re.escape, given_names)) or "(?!)"
    name = rf"{CAPITALISED_WORD_PATTERN}(?:[ -]{CAPITALISED_WORD_PATTERN})?"
    return (
        rf"(?=\p{{Lu}}){WORD_START}(?:(?:{given_name}) |{after_title}){name}{WORD_END}"
    )
