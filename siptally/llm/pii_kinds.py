"""PII entity definitions: detection patterns, name lists and surrogate alphabets."""

import string
from collections.abc import Iterable
from dataclasses import dataclass

WORD_START = r"(?<![\p{L}\p{N}_])"
WORD_END = r"(?![\p{L}\p{N}])"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_KEY_PREFIX = r"AKIA|ASIA|AIza|gh[pousr]_|sk-|[sr]k_(?:live|test)_|xox[abps]-"
_WEB_TOKEN = r"eyJ[\w-]{8,2048}+\.[\w-]{8,}+\.[\w-]++"
_COMPACT_MENTION_SQL = r"lower(regexp_replace(mention, r'[^\p{Alnum}]', ''))"


@dataclass(frozen=True)
class EntityKind:
    """A type of PII entity.

    Attributes:
        pattern: A Java regular expression that matches one mention.
        identity: A SQL expression that normalizes ``mention`` to the entity's canonical value.
        head, tail: Patterns for the prefix and suffix of that value to preserve in its surrogate.
    """

    name: str
    pattern: str
    identity: str = "mention"
    head: str = ""
    tail: str = ""


# In order of precedence.
FORMATTED_KINDS = (
    EntityKind(
        "email",
        r"[\p{L}\p{N}_][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
        "lower(mention)",
        tail=r"\.[^.]+",
    ),
    EntityKind(
        "secret",
        rf"(?:{_KEY_PREFIX})[\w-]{{16,}}+|{_WEB_TOKEN}",
        head=f"{_KEY_PREFIX}|eyJ",
    ),
    EntityKind(
        "iban",
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?",
        _COMPACT_MENTION_SQL,
        head="[a-z]{2}",
    ),
    EntityKind(
        "card",
        r"[2-6]\d{12,18}|\d{16}|\d{4}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{5}",
        _COMPACT_MENTION_SQL,
        head=r"\d\d",
    ),
    EntityKind("ssn", r"\d{3}-\d\d-\d{4}", _COMPACT_MENTION_SQL),
    EntityKind("ipv4", rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    EntityKind(
        "hex_address",
        r"(?=\p{XDigit}{1,4}+:)(?:(?:\p{XDigit}{1,4}:){7}\p{XDigit}{1,4}"
        r"|\p{XDigit}{4}(?::\p{XDigit}{1,4}){0,5}:(?::\p{XDigit}{1,4}){1,6}"
        r"|(?:\p{XDigit}{2}:){5}\p{XDigit}{2})",
        "lower(mention)",
    ),
    # The last nine digits identify a phone number, with or without a dialling prefix.
    EntityKind(
        "phone",
        r"(?=[+(\d])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d(?:[ .-]?\(?\d(?:\)(?= ?\d))?){7,14})",
        r"right(regexp_replace(mention, r'^\+\d{1,3}(?=\D)|\D', ''), 9)",
    ),
)

# A value that contains a digit and is assigned to a name ending in key, token, secret or password.
ASSIGNED_SECRET = (
    r"(?<=[=:\x22\x27] ?)"
    r"(?<=(?i:key|token|secret|password|passwd)[\x22\x27]? ?[=:] ?[\x22\x27]?)"
    r"(?=[\w/+-]{0,64}\d)[\w/+-]{8,}+"
)

# Secrets detected by context: URL passwords, bearer tokens and private key bodies.
CONTEXTUAL_SECRETS = (
    r"(?<=:)(?=[^\s/@]{1,128}+@)(?<=://[^\s/:@]{0,64}:)[^\s/@]++",
    r"(?<=Bearer )(?!eyJ)(?=[\w/+~-]{0,64}\d)[\w/+~-]{16,}+",
    r"(?<=\n)(?<=PRIVATE KEY-----\r?\n)(?=[A-Za-z\d+/]{40})[A-Za-z\d+/=\r\n]++",
)

# The ``tail`` pattern preserves gendered surname suffixes.
_SURNAME_PREFIX = r"[OD][\x27’]"
SURNAME = EntityKind(
    "surname",
    rf"(?:{_SURNAME_PREFIX})?\p{{Lu}}\p{{Ll}}+(?:-?\p{{Lu}}\p{{Ll}}+)?",
    head=_SURNAME_PREFIX,
    tail="(?<=..)(?:[оеё]ва?|ина?|ая|ий|ος|ης|ου|sk[ai]|ová|[oe]va?|son|dóttir|a)",
)

TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sra".split()

# Initials and particles, which may appear between the parts of a name and are not replaced.
NAME_PARTICLE = r"(?:\p{Lu}\.|da|de|del|della|den|der|di|dos|du|la|le|van|von)"

# Common given names by script and gender. Each name is replaced by another from the same group.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        Alice Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Greta Isabel
        Jane Jennifer Julia Laura Linda Lucía Maria Marie Mary Olivia Sarah Sophie Susan
    """.split(),
    (
        "latin",
        "male",
    ): """
        Andrew Antoine Carlos Charles Daniel David Diego Felix George Jacques James Javier John
        José Juan Klaus Lukas Michael Miguel Paul Peter Pierre Richard Robert Thomas William
    """.split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("greek", "female"): "Βασιλική Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος".split(),
}


def _code_points(first: int, last: int) -> str:
    return "".join(map(chr, range(first, last + 1)))


# Replacement alphabets by character class. The first class to match the lowercased character is
# used. Vowels map to vowels so that names remain pronounceable.
ALPHABETS = {
    r"\p{N}": string.digits,
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгджзклмнпрстфхчш",
    "[αεηιουωάέήίόύώ]": "αεηιου",
    r"\p{IsGreek}": "βγδζθκλμνξπρστφχ",
    r"\p{IsHebrew}": _code_points(0x05D0, 0x05EA),
    r"\p{IsArabic}": _code_points(0x0627, 0x063A),
    r"\p{IsDevanagari}": _code_points(0x0915, 0x0939),
    r"\p{IsThai}": _code_points(0x0E01, 0x0E2E),
    r"\p{IsHiragana}": _code_points(0x3042, 0x3093),
    r"\p{IsKatakana}": _code_points(0x30A2, 0x30F3),
    r"\p{IsHan}": _code_points(0x4E00, 0x4EFF),
    r"\p{IsHangul}": _code_points(0xAC00, 0xACFF),
    r"\p{L}": "bcdfghjklmnprstvwz",
}


def full_name_pattern(given_names: Iterable[str]) -> str:
    """Build a regex for a full name that starts with a title or a listed given name.

    Group 1 captures the name without its titles.
    """
    titles = "|".join(TITLES)
    given = "|".join(given_names)
    surname = rf"(?:{NAME_PARTICLE} ){{0,3}}{SURNAME.pattern}"
    prefix = rf"(?:(?:{titles})\.? ){{1,3}}|(?=(?:{given}) {surname})"
    full_name = rf"(?:(?:{given}) ){{0,3}}{surname}(?: {SURNAME.pattern})?"
    return rf"(?=\p{{Lu}}){WORD_START}(?:{prefix})({full_name}){WORD_END}"
