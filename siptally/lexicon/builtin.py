"""Built-in drink lexicons.

Both cover the same 24 drinks in each language. Misspellings such as ``chocalate`` are intentional:
they keep counts comparable with existing cubes built from these terms.
``operators.lexicon_quality`` reports the mentions that such entries miss.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from siptally.lexicon.entries import Lexicon
from siptally.lexicon.profiles import BILINGUAL
from siptally.sources.tables import create_local_table

# English drink terms by category.
DRINKS = {
    "coffee": ("coffee", "americano", "espresso", "cappuccino", "latte", "doppio"),
    "tea": ("tea",),
    "healthy drink": ("milk", "juice", "chocalate"),
    "soft drink": ("cola", "soda", "fanta", "sprite", "lemonade"),
    "alcohol": (
        "gin",
        "rum",
        "tequila",
        "brandy",
        "cocktail",
        "beer",
        "wine",
        "whiskey",
        "vodka",
    ),
}

# Translations by language. Terms that are not listed fall back to English.
TERM_TRANSLATIONS = {
    "en": {},
    "es": {
        "coffee": "café",
        "cappuccino": "capuchino",
        "tea": "té",
        "milk": "leche",
        "juice": "jugo",
        "soda": "refresco",
        "lemonade": "limonada",
        "gin": "ginebra",
        "rum": "ron",
        "cocktail": "cóctel",
        "beer": "cerveza",
        "wine": "vino",
        "whiskey": "whisky",
    },
    "pt": {
        "coffee": "café",
        "espresso": "expresso",
        "tea": "chá",
        "milk": "leite",
        "juice": "suco",
        "soda": "refrigerante",
        "lemonade": "limonada",
        "gin": "gim",
        "brandy": "conhaque",
        "cocktail": "coquetel",
        "beer": "cerveja",
        "wine": "vinho",
        "whiskey": "whisky",
    },
    "fr": {
        "coffee": "café",
        "americano": "américain",
        "espresso": "expresso",
        "tea": "thé",
        "milk": "lait",
        "juice": "jus",
        "lemonade": "limonade",
        "rum": "rhum",
        "whiskey": "whisky",
    },
    "in": {
        "coffee": "kopi",
        "milk": "susu",
        "juice": "jus",
        "lemonade": "limun",
        "brandy": "brendi",
        "cocktail": "koktail",
        "beer": "bir",
        "wine": "anggur",
        "whiskey": "wiski",
    },
    "tr": {
        "coffee": "kahve",
        "tea": "çay",
        "milk": "süt",
        "juice": "meyvesuyu",
        "chocalate": "çikolata",
        "cola": "kola",
        "lemonade": "limonata",
        "gin": "cin",
        "rum": "rom",
        "tequila": "tekila",
        "brandy": "brendi",
        "cocktail": "kokteyl",
        "beer": "bira",
        "wine": "şarap",
        "whiskey": "viski",
        "vodka": "votka",
    },
    "ru": {
        "coffee": "кофе",
        "americano": "американо",
        "espresso": "эспрессо",
        "cappuccino": "капучино",
        "latte": "латте",
        "doppio": "доппио",
        "tea": "чай",
        "milk": "молоко",
        "juice": "сок",
        "chocalate": "шоколадныйсок",
        "cola": "кола",
        "soda": "газировка",
        "fanta": "фанта",
        "sprite": "спрайт",
        "lemonade": "лимонад",
        "gin": "джин",
        "rum": "ром",
        "tequila": "текила",
        "brandy": "бренди",
        "cocktail": "коктейль",
        "beer": "пиво",
        "wine": "вино",
        "whiskey": "виски’",
        "vodka": "водка",
    },
    "it": {
        "coffee": "caffè",
        "tea": "tè",
        "milk": "latte",
        "juice": "succo",
        "lemonade": "limonata",
        "beer": "birra",
        "wine": "vino",
        "whiskey": "whisky",
    },
    "nl": {
        "coffee": "koffie",
        "tea": "thee",
        "milk": "melk",
        "juice": "sap",
        "soda": "frisdrank",
        "lemonade": "limonade",
        "brandy": "cognac",
        "beer": "bier",
        "wine": "wijn",
        "whiskey": "whisky",
        "vodka": "wodka",
    },
    "de": {
        "coffee": "kaffee",
        "tea": "tee",
        "milk": "milch",
        "juice": "saft",
        "lemonade": "limonade",
        "beer": "bier",
        "wine": "wein",
        "whiskey": "whisky",
        "vodka": "wodka",
    },
}

# Display names by language code; "in" is the legacy code for Indonesian.
LANGUAGE_NAMES = {
    "en": "English",
    "es": "Spanish",
    "pt": "Portuguese",
    "fr": "French",
    "in": "Indonesian",
    "tr": "Turkish",
    "ru": "Russian",
    "it": "Italian",
    "nl": "Dutch",
    "de": "German",
}

# Spelling overrides for the bilingual lexicon.
BILINGUAL_SPELLINGS = {("en", "chocalate"): "chocolate"}

CATEGORIES = tuple(DRINKS)

MULTILINGUAL_ENTRIES = [
    (lang, category, translations.get(drink, drink))
    for lang, translations in TERM_TRANSLATIONS.items()
    for category, drinks in DRINKS.items()
    for drink in drinks
]

BILINGUAL_ENTRIES = [
    (
        lang,
        BILINGUAL.labels.get(category, category),
        BILINGUAL_SPELLINGS.get((lang, term), term),
    )
    for lang, category, term in MULTILINGUAL_ENTRIES
    if lang in BILINGUAL.languages
]


def multilingual_lexicon(
    spark: SparkSession, categories: Collection[str] | None = None
) -> Lexicon:
    """Return the ten-language lexicon (240 entries), optionally filtered to ``categories``."""
    selected = CATEGORIES if categories is None else categories
    if unknown := sorted(set(selected) - set(CATEGORIES)):
        raise ValueError(
            f"unknown categories {unknown}; choose from {list(CATEGORIES)}"
        )
    return Lexicon.from_rows(
        spark, [entry for entry in MULTILINGUAL_ENTRIES if entry[1] in selected]
    )


def bilingual_lexicon(spark: SparkSession) -> Lexicon:
    """Return the 48 English and Spanish entries, with the bilingual profile's camel-case labels."""
    return Lexicon.from_rows(spark, BILINGUAL_ENTRIES)


def builtin_language_names(spark: SparkSession) -> DataFrame:
    """Return a ``lang`` to ``lang_name`` lookup table for the ten built-in languages."""
    return create_local_table(
        spark, LANGUAGE_NAMES.items(), "lang string, lang_name string"
    )
