"""Lexicons that map terms to categories per language, and profiles that define counting rules."""

from siptally.lexicon.builtin import CATEGORIES, bilingual_lexicon, multilingual_lexicon
from siptally.lexicon.entries import ENTRY, Lexicon
from siptally.lexicon.profiles import BILINGUAL, FULL, PROFILES, PUBLISHED, Profile

__all__ = [
    "BILINGUAL",
    "CATEGORIES",
    "ENTRY",
    "FULL",
    "PROFILES",
    "PUBLISHED",
    "Lexicon",
    "Profile",
    "bilingual_lexicon",
    "multilingual_lexicon",
]
