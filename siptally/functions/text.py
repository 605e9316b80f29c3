"""Text tokenisation and normalisation."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from siptally.functions.columns import ColumnOrName, as_column


def lower_text(text: ColumnOrName) -> Column:
    """Lowercase text using the same Unicode rules for every language."""
    return F.lower(text)


def tokenize(text: ColumnOrName, pattern: str = " ") -> Column:
    """Lowercase text and split it on ``pattern``; null for null text.

    By default only a space separates tokens, so ``tea!`` and ``#tea`` do not match ``tea``.
    Empty tokens are kept so that a token's index is its position in the text.
    """
    return F.split(lower_text(text), pattern)


def phrase_words(text: ColumnOrName) -> Column:
    """Return the non-empty tokens, so that extra spaces do not break phrase matching."""
    return F.array_remove(tokenize(text), "")


def word_tokens(text: ColumnOrName) -> Column:
    """Extract lowercased runs of letters, marks and numbers; anything else is a delimiter."""
    return F.regexp_extract_all(lower_text(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def strip_urls_and_handles(text: ColumnOrName) -> Column:
    """Replace URLs and ``@`` handles with spaces, since they are not natural-language content."""
    return F.regexp_replace(text, r"(?i)https?://\S+|@\w+", " ")


def fold_accents(word: ColumnOrName) -> Column:
    """Apply NFD normalisation and strip all marks, so that ``café`` becomes ``cafe``.

    Spark has no Unicode normalisation, so non-ASCII words go through a Python Arrow UDF.
    Apply this to a vocabulary rather than to every token.
    """

    @F.arrow_udf("string")
    def strip_accents(values: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(pc.utf8_normalize(values, "NFD"), r"\pM+", "")

    non_ascii_word = F.when(F.octet_length(word) > F.length(word), as_column(word))
    return F.coalesce(strip_accents(F.make_valid_utf8(non_ascii_word)), word)
