"""A DataFrame-backed lexicon, with size checks that select the matching strategy."""

from collections.abc import Callable, Iterable
from functools import cached_property

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession

from siptally.operators.joins import BROADCAST_BYTES, fits_broadcast
from siptally.sources.tables import create_local_table, compute_table_checksum

ENTRY = ("lang", "drink_type", "term")
ENTRY_SCHEMA = "lang string, drink_type string, term string"

INLINE_ROWS = 5_000
INLINE_CHARACTERS_PER_ROW = 200

Dictionaries = dict[str, dict[str, list[str]]]


class Lexicon:
    """A table of ``lang``, ``drink_type`` and ``term`` entries, of any size and for any domain.

    Terms are compared verbatim with lowercased tokens. As in a join, a token produces one mention
    per matching row, so a term may count under several categories.

    Size affects only the query plan. Up to ``inline_limit`` rows are inlined into the query, and up
    to ``broadcast_limit`` bytes are broadcast; neither shuffles the posts. A larger lexicon falls
    back to a join.
    """

    def __init__(
        self,
        rows: DataFrame,
        inline_limit: int = INLINE_ROWS,
        broadcast_limit: int = BROADCAST_BYTES,
    ):
        self.rows = rows.select(*ENTRY).dropna()
        self.inline_limit = inline_limit
        self.broadcast_limit = broadcast_limit

    @classmethod
    def from_rows(
        cls, spark: SparkSession, rows: Iterable[tuple[str, str, str]]
    ) -> "Lexicon":
        """Create a lexicon from ``(lang, drink_type, term)`` tuples."""
        return cls(create_local_table(spark, rows, ENTRY_SCHEMA))

    @cached_property
    def entries(self) -> DataFrame:
        """The distinct rows."""
        return self.rows.distinct()

    @cached_property
    def inline(self) -> Dictionaries | None:
        """A ``{lang: {term: categories}}`` mapping, or None if it is too large to inline."""
        rows = self.rows.take(self.inline_limit + 1)
        n_chars = sum(len(value) for row in rows for value in row)
        if max(len(rows), n_chars / INLINE_CHARACTERS_PER_ROW) > self.inline_limit:
            return None
        return _build_dictionaries(rows)

    @cached_property
    def languages(self) -> list[str] | None:
        """The distinct language codes, or None if there are too many to list in a filter."""
        if self.inline is not None:
            return list(self.inline)
        rows = self.rows.select("lang").distinct().take(self.inline_limit + 1)
        return (
            sorted(row.lang for row in rows) if len(rows) <= self.inline_limit else None
        )

    @cached_property
    def in_place(self) -> bool:
        """Whether the lexicon is small enough to inline or broadcast, avoiding a shuffle."""
        return self.inline is not None or fits_broadcast(
            self.rows, self.broadcast_limit
        )

    @cached_property
    def shared(self) -> Broadcast | None:
        """A broadcast ``{lang: {term: categories}}`` mapping, or None if it is too large."""
        if not self.in_place:
            return None
        rows = zip(*self.rows.toArrow().to_pydict().values())
        return self.rows.sparkSession.sparkContext.broadcast(_build_dictionaries(rows))

    @cached_property
    def digest(self) -> str:
        """A checksum over all rows, for change detection."""
        return compute_table_checksum(self.rows)

    def derive(self, transform: Callable[[DataFrame], DataFrame]) -> "Lexicon":
        """Return a lexicon with ``transform`` applied to the rows and the same size limits."""
        return Lexicon(transform(self.rows), self.inline_limit, self.broadcast_limit)

    def recode(self, **columns: Column) -> "Lexicon":
        """Return a lexicon with ``columns`` replaced and duplicate rows removed."""
        return self.derive(lambda df: df.withColumns(columns).distinct())

    def extend(self, entries: DataFrame) -> "Lexicon":
        """Return the deduplicated union of this lexicon and ``entries``."""
        return self.derive(lambda df: df.union(entries.select(*ENTRY)).distinct())


def _build_dictionaries(rows: Iterable[tuple[str, str, str]]) -> Dictionaries:
    dictionaries: Dictionaries = {}
    for lang, category, term in sorted(rows):
        dictionaries.setdefault(lang, {}).setdefault(term, []).append(category)
    return dictionaries
