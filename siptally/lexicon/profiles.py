"""Counting profiles: which posts and categories to include, and how categories are labelled."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siptally.lexicon.entries import Lexicon


@dataclass(frozen=True)
class Profile:
    """A named set of counting rules.

    Attributes:
        languages: Post languages to include. Defaults to the lexicon's languages.
        excluded_categories: Categories to filter out before matching. A post that mentions only
            drinks in these categories counts as a post without mentions.
        labels: Replacement names for categories.
        require_offset: Whether to drop posts without a UTC offset.
        keep_unmatched: Whether to count posts without mentions. Required to compute shares.
    """

    name: str
    languages: tuple[str, ...] | None = None
    excluded_categories: tuple[str, ...] = ()
    labels: Mapping[str, str] = field(default_factory=dict)
    require_offset: bool = False
    keep_unmatched: bool = True

    def restrict(self, lexicon: Lexicon) -> Lexicon:
        """Filter the lexicon to this profile's languages and categories, and apply its labels."""
        if self.languages is None and not self.excluded_categories and not self.labels:
            return lexicon
        return lexicon.derive(self._restrict_entries)

    def _restrict_entries(self, entries: DataFrame) -> DataFrame:
        if self.languages is not None:
            entries = entries.filter(F.col("lang").isin(*self.languages))
        if self.excluded_categories:
            entries = entries.filter(
                ~F.col("drink_type").isin(*self.excluded_categories)
            )
        return entries.replace(dict(self.labels), subset="drink_type")


FULL = Profile("full")
PUBLISHED = Profile("published", excluded_categories=("alcohol",))
BILINGUAL = Profile(
    "bilingual",
    languages=("en", "es"),
    labels={"healthy drink": "healthyDrink", "soft drink": "softDrink"},
    require_offset=True,
    keep_unmatched=False,
)

PROFILES = {profile.name: profile for profile in (FULL, PUBLISHED, BILINGUAL)}
