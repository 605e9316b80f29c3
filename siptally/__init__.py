"""Count and analyse dictionary mentions in multilingual social posts with PySpark.

Terminology used throughout the package:

mention
    A match between one token of a post and one lexicon entry in the post's language. ``tea tea``
    counts as two mentions, as does a single word listed under two categories.
volume
    The denominator of every share. Each post contributes ``max(1, mention count)``.
cube
    Counts by category, language, UTC offset and UTC hour. Posts without mentions have a null
    category, so a cube's counts sum to its volume and cubes can be merged by summing counts.
"""

__version__ = "0.1.0"
