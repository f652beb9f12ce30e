"""namehunt: Spark jobs that find, score and recommend character names in leaderboard data.

The library reads paged leaderboard messages from a topic (or a columnar copy
of it), flattens them into typed entry rows, selects candidate names by level,
length and Hangul syllable structure, scores distinct names with a pluggable
classifier, and reports score histograms, summaries and repeatable samples.
Every operator is a ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function so the jobs compose with ``DataFrame.transform`` and stay inside
Catalyst.
"""

__version__ = "0.1.0"
