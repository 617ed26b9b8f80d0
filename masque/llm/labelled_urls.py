"""A small table of labelled URLs for training the URL filter.

Each URL is put together from a site's two words, a top-level domain and a
language path.  Both kinds of sites occur under every domain and language, so
only their words tell them apart.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession

#: Words in the names of sites whose pages are no use as text: gambling, pills, adult, advertising, pirated files.
BLOCKED_WORDS = (
    "casino", "poker", "slots", "jackpot", "betting", "roulette", "pills", "viagra", "pharma", "steroids", "porn", "xxx",
    "escort", "hookup", "ads", "adserver", "tracker", "popup", "clicks", "banner", "warez", "crack", "keygen", "torrent",
    "payday", "getrich", "replica", "giveaway")
#: Words that often stand beside them.
BLOCKED_COMPANIONS = ("win", "cheap", "track", "free", "bonus", "best", "online", "now", "deal", "vip", "hot", "24")
#: Words in the names of ordinary sites.
ORDINARY_WORDS = (
    "news", "library", "school", "garden", "recipes", "museum", "travel", "history", "science", "physics", "music", "theatre",
    "river", "mountain", "weather", "village", "council", "university", "journal", "archive", "kitchen", "bakery", "bicycle",
    "railway", "astronomy", "chemistry", "poetry", "novels", "painting", "pottery", "gardening", "birds", "forest", "harbour",
    "hospital", "dentist", "football", "tennis", "chess", "software", "python", "database", "hardware", "camera", "furniture",
    "carpentry", "knitting", "language", "grammar", "dictionary", "election", "parliament", "economy", "bank", "insurance",
    "lawyer", "family", "children", "teacher", "student")
ORDINARY_COMPANIONS = ("north", "central", "old", "green", "open", "my", "the", "daily", "royal", "local", "notes", "house",
                       "online", "best", "free", "now")
DOMAINS = ("com", "net", "org", "de", "fr", "co.uk", "info", "io")
LANGUAGES = ("en", "de", "fr", "es", "it")
SUBDOMAINS = ("", "www.", "m.", "blog.")
ENDINGS = ("", "/", ".html")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """``host``, ``path`` and ``blocked`` (1.0 or 0.0), some 2,600 rows."""
    rows = []
    kinds = ((BLOCKED_WORDS, BLOCKED_COMPANIONS, 1.0, 2), (ORDINARY_WORDS, ORDINARY_COMPANIONS, 0.0, 2))
    for words, companions, blocked, each in kinds:
        for n, (word, other) in enumerate(itertools.product(words, companions)):
            name = (f"{word}-{other}", f"{other}-{word}", f"{word}{other}", f"{other}{word}")[n % 4]
            for k in range(each):
                # Steps without common factors, so that all domains, languages and endings meet all words.
                at = n * each + k
                host = SUBDOMAINS[at * 3 % 4] + f"{name}." + DOMAINS[at * 5 % 8]
                rows.append((host, f"/{LANGUAGES[at % 5]}/{at * 7919 % 10_000}{ENDINGS[at % 3]}", blocked))
    return spark.createDataFrame(rows, "host string, path string, blocked double")
