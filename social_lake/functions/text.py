"""String helpers for handles, thread ids, user URLs, blanks and hashtags.

Python's ``str.strip`` removes Unicode whitespace while Spark's ``trim``
removes only spaces, so whitespace handling here uses ``(?U)\\s`` patterns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base of a Reddit user's profile URL; the user name and a trailing '/' follow.
REDDIT_USER_URL_PREFIX = "https://www.reddit.com/user/"
# Author names that stand for a removed account and get no profile URL.
DELETED_USER = "[deleted]"


def strip(s: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(s, r"(?U)^\s+|\s+$", "")


def is_blank(s: Column) -> Column:
    """True for NULL, empty or whitespace-only text."""
    return s.isNull() | ~s.rlike(r"(?U)\S")


def handle_from_url(url: Column) -> Column:
    """Last path segment of a URL, trailing '/' and leading '@' removed; NULL for NULL or ''.

    ``https://x.com/@@a//`` gives ``a``; query strings stay (``p.php?id=1``).
    """
    u = F.nullif(url, F.lit(""))
    tail = F.substring_index(F.regexp_replace(u, "/+$", ""), "/", -1)
    return F.regexp_replace(tail, "^@+", "")


def clean_thread_id(s: Column) -> Column:
    """Drop everything through the first '_' (``t1_a_b`` gives ``a_b``, ``t1_`` gives '');
    text without '_' stays; NULL for NULL or ''."""
    x = F.nullif(s, F.lit(""))
    return F.when(F.instr(x, "_") > 0, F.regexp_extract(x, r"(?s)^[^_]*_(.*)$", 1)).otherwise(x)


def reddit_user_url(name: Column) -> Column:
    """Profile URL of a Reddit user; NULL for NULL, '' or the deleted marker."""
    return F.when(
        name.isNotNull() & (name != "") & (name != DELETED_USER),
        F.concat(F.lit(REDDIT_USER_URL_PREFIX), name, F.lit("/")),
    )


# A hashtag: '#' and one or more Unicode letters, digits or underscores, not
# preceded by a letter or digit.
HASHTAG_PATTERN = r"(?<![\p{L}\p{N}])#[\p{L}\p{N}_]+"


def hashtags(s: Column) -> Column:
    """All hashtags in the text, case-folded, '#' kept, in order of occurrence."""
    return F.transform(F.regexp_extract_all(s, F.lit(HASHTAG_PATTERN), 0), lambda h: F.lower(h))
