"""Column expressions shared by the analytics and the lake jobs.

Everything here returns a ``Column`` built from Spark SQL built-ins, so it stays inside
whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Video category lookup: id -> label, the fixed table the trend analytics use
# (32 ids; ids 23 and 34 share the label "Comedy", so they group together).
CATEGORY_NAMES = {
    1: "Film & Animation", 2: "Autos & Vehicles", 10: "Music", 15: "Pets & Animals",
    17: "Sports", 18: "Short Movies", 19: "Travel & Events", 20: "Gaming",
    21: "Videoblogging", 22: "People & Blogs", 23: "Comedy", 24: "Entertainment",
    25: "News & Politics", 26: "Howto & Style", 27: "Education", 28: "Science & Technology",
    29: "Nonprofits & Activism", 30: "Movies", 31: "Anime/Animation", 32: "Action/Adventure",
    33: "Classics", 34: "Comedy", 35: "Documentary", 36: "Drama", 37: "Family",
    38: "Foreign", 39: "Horror", 40: "Sci-Fi/Fantasy", 41: "Thriller", 42: "Shorts", 43: "Shows", 44: "Trailers",
}

# Label for a missing category id, and month label for an unreadable publish time.
UNKNOWN_CATEGORY = "unknown"
BAD_MONTH = "NaT"

# ISO 8601 date-time as written in the trending files: date, 'T', time, optional fraction, optional Z.
ISO_DATETIME = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z?\z"


def name_col(name: str) -> Column:
    """The column called exactly ``name``: dots, slashes and spaces are part of the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def category_name(category_id: str | Column = "category_id") -> Column:
    """Label of a category id: the lookup's label, else the id as decimal text, else 'unknown'."""
    cid = col_(category_id)
    lookup = F.create_map(*[F.lit(x) for kv in CATEGORY_NAMES.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, cid.cast("bigint")), cid.cast("string"), F.lit(UNKNOWN_CATEGORY))


def percent_of(part: str | Column, whole: str | Column) -> Column:
    """part / whole * 100 as a double; NULL when either side is NULL or ``whole`` is 0."""
    return F.try_divide(col_(part).cast("double"), col_(whole).cast("double")) * F.lit(100.0)


def engagement_rate(likes: str | Column = "likes", comments: str | Column = "comment_count",
                    views: str | Column = "views") -> Column:
    """(likes + comments) / views * 100; NULL when views is 0 or any input is NULL."""
    return percent_of(col_(likes) + col_(comments), views)


def publish_month(ts_text: str | Column = "publish_time") -> Column:
    """'yyyy-MM' of an ISO 8601 date-time written as text, taken as written (no zone shift).

    NULL, empty, non-ISO and impossible values (month 13, 30 February, hour 25) give 'NaT'.
    """
    s = col_(ts_text)
    readable = s.rlike(ISO_DATETIME) & F.substring(s, 1, 19).try_cast("timestamp_ntz").isNotNull()
    return F.when(readable, F.substring(s, 1, 7)).otherwise(F.lit(BAD_MONTH))


def any_null(cols: list[str]) -> Column:
    """True when at least one of the columns is NULL."""
    out = F.lit(False)
    for c in cols:
        out = out | name_col(c).isNull()
    return out


def sum_or_zero(c: str | Column) -> Column:
    """Sum of the non-NULL values, 0 when there are none."""
    return F.coalesce(F.sum(col_(c)), F.lit(0).cast("bigint"))
