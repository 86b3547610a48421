"""Column expressions for parsing movie titles and pipe-delimited genre lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    explode_outer,
    regexp_replace,
    split,
    substring,
    substring_index,
    when,
)

YEAR_SUFFIX_PATTERN = r" \([0-9]{4}\)\z"
SEQUEL_NUMBER_PATTERN = r" ([2-9]|II|III|IV)\z"
SUBTITLE_SEPARATOR = ": "


def release_year(title_col: str = "title") -> Column:
    """Extract the year from 'Name (1995)'; null unless the four characters before the last are ASCII digits."""
    digits = substring(title_col, -5, 4)
    return when(digits.rlike("[0-9]{4}"), digits.try_cast("int"))


def series_name(title_col: str = "title") -> Column:
    """Strip the year, subtitle and sequel number from a title: 'Name II: Again (1999)' becomes 'Name'.

    Return null if the title doesn't end with a year in parentheses.
    """
    main_title = substring_index(
        regexp_replace(title_col, YEAR_SUFFIX_PATTERN, ""), SUBTITLE_SEPARATOR, 1
    )
    return when(
        col(title_col).rlike(YEAR_SUFFIX_PATTERN),
        regexp_replace(main_title, SEQUEL_NUMBER_PATTERN, ""),
    )


def split_genres(genres_col: str = "genres") -> Column:
    """Split 'A|B|C' into an array, preserving values verbatim, including empty strings and duplicates."""
    return split(genres_col, r"\|")


def explode_genres(genres_col: str = "genres") -> Column:
    """Explode the genre list into one row per entry. A null list yields one null genre, so no rows are dropped."""
    return explode_outer(split_genres(genres_col))


def distinct_genres(genres_col: str = "genres") -> Column:
    """Return an array of the distinct, non-empty genres."""
    return array_remove(array_distinct(split_genres(genres_col)), "")
