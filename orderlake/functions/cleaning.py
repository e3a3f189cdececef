"""Cleaning expressions for raw export text.

The exports write missing values as text tokens, timestamps as text, and zip
prefixes as text with junk mixed in. Each helper here maps one raw column to
its clean form with built-in functions only.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that the exports use for "missing" (the usual CSV reader
# defaults). A value must equal one of them exactly to count as missing.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A wall-clock timestamp `yyyy-MM-dd HH:mm:ss` (space or `T` between date and
# time, optional fraction of a second) or a bare date `yyyy-MM-dd`.
TIMESTAMP_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?\z"

# One to nine ASCII digits: the only zip-prefix text read as a number.
ZIP_TEXT_PATTERN = r"^[0-9]{1,9}\z"

# A run of cased letters, or a run of anything else.  Title-casing each run on
# its own starts a new word after every character that is not a cased letter
# (apostrophes, hyphens, digits), not only after white space.
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
CASED_RUN_PATTERN = rf"[{_CASED}]+|[^{_CASED}]+"


def null_missing_tokens(col: Column) -> Column:
    """Null a text value that exactly equals a missing-value token."""
    return F.when(~col.isin(*MISSING_TOKENS), col)


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-free timestamp literal.

    ``F.lit`` of a Python datetime makes a zoned timestamp, which a
    comparison with a zone-free column would convert through the session
    time zone; a text literal cast to TIMESTAMP_NTZ is folded to a zone-free
    constant that Parquet filters can use.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def parse_timestamp(col: Column) -> Column:
    """Parse timestamp text to TIMESTAMP_NTZ; anything unparseable is null.

    Only the forms in ``TIMESTAMP_TEXT_PATTERN`` are accepted, and the date and
    time must exist on the calendar. The result carries no time zone, so it
    never shifts with the session zone or daylight saving.
    """
    return F.when(col.rlike(TIMESTAMP_TEXT_PATTERN), col.try_cast("timestamp_ntz"))


def parse_zip_prefix(col: Column) -> Column:
    """Read zip-prefix text of one to nine digits as an int (leading zeros drop)."""
    return F.when(col.rlike(ZIP_TEXT_PATTERN), col.cast("int"))


def title_case(col: Column) -> Column:
    """Title-case text the way Python's ``str.title`` does.

    A cased letter that starts the text or follows a non-cased character is
    title-cased and every other cased letter is lower-cased; other characters
    are kept, white space included. Spark's ``initcap`` alone only starts
    words after spaces ("D'oeste"), so the text is split into runs of cased
    letters and runs of other characters, each run is ``initcap``-ed, and the
    runs are joined back. Null stays null.
    """
    runs = F.regexp_extract_all(col, F.lit(CASED_RUN_PATTERN), F.lit(0))
    return F.when(col.isNotNull(), F.array_join(F.transform(runs, F.initcap), ""))
