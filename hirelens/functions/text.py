"""Text column expressions shared by the cleaning, reporting and model jobs.

Everything here returns a ``Column`` built from Spark's native string
functions, so it runs inside whole-stage code generation with no Python
worker in the plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's ``str.isspace`` accepts (29 code points): the ASCII
# controls tab to carriage return, the four information separators 0x1C-0x1F,
# space, next-line, no-break space, the Unicode space separators and the line
# and paragraph separators. Spark's own ``trim`` only removes ' '.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a regular-expression class, written with \x{...} escapes so
# that Java (Spark) and RE2 (DuckDB) read it alike.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove outer Unicode white space from both ends."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def rstrip_ws(c: Column | str) -> Column:
    """Remove trailing Unicode white space."""
    return F.rtrim(_col(c), F.lit(WHITESPACE))


def split_ws_runs(c: Column | str) -> Column:
    """Split at runs of white space and drop empty words (Python's ``str.split()``)."""
    parts = F.split(_col(c), WHITESPACE_CLASS + "+", -1)
    return F.filter(parts, lambda w: w != F.lit(""))


# The white space tokens are split at: space, tab, line feed, vertical tab,
# form feed and carriage return (Java's \s, as in MLlib's Tokenizer).
TOKEN_SEPARATORS = " \t\n\x0b\x0c\r"
TOKEN_SEPARATOR_CLASS = r"[ \t\n\x{0B}\f\r]"


def tokenize(c: Column | str) -> Column:
    """Lower-case, drop trailing separators, split at every separator character.

    The same tokens as MLlib's ``Tokenizer``: leading or doubled separators
    yield empty tokens, an empty string yields one empty token, and a string
    made only of separators yields none. Other Unicode spaces (no-break space
    and the like) stay inside tokens. Null stays null.
    """
    text = F.lower(_col(c))
    trimmed = F.rtrim(text, F.lit(TOKEN_SEPARATORS))
    tokens = F.split(trimmed, TOKEN_SEPARATOR_CLASS, -1)
    only_separators = (F.length(text) > 0) & (F.length(trimmed) == 0)
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(tokens)


def collapse_ws(c: Column | str) -> Column:
    """Lower-case, strip and collapse inner white-space runs to one space."""
    return F.regexp_replace(strip_ws(F.lower(_col(c))), WHITESPACE_CLASS + "+", " ")


def _link_parts(link: Column | str):
    text = F.coalesce(_col(link), F.lit(""))
    after_last_hyphen = F.substring_index(text, "-", -1)
    before_last_hyphen = text.substr(
        F.lit(1), F.length(text) - F.length(after_last_hyphen) - F.lit(1)
    )
    has_hyphen = F.instr(text, "-") > 0
    has_slash = F.instr(before_last_hyphen, "/") > 0
    slug = F.substring_index(before_last_hyphen, "/", -1)
    return has_hyphen, has_slash, slug


# The slug between the nearest '/' before the last '-' and that '-'.
_SLUG = r"/([^/]*)-[^-]*\z"


def job_name_raw(link: Column | str) -> Column:
    """Job name recovered from a posting URL, without stripping.

    Takes the slug between the last '-' and the nearest '/' before it, deletes
    '%' and ASCII digits, turns '-' into spaces and cuts before the first
    ' at ' that starts after the first character. A null link, a link without
    '-' or without '/' before its last '-' gives ''. Never null.

    Every step reads the previous one at most twice, so the generated code
    stays small. The cut keeps the first character and everything of the
    rest before its first ' at '.
    """
    slug = F.regexp_extract(F.coalesce(_col(link), F.lit("")), _SLUG, 1)
    words = F.translate(slug, "-%0123456789", " ")
    rest = F.substring_index(words.substr(F.lit(2), F.lit(1 << 30)), " at ", 1)
    return F.concat(F.substring(words, 1, 1), rest)


def job_name(link: Column | str) -> Column:
    """Job name recovered from a posting URL, outer white space removed."""
    return strip_ws(job_name_raw(link))


def link_failure_reason(link: Column | str) -> Column:
    """Why a link yields an empty job name; null when the name is non-empty."""
    c = _col(link)
    has_hyphen, has_slash, _ = _link_parts(c)
    return (
        F.when(job_name(c) != F.lit(""), F.lit(None).cast("string"))
        .when(c.isNull(), F.lit("null_link"))
        .when(~has_hyphen, F.lit("no_hyphen"))
        .when(~has_slash, F.lit("no_slash"))
        .otherwise(F.lit("empty_name"))
    )


def split_pieces(c: Column | str) -> Column:
    """Comma-separated pieces exactly as written; trailing empty pieces kept."""
    return F.split(_col(c), ",", -1)


def unit_hash(purpose: str, seed: int, key: Column | str) -> Column:
    """Reproducible uniform value in [0, 1) from a row key.

    The first 8 hex digits of md5('<purpose>:<seed>:<key>') read as an
    integer, modulo 10,000, divided by 10,000. It depends only on the key,
    never on partitioning, so samples and splits are stable across runs and
    cluster sizes. Use a distinct purpose per draw so draws are independent.
    """
    digest = F.md5(F.concat(F.lit(f"{purpose}:{seed}:"), _col(key)))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(10000)
    return bucket / F.lit(10000.0)


_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_first_seen(c: Column | str) -> Column:
    """Timestamp from 'YYYY-MM-DD' (midnight) or 'YYYY-MM-DD hh:mm:ss', read as UTC.

    Any other text, an impossible date, an empty string or null gives null,
    independent of the session time zone.
    """
    s = _col(c)

    def part(start: int, length: int) -> Column:
        return F.substring(s, start, length).cast("int")

    is_date = s.rlike(_DATE)
    is_datetime = s.rlike(_DATETIME)
    zero = F.lit(0)
    hour = F.when(is_datetime, part(12, 2)).otherwise(zero)
    minute = F.when(is_datetime, part(15, 2)).otherwise(zero)
    second = F.when(is_datetime, part(18, 2)).otherwise(zero)
    valid_clock = (hour < 24) & (minute < 60) & (second < 60)
    stamp = F.try_make_timestamp(
        part(1, 4), part(6, 2), part(9, 2), hour, minute, second, F.lit("UTC")
    )
    return F.when((is_date | is_datetime) & valid_clock, stamp)


def first_seen_is_bad(c: Column | str) -> Column:
    """True for non-null text that is neither a valid date nor date and time."""
    s = _col(c)
    return s.isNotNull() & parse_first_seen(s).isNull()


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))


def week_start(day: Column | str) -> Column:
    """The Monday on or before a date."""
    d = _col(day)
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))
