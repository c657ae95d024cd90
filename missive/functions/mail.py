"""Column expressions that clean the fields of a mail record.

All of them are built-in Spark expressions, so they run inside
whole-stage code generation and are pushed through projections by
Catalyst.  Each takes and returns a ``Column``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what "blank" and trimming mean for bodies
# and archive pieces (Java's String.trim set, not just the space).
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# Send times that can be read as a local date-time: yyyy-MM-dd-HH:mm:ss.
_SEND_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}-\d{2}:\d{2}:\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_of(sent_at: Column | str) -> Column:
    """Month key of a written send time, by text slicing only.

    The text before the second '-' (the whole text if it has one '-'); null
    unless some '-' is followed by a character other than '-'.  No date
    parsing: '2015-1-5' gives '2015-1', '2016-01-05T09:00Z' gives '2016-01'.
    """
    c = _col(sent_at)
    return F.when(c.rlike("-[^-]"), F.substring_index(c, "-", 2))


def address_of(sender: Column | str) -> Column:
    """Address of a From header: last space-separated token, '<' '>' removed.

    Trailing spaces (U+0020 only) are ignored first; a tab is not a
    separator and case is kept, so 'a@x (Ann)' gives '(Ann)'.
    """
    c = F.rtrim(_col(sender))
    return F.translate(F.substring_index(c, " ", -1), "<>", "")


def fold_case(c: Column | str) -> Column:
    """Lower-case with the full Unicode mapping ('İ' becomes 'i' + U+0307)."""
    return F.lower(_col(c))


def own_text(body: Column | str) -> Column:
    """The author's own part of a body: trimmed, cut before the first '>'.

    Leading and trailing characters U+0000-U+0020 are removed, then
    everything from the first '>' on is dropped, wherever it stands.  A
    null body gives ''.
    """
    trimmed = F.btrim(_col(body), F.lit(CONTROL_AND_SPACE))
    return F.coalesce(F.substring_index(trimmed, ">", 1), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True for null, empty, or text made only of U+0000-U+0020."""
    c = _col(c)
    return c.isNull() | (F.btrim(c, F.lit(CONTROL_AND_SPACE)) == "")


def is_reply(reply_to: Column | str) -> Column:
    """A mail is a reply unless reply_to is null or exactly the text 'null'."""
    c = _col(reply_to)
    # Written as two plain comparisons so that Parquet scans can push it down.
    return c.isNotNull() & (c != "null")


def send_seconds(sent_at: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00 of a strict local send time.

    Only text of exactly the form yyyy-MM-dd-HH:mm:ss with a valid date and
    time is read; anything else gives null.  The value is computed from
    the calendar date and the clock fields, so it does not depend on the
    session time zone.
    """
    c = _col(sent_at)
    day = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    hour = F.substring(c, 12, 2).cast("int")
    minute = F.substring(c, 15, 2).cast("int")
    second = F.substring(c, 18, 2).cast("int")
    valid = (c.rlike(_SEND_TIME_SHAPE) & (F.length(c) == 19) & day.isNotNull()
             & (hour <= 23) & (minute <= 59) & (second <= 59))
    seconds = (F.unix_date(day).cast("bigint") * 86400 + hour * 3600
               + minute * 60 + second)
    return F.when(valid, seconds)


def send_weekday_hour(sent_at: Column | str) -> tuple[Column, Column]:
    """ISO weekday (1 = Monday) and hour of a strict local send time."""
    c = _col(sent_at)
    valid = send_seconds(c).isNotNull()
    day = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    weekday = F.when(valid, (F.weekday(day) + 1).cast("int"))
    hour = F.when(valid, F.substring(c, 12, 2).cast("int"))
    return weekday, hour


def calendar_month(ts: Column | str) -> Column:
    """'yyyy-MM' of a timestamp (the archive's UTC wall clock).

    Built from the year and month fields, which a wall-clock timestamp holds
    directly, so the session time zone plays no part.
    """
    c = _col(ts)
    return F.format_string("%04d-%02d", F.year(c), F.month(c))


def month_folder(month: str = "month") -> Column:
    """The month as yyyy-MM, to name folders by; ``other`` for what is no year and month."""
    parts = F.split(F.col(month), "-")
    padded = F.concat_ws("-", F.get(parts, 0), F.lpad(F.get(parts, 1), 2, "0"))
    return F.when(F.col(month).rlike("^[0-9]{4}-(0?[1-9]|1[0-2])$"), padded).otherwise("other")


_MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"
# Year, month, day, hour, minute, second of the forms that mail programs write.
_FORMS = (
    r"^(\d{4})-(\d\d?)-(\d\d?)-(\d\d?):(\d\d):(\d\d)\z",
    r"^(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d):(\d\d)Z\z",
    r"^(\d{4})-(\d\d)-(\d\d)()()()\z",
)
_NAMED_FORM = (r"^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), (\d\d) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{4}) "
               r"(\d\d):(\d\d):(\d\d) ([+-])(\d\d)(\d\d)\z")


def sent_time(sent_at: Column | str) -> tuple[Column, Column]:
    """A written send time in UTC, and whether it names its zone.

    Read are ``2016-01-05-09:12:44`` (month, day and hour may have one digit),
    ``2016-01-05T09:12:44Z``, ``2016-01-05`` and ``Tue, 05 Jan 2016 09:12:44
    -0800``.  A time without zone is taken as UTC.  Other texts, and dates and
    times that don't exist, give null and false.
    """
    c = _col(sent_at)

    def moment(parts: list[Column]) -> Column:
        parts = [F.when(part == "", 0).otherwise(part.try_cast("int")) for part in parts]
        return F.when(parts[5] < 60, F.try_make_timestamp_ntz(*parts[:5], parts[5].cast("decimal(16,6)")))

    named = [F.regexp_extract(c, _NAMED_FORM, i) for i in range(1, 10)]
    month = ((F.instr(F.lit(_MONTHS), named[1]) + 2) / 3).cast("int").cast("string")
    offset = (named[7].try_cast("int") * 60 + named[8].try_cast("int")) * F.when(named[6] == "-", -1).otherwise(1)
    zoned = F.timestamp_add("MINUTE", -offset, moment([named[2], month, named[0], *named[3:6]]))
    plain = [F.when(c.rlike(form), moment([F.regexp_extract(c, form, i) for i in range(1, 7)])) for form in _FORMS]
    time = F.coalesce(*plain, F.when(c.rlike(_NAMED_FORM), zoned))
    return time, F.coalesce(time.isNotNull() & (c.endswith("Z") | c.rlike(_NAMED_FORM)), F.lit(False))
