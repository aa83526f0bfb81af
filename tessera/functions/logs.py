"""Parsing of combined-format access-log lines into typed columns.

A line parses only when the whole line matches, fields separated by single spaces:

    host client user [time] "request" status bytes "referer" "agent"

host is four dot-separated groups of 1-3 digits or empty; client, user and bytes are
non-space text; time is the shortest non-empty bracketed text; request, referer and agent are
the shortest quoted texts (possibly empty) that let the rest of the line match; status is
exactly three digits. Host names, IPv6 hosts, a missing agent or trailing text all fail.

Everything here is a built-in column expression, so parsing runs inside whole-stage codegen
on the executors, for batch and streaming frames alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Non-space text: anything but the six characters Java's \s matches (space, tab, newline,
# vertical tab, form feed, carriage return), spelled out so the class means the same in every
# regex dialect.
NON_SPACE = r"[^ \t\n\x0B\f\r]+"

# The whole-line access-log pattern. Groups: 1 host, 2 client, 3 user, 4 time text (inside the
# brackets), 5 request, 6 status, 7 bytes, 8 referer, 9 agent. (?s) lets quoted text hold any
# character; ^ and \z anchor the match to the whole line.
LOG_PATTERN = (
    r"(?s)^(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})? (" + NON_SPACE + ") (" + NON_SPACE + r") "
    r"\[(.+?)\] \"(.*?)\" (\d{3}) (" + NON_SPACE + r") \"(.*?)\" \"(.*?)\"\z"
)

LOG_FIELDS = ["host", "client", "user", "time_text", "request", "status", "bytes",
              "referer", "agent"]

# Date layout inside the brackets, before the zone offset; month names are English.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"

ERROR_URL = "[error]"


def log_parsed(value: Column) -> Column:
    """True when the whole line matches the access-log pattern (null lines never do)."""
    return F.coalesce(value.rlike(LOG_PATTERN), F.lit(False))


def log_event_time(time_text: Column) -> Column:
    """The bracketed date read as UTC wall-clock time, the zone offset ignored.

    Takes the text before the first space, so '05/Mar/2024:10:00:30 +0200' gives
    2024-03-05 10:00:30. Invalid dates (day 32, a word) give null rather than failing or
    rolling over. Requires the session zone to be UTC.
    """
    return F.try_to_timestamp(F.substring_index(time_text, " ", 1), F.lit(LOG_TIME_FORMAT))


def log_event_instant(time_text: Column) -> Column:
    """The bracketed date with its zone offset applied: the UTC instant of the request.

    '05/Mar/2024:10:00:30 +0200' gives 2024-03-05 08:00:30. Null when the date or the offset
    is not valid.
    """
    return F.try_to_timestamp(time_text, F.lit(LOG_TIME_FORMAT + " Z"))


# Separator of the one-pass group listing; lines that contain it take the per-group path.
_SEP = "\u0000"
_GROUP_LIST = _SEP.join(f"${i}" for i in range(1, len(LOG_FIELDS) + 1))


def _log_listing(value: Column) -> Column:
    """The nine groups of a matching line joined by NUL; the line itself when it does not match."""
    return F.regexp_replace(value, LOG_PATTERN, _GROUP_LIST)


def _log_fields(value: Column, listed: Column, parsed: Column) -> list[Column]:
    plain = F.instr(value, _SEP) == 0
    pieces = F.split(listed, _SEP)

    def group(i: int) -> Column:
        return F.when(parsed & plain, F.get(pieces, i)).when(
            parsed, F.regexp_extract(value, LOG_PATTERN, i + 1))

    fields = {name: group(i) for i, name in enumerate(LOG_FIELDS)}
    fields["status"] = fields["status"].cast("int")
    raw_bytes = fields["bytes"]
    fields["bytes"] = F.when(raw_bytes.rlike(r"^[0-9]+$"), raw_bytes.try_cast("bigint"))
    cols = [parsed.alias("parsed")]
    cols += [fields[name].alias(name) for name in LOG_FIELDS]
    cols.append(log_event_time(fields["time_text"]).alias("event_time"))
    return cols


def parse_log_columns(value: Column) -> list[Column]:
    """``parsed`` plus the nine typed fields and ``event_time``; fields are null when unparsed.

    bytes is null unless all digits; status is the three-digit code as an int. Prefer
    ``select_parsed_log``, which matches each line once; these expressions match it again for
    every field.
    """
    return _log_fields(value, _log_listing(value), log_parsed(value))


def select_parsed_log(df, keep: list[str], value_col: str = "value"):
    """``keep`` columns plus ``parsed``, the nine typed fields and ``event_time``.

    One regex pass lists all nine groups at once: the whole-line match is replaced by its groups
    joined with a NUL separator, and splitting the result gives the fields; a second match on
    the raw line says whether it parses. Both are computed once per line in a projection, and
    the typed fields are produced by a generator over it, so filters on the fields stay above
    the parse instead of being pushed into it (where they would repeat the match). The rare
    line that already holds a NUL is parsed group by group.
    """
    value = F.col(value_col)
    staged = df.select(*keep, value.alias("_value"), _log_listing(value).alias("_listed"),
                       log_parsed(value).alias("_parsed"))
    fields = _log_fields(F.col("_value"), F.col("_listed"), F.col("_parsed"))
    return staged.select(*keep, F.inline(F.array(F.struct(*fields))))


def with_parsed_log(df, value_col: str = "value"):
    """Append ``parsed``, the nine log fields and ``event_time`` to ``df``."""
    return select_parsed_log(df, df.columns, value_col)


def status_outcome(parsed: Column, status: Column) -> Column:
    """'Success' for a parsed line with status 200-299, else 'Failure' (unparsed lines too)."""
    return F.when(parsed & status.between(200, 299), F.lit("Success")).otherwise(F.lit("Failure"))


def parsed_status_outcome(status: Column) -> Column:
    """'success' for status 200-300 inclusive, else 'failure'; for parsed lines only."""
    return F.when(status.between(200, 300), F.lit("success")).otherwise(F.lit("failure"))


def request_url(parsed: Column, request: Column) -> Column:
    """Second space-separated piece of the request, query string kept.

    '[error]' when the line is unparsed or the request has fewer than two pieces.
    """
    url = F.get(F.split(request, " "), 1)
    return F.when(parsed & url.isNotNull(), url).otherwise(F.lit(ERROR_URL))


def request_url_or_null(request: Column) -> Column:
    """Second space-separated piece of a parsed line's request, or null when there is none."""
    return F.get(F.split(request, " "), 1)
