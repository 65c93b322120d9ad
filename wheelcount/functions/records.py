"""Column expressions that read one landed JSON record.

A record is one JSON object whose keys are the site's own column names. It is
parsed once into a ``map<string,string>``: string values arrive without their
quotes and other JSON values as their text, so a JSON integer and a string of
digits read alike. Each site's layout (the names of its total and direction
keys) is joined onto the record as ordinary columns, so the lookup of the
site's own keys is one map access per measure, for any number of layouts, with
no per-layout branch in the plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wall-clock time as delivered: date, 'T' or one space, time, optional 1-6 digit fraction.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

# A count given as text: optional blanks around an optional minus sign and digits.
COUNT_PATTERN = r"^ *-?[0-9]+ *\z"

RECORD_LIST_TYPE = "array<map<string,string>>"

# Follows the record in the list it is parsed in, so anything else after the record shows.
END_OF_RECORD = '{"\\u001fend of record":""}'

# Numbers that a parser writes anew (1.50, 1e2, -0), and a number as written after its key.
REWRITTEN_NUMBER = r'"\s*+:\s*+(?:-0|-?[0-9]++[.eE])'
NUMBER_AFTER_KEY = r'"\E\s*:\s*(-?[0-9][0-9.eE+-]*)'


def record_map(record: Column) -> Column:
    """The record's keys and values, numbers as written; null unless the text is one JSON object and nothing more.

    A parser stops at the end of the first value. So the record is read as the first of two
    elements of a list; the list ends early or grows if anything follows the object. The one
    parse is passed on through a lambda, as repeated uses of its column would repeat it.
    """
    parsed = F.from_json(
        F.concat(F.lit("["), record, F.lit(f",{END_OF_RECORD}]")),
        RECORD_LIST_TYPE,
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    return F.transform(F.array(parsed), lambda p: _only_record(p, record))[0]


def _only_record(parsed: Column, record: Column) -> Column:
    """The first of exactly two parsed elements, with its numbers as written."""

    def as_written(key: Column, value: Column) -> Column:
        after_key = F.concat(F.lit('"\\Q'), key, F.lit(NUMBER_AFTER_KEY))
        written = F.filter(
            F.call_function("regexp_extract_all", record, after_key, F.lit(1)),
            lambda number: number.try_cast("double") == value.try_cast("double"),
        )
        return F.coalesce(F.try_element_at(written, F.lit(-1)), value)

    alone = F.when((F.size(parsed) == 2) & F.map_contains_key(parsed[1], "\x1fend of record"), parsed[0])
    return F.when(record.rlike(REWRITTEN_NUMBER), F.transform_values(alone, as_written)).otherwise(alone)


def record_value(fields: Column, key: Column) -> Column:
    """Text of ``fields[key]``; null when the key is null or absent or the value is JSON null."""
    return F.when(key.isNotNull(), F.try_element_at(fields, key))


def parse_wall_clock(text: Column) -> Column:
    """``TIMESTAMP_NTZ`` of a delivered date text, or null if it is malformed or not a real time.

    The date must match :data:`DATE_PATTERN` and name a real calendar day and
    time of day (no 30 February, no hour 24, no second 60). No zone applies:
    the hour skipped by a spring clock change is still a valid wall-clock time.
    """
    seconds = F.substring(text, 18, 9)
    parsed = F.try_make_timestamp_ntz(
        F.substring(text, 1, 4).cast("int"),
        F.substring(text, 6, 2).cast("int"),
        F.substring(text, 9, 2).cast("int"),
        F.substring(text, 12, 2).cast("int"),
        F.substring(text, 15, 2).cast("int"),
        seconds.cast("decimal(8,6)"),
    )
    return F.when(
        text.rlike(DATE_PATTERN) & (F.substring(text, 18, 2) < F.lit("60")), parsed
    )


def parse_count(text: Column) -> Column:
    """``BIGINT`` of a count text, or null when the text is not a whole number in range."""
    return F.when(text.rlike(COUNT_PATTERN), F.trim(text).try_cast("long"))


def count_is_valid(text: Column) -> Column:
    """True when a count text is absent or a whole number: the record can be cleaned."""
    return text.isNull() | parse_count(text).isNotNull()
