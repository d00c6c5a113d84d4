"""Column expressions for strict parsing of individual CSV lines.

Spark's CSV reader tolerates stray quotes and needs the field count up front. That doesn't suit
delivery validation, where malformed lines must be detected and the column count varies by file.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortflow.functions.text import ColumnOrName, as_column, count_occurrences

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
# A quoted field must be bounded on both sides by a comma or a line boundary.
QUOTED_FIELD = r'"(?<![^,]")(?:[^"]++|"")*+"(?![^,])'
WELL_FORMED_LINE = rf'\A[^"]*+(?:{QUOTED_FIELD}[^"]*+)*+\z'
# Matches a comma and the next field, capturing the field without its enclosing quotes.
NEXT_FIELD = r',"?+((?<=")(?:[^"]++|"")*+|[^,"]*+)"?+'


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into fields, leaving inner quotes escaped. Return null if it is malformed.

    A field is well-formed if it contains no commas or quotes, or is enclosed in quotes with any
    inner quotes doubled.
    """
    line = as_column(line)
    quoted_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(NEXT_FIELD))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(WELL_FORMED_LINE), quoted_fields
    )


def field_count(line: ColumnOrName) -> Column:
    """Count the fields that :func:`split_fields` would return, at less than half the cost."""
    stripped_line = F.regexp_replace(line, QUOTED_FIELD, "")
    return count_occurrences(stripped_line, ",") + F.when(
        ~stripped_line.contains('"'), 1
    )


def is_well_formed(
    line: ColumnOrName, opened: bool = False, unclosed: bool = False
) -> Column:
    """Check whether a line has valid CSV quoting.

    Set ``opened`` if the line starts inside a quoted field, and ``unclosed`` if it ends inside one.
    """
    padded_line = F.concat(F.lit('"' * opened), as_column(line), F.lit('"' * unclosed))
    return padded_line.rlike(WELL_FORMED_LINE)


def strip_carriage_return(line: ColumnOrName) -> Column:
    """Remove the trailing CR left by splitting CRLF-terminated text on LF."""
    line = as_column(line)
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def unquote(field: Column) -> Column:
    """Unescape doubled quotes in a field returned by :func:`split_fields`."""
    return F.replace(field, F.lit('""'), F.lit('"'))
