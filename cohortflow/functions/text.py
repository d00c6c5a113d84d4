"""Column expressions for raw strings. Values are never trimmed or case-folded implicitly."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing Column inputs through unchanged."""
    return F.col(column) if isinstance(column, str) else column


def or_blank(text: ColumnOrName) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def is_non_empty(text: ColumnOrName) -> Column:
    """Check that the text is neither null nor empty. The result is never null."""
    return or_blank(text) != ""


def count_occurrences(text: ColumnOrName, character: str) -> Column:
    """Count the occurrences of an ASCII character in the text."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def normalize_text(text: ColumnOrName) -> Column:
    """Remove spaces and uppercase ASCII letters, leaving other characters unchanged."""
    return F.translate(text, ascii_lowercase + " ", ascii_uppercase)


def typo_blocking_key(text: ColumnOrName, num_segments: int, index: Column) -> Column:
    """Return the :func:`typo_blocking_keys` entry at ``index``, in ``[0, 2 * num_segments)``."""
    length = F.length(text) - index % 2
    segment = F.floor(index / 2)
    start, stop = (
        F.floor(length * (segment + offset) / num_segments).cast("int")
        for offset in (0, 1)
    )
    return F.xxhash64(length, start, F.left(text, start), F.right(text, length - stop))


def typo_blocking_keys(text: ColumnOrName, num_segments: int) -> Column:
    """Return an array of blocking keys such that strings one typo apart share at least one key.

    Each key masks one of ``num_segments`` segments of the text. Segment boundaries are computed
    for both the text's length and that length minus one, which covers a substitution, deletion,
    insertion or adjacent transposition. Key generation scales linearly with the text and needs no
    pairwise comparisons.
    """
    indexes = F.sequence(F.lit(0), F.lit(2 * num_segments - 1))
    return F.transform(
        indexes, lambda index: typo_blocking_key(text, num_segments, index)
    )
