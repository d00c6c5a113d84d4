"""Slow, plain Python versions of what the library does with expressions and joins."""

from collections.abc import Hashable, Iterable
from datetime import date


def day_of(text: str | None) -> date | None:
    """The day written as M/D/YYYY or YYYY-MM-DD."""
    slashed = "/" in (text or "")
    parts = (text or "").split("/" if slashed else "-")
    if len(parts) != 3 or not all(part.isascii() and part.isdigit() for part in parts):
        return None
    year, month, day = (parts[2], *parts[:2]) if slashed else parts
    if len(year) != 4 or not {len(month), len(day)} <= ({1, 2} if slashed else {2}):
        return None
    try:
        return date(int(year), int(month), int(day))
    except ValueError:
        return None


def normalize_text(text: str | None) -> str:
    return "".join(c.upper() if c.isascii() else c for c in text or "" if c != " ")


def fields_of(line: str) -> list[str] | None:
    """The unquoted fields of a well-formed CSV line, read one character at a time."""
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif character == '"':
            if state == "bare":
                return None
            fields[-1] += '"' * (state == "closed")
            state = "closed" if state == "quoted" else "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1] += character
            state = "bare" if state == "start" else state
    return None if state == "quoted" else fields


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        above, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
    return row[-1]


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    """The sets of nodes that the edges join."""
    group = {}
    for a, b in edges:
        small, large = sorted(
            (group.setdefault(a, {a}), group.setdefault(b, {b})), key=len
        )
        if small is not large:
            large |= small
            group.update(dict.fromkeys(small, large))
    return {
        frozenset(members) for members in {id(g): g for g in group.values()}.values()
    }
