"""Shell-style lineage globs: ``*``, ``?``, ``[set]`` and ``[!set]``; everything else is literal."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import lit

from varitide.functions.text import regex_literal

# Matches a complete character class (whose first member may be "]") or any single character.
_GLOB_ELEMENT = re.compile(r"\[(?:!.|[^!])[^\]]*\]|.", re.DOTALL)
_SET_MEMBER = re.compile(r"(.)(?:-(.))?", re.DOTALL)
_LITERAL_PREFIX = re.compile(r"[^*?\[]*")


def _char_class_to_regex(body: str) -> str:
    negated = body.startswith("!")
    ranges = [
        (low, high or low) for low, high in _SET_MEMBER.findall(body.removeprefix("!"))
    ]
    members = "".join(
        f"{regex_literal(low)}-{regex_literal(high)}"
        for low, high in ranges
        if low <= high
    )
    if not members:
        return "." if negated else "(?!)"
    return f"[^{members}]" if negated else f"[{members}]"


def glob_regex(glob: str) -> str:
    """Translate a glob into an equivalent Java regular expression."""
    segments = [""]
    for token in _GLOB_ELEMENT.findall(glob):
        if token == "*":
            segments.append("")
        elif token == "?":
            segments[-1] += "."
        elif len(token) > 1:
            segments[-1] += _char_class_to_regex(token[1:-1])
        else:
            segments[-1] += regex_literal(token)
    head, *rest = segments
    # Atomic groups match each inner segment at its first occurrence, which prevents catastrophic
    # backtracking on globs with many wildcards.
    inner = "".join(f"(?>.*?{segment})" for segment in rest[:-1])
    tail = f".*{rest[-1]}" if rest else ""
    return rf"(?s)\A{head}{inner}{tail}\z"


def matches_glob(text: Column, glob: str) -> Column:
    """Check whether the entire text matches. Literals and prefixes allow predicate pushdown."""
    prefix = _LITERAL_PREFIX.match(glob).group()
    if glob == prefix:
        return text == prefix
    if glob == prefix + "*":
        return text.startswith(prefix)
    return text.startswith(prefix) & text.rlike(glob_regex(glob))


def matches_any_glob(text: Column, globs: Iterable[str]) -> Column:
    """Check whether the entire text matches any of the globs; null for null text."""
    if isinstance(globs, str):
        raise TypeError(f"expected a list of globs, not the single text {globs!r}")
    prefixes = {glob: _LITERAL_PREFIX.match(glob).group() for glob in globs}
    if all(glob in (prefix, prefix + "*") for glob, prefix in prefixes.items()):
        return reduce(
            or_, [matches_glob(text, glob) for glob in prefixes] or [lit(False)]
        )
    # An OR containing a regex can't be pushed down to the scan, but an OR of the prefixes can.
    has_prefix = reduce(or_, map(text.startswith, sorted(set(prefixes.values()))))
    return has_prefix & text.rlike(
        "|".join(f"(?:{glob_regex(glob)})" for glob in prefixes)
    )
