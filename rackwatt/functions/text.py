"""SQL expressions for string literals, lookups and pattern matching."""

import re
from collections.abc import Iterable, Mapping

_WHITE_SPACE = " \t\n\r\f\v"


def quote(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return (
        "'"
        + re.sub(
            r"[\x00-\x1f]|\$(?=\{)", lambda match: f"\\u{ord(match[0]):04x}", escaped
        )
        + "'"
    )


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR. An empty input evaluates to false."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND. An empty input evaluates to true."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def is_in(text: str, values: Iterable[str]) -> str:
    """Check whether ``text`` equals one of ``values``."""
    literals = ", ".join(map(quote, values))
    return f"{text} IN ({literals})" if literals else "false"


def translate(text: str, mapping: Mapping[str, str], default: str = "NULL") -> str:
    """Look up ``text`` in ``mapping``, falling back to the ``default`` expression."""
    if not mapping:
        return default
    cases = " ".join(
        f"WHEN {quote(source)} THEN {quote(target)}"
        for source, target in mapping.items()
    )
    return f"CASE {text} {cases} ELSE {default} END"


def strip(text: str) -> str:
    """``text`` without leading and trailing white space."""
    return f"btrim({text}, {quote(_WHITE_SPACE)})"


def full_match(text: str, pattern: str) -> str:
    """Check whether the regex ``pattern`` matches all of ``text``."""
    anchored = rf"\A(?:{pattern})\z"
    return f"{text} RLIKE {quote(anchored)}"


def contains_only(text: str, char_class: str) -> str:
    """Check that all of ``text`` is in a regex character class. A greedy match is faster than a negated search."""
    return full_match(text, f"(?>{char_class}*)")


def _matches_one_glob(text: str, glob: str) -> str:
    # Equality and prefix filters can be pushed down to Parquet, but Spark does not derive them from an escaped LIKE.
    if not re.search(r"[*?]", glob):
        return f"{text} = {quote(glob)}"
    if re.fullmatch(r"[^*?]*\*", glob):
        return f"startswith({text}, {quote(glob[:-1])})"
    if re.fullmatch(r"\*[^*?]*", glob):
        return f"endswith({text}, {quote(glob[1:])})"
    like_pattern = (
        re.sub(r"[\\%_]", r"\\\g<0>", glob).replace("*", "%").replace("?", "_")
    )
    return f"{text} LIKE {quote(like_pattern)}"


def matches_glob(text: str, globs: str | Iterable[str]) -> str:
    """Check whether ``text`` matches any of ``globs``. ``*`` matches any string and ``?`` any single character."""
    return any_of(
        _matches_one_glob(text, glob)
        for glob in ([globs] if isinstance(globs, str) else globs)
    )
