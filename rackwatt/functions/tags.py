"""SQL expressions for tag maps and their serialized form. Null or empty tags are always treated as missing."""

import re
from collections.abc import Iterable, Mapping

from rackwatt.functions.text import contains_only, is_in, quote

# Characters that line protocol escapes with a backslash.
_SPECIAL_CHAR_PATTERN = quote(r"[\\, =]")
_ESCAPE_REPLACEMENT = quote(r"\\$0")
# Keys limited to these characters need no escaping and sort the same with or without a trailing "=".
_PLAIN_KEY = "[a-z_]"
_PLAIN_VALUE = r"[^\\, =]"


def tag(name: str, tags: str = "tags") -> str:
    """Return a tag's value, or null if it is missing."""
    value = f"{tags}[{quote(name)}]"
    return f"IF({value} != '', {value}, NULL)"


def escape(text: str) -> str:
    """Escape each backslash, comma, space and equals sign in ``text`` with a backslash."""
    return f"regexp_replace({text}, {_SPECIAL_CHAR_PATTERN}, {_ESCAPE_REPLACEMENT})"


def unescape(text: str) -> str:
    """Reverse ``escape``, treating any character after a backslash as a literal."""
    pattern = quote(r"(?s)\\(.)")
    return f"regexp_replace({text}, {pattern}, '$1')"


def filling(columns: Iterable[str]) -> dict[str, str]:
    """Build tag changes that fill missing tags from columns of the same name."""
    return {name: f"coalesce({tag(name)}, {name})" for name in columns}


def overriding(columns: Iterable[str]) -> dict[str, str]:
    """Build tag changes that overwrite tags with non-null values from columns of the same name."""
    return {name: f"coalesce({name}, {tag(name)})" for name in columns}


def build_tag_renames(mapping: Mapping[str, str]) -> dict[str, str]:
    """Build tag changes that rename tags simultaneously. A source overwrites its target; a missing one is a no-op."""
    fallbacks = {
        target: "NULL" if target in mapping else tag(target)
        for target in mapping.values()
    }
    renamed = {
        target: f"coalesce({tag(source)}, {fallbacks[target]})"
        for source, target in mapping.items()
    }
    return dict.fromkeys(mapping, "NULL") | renamed


def update_tags(changes: Mapping[str, str], tags: str = "tags") -> str:
    """Apply ``changes`` to a tag map, setting each tag to its expression or removing it if that is null or empty."""
    if not changes:
        return tags
    entries = ", ".join(
        f"{quote(name)}, string({value})" for name, value in changes.items()
    )
    unchanged = f"map_filter({tags}, (_key, _text) -> NOT {is_in('_key', changes)})"
    return f"map_concat({unchanged}, map_filter(map({entries}), (_key, _text) -> _text != ''))"


def serialize_tags(tags: str = "tags", changes: Mapping[str, str] | None = None) -> str:
    """Serialize tags as escaped, comma-separated ``key=value`` pairs sorted by key.

    Unlike a map, the result supports comparison, sorting and grouping, and is a valid line protocol tag set.
    Passing ``changes`` here avoids building an intermediate map. Most tags need no escaping and use a fast path.
    """
    changes = changes or {}
    skipped = f"_tag.value = '' OR {is_in('_tag.key', changes)}"
    existing = f"transform(map_entries({tags}), _tag -> IF({skipped}, NULL, concat(_tag.key, '=', _tag.value)))"
    added = (
        f"IF({value} != '', concat({quote(name + '=')}, {value}), NULL)"
        for name, value in changes.items()
    )
    fast_path = (
        f"sort_array(concat({existing}, array({', '.join(added)})))"
        if changes
        else f"sort_array({existing})"
    )

    escaped_pair = f"IF(_tag.value = '', NULL, concat({escape('_tag.key')}, '=', {escape('_tag.value')}))"
    slow_path = f"transform(sort_array(map_entries({update_tags(changes, tags)})), _tag -> {escaped_pair})"

    keys = ", ".join(
        [
            f"map_keys({tags})",
            *(quote(name) for name in changes if re.sub(_PLAIN_KEY, "", name)),
        ]
    )
    values = ", ".join([f"map_values({tags})", *changes.values()])
    keys_are_plain = contains_only(f"concat_ws('', {keys})", _PLAIN_KEY)
    values_are_plain = contains_only(f"concat_ws('', {values})", _PLAIN_VALUE)
    return f"concat_ws(',', IF({keys_are_plain} AND {values_are_plain}, {fast_path}, {slow_path}))"


def extract_serialized_tag(name: str, serialized_tags: str = "tags") -> str:
    """Extract a tag's value from serialized tags, or return null if it is missing."""
    token_pattern = r"(?:[^\\,]+|\\.)*+"
    pattern = quote(
        rf"(?s)\A(?:(?!{re.escape(name)}=){token_pattern},)*+{re.escape(name)}=({token_pattern})"
    )
    return unescape(f"nullif(regexp_extract({serialized_tags}, {pattern}, 1), '')")


def serialize_tag_columns(columns: Iterable[str]) -> str:
    """Serialize string columns as tags, using the column names as keys."""
    pairs = (
        f"IF({name} = '', NULL, concat('{name}=', {escape(name)}))"
        for name in sorted(columns)
    )
    return f"concat_ws(',', {', '.join(pairs)})"


def merge_tags(tags: str, overrides: str) -> str:
    """Merge two tag maps, giving precedence to non-empty values in ``overrides``."""
    return f"map_zip_with({tags}, {overrides}, (_key, _own, _winner) -> IF(_winner != '', _winner, _own))"
