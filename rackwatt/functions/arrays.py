"""Searching arrays, and making maps of them."""


def count_below(ascending: str, value: str) -> str:
    """How many elements of a sorted array are less than ``value``, found by binary search."""
    bits = f"sequence(int(log2(size({ascending}) + 1)), 0)"
    probe = "_below + shiftleft(1, _bit)"
    step = f"IF(try_element_at({ascending}, {probe}) < {value}, {probe}, _below)"
    return f"aggregate({bits}, 0, (_below, _bit) -> {step})"


def all_distinct(array: str) -> str:
    """True if no element of ``array`` occurs twice."""
    return f"size(array_distinct({array})) = size({array})"


def map_from_arrays_keep_last(keys: str, values: str) -> str:
    """A map from parallel arrays that keeps the last of a repeated key, whatever the session's policy for those.

    Either array is evaluated once.
    """
    is_last = "(_any, _at) -> NOT array_contains(slice(_given.keys, _at + 2, size(_given.keys)), _given.keys[_at])"
    lasts = f"map_from_arrays(filter(_given.keys, {is_last}), filter(_given.values, {is_last}))"
    built = f"IF({all_distinct('_given.keys')}, map_from_arrays(_given.keys, _given.values), {lasts})"
    return f"transform(array(named_struct('keys', {keys}, 'values', {values})), _given -> {built})[0]"
