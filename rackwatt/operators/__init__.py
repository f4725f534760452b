"""``DataFrame -> DataFrame`` operators.

Operators work on two schemas. *Points* have ``measurement``, a ``tags`` map, a ``fields`` map and ``ts_ns``. *Series*
have plain key columns, ``ts_ns``, an arrival sequence number (``seq`` by default) and numeric value columns. Other
columns pass through, and key comparisons are null-safe.
"""
