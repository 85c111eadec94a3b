"""Composition of SQL text from named parts.

Equivalent SQL kept beside a query is written as plain SELECT statements
that read other parts by name; ``with_views`` chains them as common table
expressions in dependency order.
"""

from __future__ import annotations

from collections.abc import Sequence


def with_views(views: Sequence[tuple[str, str]], final: str) -> str:
    """``WITH name AS (sql), ... final``; a name may read the names before it."""
    seen: set[str] = set()
    parts = []
    for name, sql in views:
        if name in seen:
            continue
        seen.add(name)
        parts.append(f"{name} AS (\n{sql.strip()}\n)")
    if not parts:
        return final
    return "WITH " + ",\n".join(parts) + "\n" + final
