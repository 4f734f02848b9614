"""Building wide expressions as SQL text.

Operators that generate hundreds of expressions (all variable pairs, all
measures) write them as SQL text and hand them to Spark in one call, so
building the plan does not cost a round trip per sub-expression.
"""

from __future__ import annotations


def ident(name: str) -> str:
    """A backtick-quoted column name."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """A single-quoted SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def named_struct(fields: dict[str, str]) -> str:
    return "named_struct(" + ", ".join(f"{text(k)}, {v}" for k, v in fields.items()) + ")"
