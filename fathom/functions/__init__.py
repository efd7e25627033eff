"""Column expressions shared by the sources and operators. All run inside the JVM."""

from fathom.functions.cells import DECIMAL_PATTERN, WHITESPACE, is_decimal, split_cells, trim_ws
from fathom.functions.keys import seeded_unit
from fathom.functions.text import space_words, utf8_text

__all__ = [
    "DECIMAL_PATTERN",
    "WHITESPACE",
    "is_decimal",
    "split_cells",
    "trim_ws",
    "seeded_unit",
    "space_words",
    "utf8_text",
]
