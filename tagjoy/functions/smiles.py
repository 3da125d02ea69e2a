"""Smile scores of post text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text smile, counted without overlaps: ``:))`` is one, ``:-)`` none.
TEXT_SMILE = ":)"

# The smile emoji the sliding job counts, as code points:
# grinning face, grinning face with sweat, grinning squinting face,
# smiling face with halo, smiling face with sunglasses, slightly smiling face,
# bathtub.
SMILE_EMOJI = (0x1F600, 0x1F605, 0x1F606, 0x1F607, 0x1F60E, 0x1F642, 0x1F6C1)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_text_smile(text) -> Column:
    """True when the text holds the literal ``:)``."""
    return _col(text).contains(TEXT_SMILE)


def count_text_smiles(text) -> Column:
    """Non-overlapping ``:)`` in the text; 0 for empty text, null for null.

    Equal to the number of pieces left by splitting at every ``:)``, minus one.
    """
    shorter = F.length(_col(text)) - F.length(F.replace(_col(text), F.lit(TEXT_SMILE), F.lit("")))
    return F.floor(shorter / len(TEXT_SMILE)).cast("long")


def count_emoji_smiles(text, code_points=SMILE_EMOJI) -> Column:
    """Occurrences of the smile emoji code points; 0 for empty text, null for null.

    Modifiers, joiners and variation selectors that follow an emoji add nothing.
    """
    without = F.translate(_col(text), "".join(map(chr, code_points)), "")
    return (F.length(_col(text)) - F.length(without)).cast("long")


def count_code_point(text, code_point: int) -> Column:
    """Occurrences of one code point in the text."""
    return count_emoji_smiles(text, (code_point,))


def code_point_name(code_point: int) -> str:
    """``U+1F600`` style name of a code point."""
    return f"U+{code_point:04X}"
