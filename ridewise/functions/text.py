"""Text expressions: null tokens, whitespace stripping, ids and title case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridewise.schemas import NULL_TOKENS, WHITESPACE

# Printable ASCII with nothing to strip. Most values look like this, and telling so is
# quicker than looking for all of Unicode's white space.
_TRIMMED = r"\A[!-~](?:[ -~]*[!-~])?\z"


def null_if_token(col: Column) -> Column:
    """NULL when the value is exactly one of the CSV null tokens."""
    return F.when(~col.isin(NULL_TOKENS), col)


def strip_text(col: Column) -> Column:
    """Remove leading and trailing whitespace of any kind, Unicode included.

    ``trim`` only removes spaces; tabs, newlines and no-break spaces must go
    as well, so the full whitespace set is passed to ``btrim``.
    """
    return F.when(col.rlike(_TRIMMED), col).otherwise(F.btrim(col, F.lit(WHITESPACE)))


def standardize_id(col: Column) -> Column:
    """Drop every double quote, then strip. Case and inner spaces stay."""
    stripped = F.btrim(F.replace(col, F.lit('"'), F.lit("")), F.lit(WHITESPACE))
    return F.when(col.rlike(r"\A[!#-~]+\z"), col).otherwise(stripped)


# A private-use character marks word starts inserted by ``title_case``.
_WORD_MARK = "\ue000"


def title_case(col: Column) -> Column:
    """Upper-case the first letter of each run of letters and lower-case the rest.

    Any non-letter starts a new word, so ``sector 29a`` becomes ``Sector 29A``
    and ``e-bike`` becomes ``E-Bike``; ``initcap`` alone only starts words after
    a space. A marker and a space are put after every non-letter, ``initcap``
    capitalises the letter that follows each space, and the markers with their
    spaces are removed again. All steps are built-in, code-generated
    expressions. A dotted capital I is two characters in lower case, and becomes one
    again where it starts a word. Plain words with spaces between them need none of this.
    """
    marked = F.initcap(F.regexp_replace(col, r"(\P{L})", "$1" + _WORD_MARK + " "))
    dotted = F.when(col.contains("İ"), F.regexp_replace(marked, f"I\u0307(?!{_WORD_MARK})", "İ")).otherwise(marked)
    return F.when(col.rlike("^[A-Za-z ]*$"), F.initcap(col)).otherwise(F.replace(dotted, F.lit(_WORD_MARK + " "), F.lit("")))


def standardize_category(col: Column) -> Column:
    """Stripped, title-cased category text; the literal text ``nan`` is NULL."""
    stripped = strip_text(col)
    return F.when(stripped != F.lit("nan"), title_case(stripped))
