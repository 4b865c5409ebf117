"""Text cleaning expressions for raw record values.

Every function returns a Spark ``Column`` built from built-in functions, so
the work stays inside whole-stage code generation.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Every code point that Python's str.strip() treats as white space
# (str.isspace()); raw exports pad keys with tabs and Unicode spaces.
UNICODE_WHITESPACE = "".join(
    ch for ch in map(chr, range(0x110000)) if ch.isspace())

# A plain decimal number: optional sign, digits, optional '.' and digits.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Outcome categories of an enrolment description. Rules run on the stripped,
# upper-cased text and the first rule whose keywords occur wins; anything else,
# null included, is "outros".
OUTCOME_RULES = (
    ("aprovada", ("APROVADO", "DISPENSADO")),
    ("reprovada", ("REPROVADO",)),
    ("trancada", ("TRANCADO", "CANCELADO", "DESISTENCIA")),
    ("indeferido", ("INDEFERIDO",)),
)
OTHER_OUTCOME = "outros"
OUTCOME_CATEGORIES = ("aprovada", "indeferido", "outros", "reprovada", "trancada")

# Status words that mark a student as dropped out.
DROPOUT_KEYWORDS = ("CANCELADO", "DESISTENCIA")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _may_need_strip(col: Column) -> Column:
    """True unless both end characters are printable ASCII (no white space).

    Comparing one-character strings is a byte comparison, far cheaper than a
    set-based trim, and most raw values have nothing to strip.
    """
    first, last = F.substring(col, 1, 1), F.substring(col, -1, 1)
    return (first <= F.lit(" ")) | (last <= F.lit(" ")) | (first > F.lit("~")) | (last > F.lit("~"))


def strip(c: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    col = _col(c)
    return F.when(_may_need_strip(col), F.btrim(col, F.lit(UNICODE_WHITESPACE))).otherwise(col)


def normalize_key(c: ColumnOrName) -> Column:
    """Student key as it identifies a person: stripped and lower-cased."""
    return F.lower(strip(c))


def normalize_header(c: ColumnOrName) -> Column:
    """Column header as jobs address it: stripped and lower-cased."""
    return F.lower(strip(c))


def _ascii_fold(ch: str) -> str:
    return unicodedata.normalize("NFKD", ch).encode("ascii", "ignore").decode("ascii")


@lru_cache(maxsize=1)
def _fold_tables() -> tuple[str, str, dict[str, str]]:
    """Per-character ASCII folding derived from the Unicode database.

    NFKD folding works character by character once combining marks are
    dropped, so it is fully described by what each non-ASCII character folds
    to: one ASCII letter (a ``translate`` pair), several letters (a lookup
    map, used only for strings that contain such a character) or nothing.
    """
    single_src, single_dst, multi = [], [], {}
    for code in range(0x80, 0x110000):
        if 0xD800 <= code <= 0xDFFF:
            continue
        ch = chr(code)
        folded = _ascii_fold(ch)
        if len(folded) == 1:
            single_src.append(ch)
            single_dst.append(folded)
        elif len(folded) > 1:
            multi[ch] = folded
    return "".join(single_src), "".join(single_dst), multi


def fold_ascii(c: ColumnOrName) -> Column:
    """NFKD-decompose and drop every non-ASCII character; null stays null.

    ``Concluído`` becomes ``Concluido`` and ``ﬁ`` becomes ``fi``; characters
    without an ASCII decomposition (``œ``) disappear.
    """
    single_src, single_dst, multi = _fold_tables()
    text = F.translate(_col(c), single_src, single_dst)
    multi_class = "[" + "".join(
        "\\x{%x}" % ord(ch) for ch in sorted(multi)) + "]"
    lookup = F.create_map(*[F.lit(x) for kv in sorted(multi.items()) for x in kv])
    expanded = F.array_join(
        F.transform(F.split(text, ""),
                    lambda ch: F.coalesce(F.try_element_at(lookup, ch), ch)), "")
    # Looking for over a thousand characters takes long, and nearly all texts are ASCII by now.
    other = r"[^\x00-\x7F]"
    text = F.when(text.rlike(other) & text.rlike(multi_class), expanded).otherwise(text)
    return F.regexp_replace(text, other, "")


def fold_status(c: ColumnOrName) -> Column:
    """Status text folded for comparison: stripped, upper-cased, ASCII."""
    return fold_ascii(F.upper(strip(c)))


def categorize_outcome(c: ColumnOrName) -> Column:
    """Map an enrolment description to its outcome category."""
    text = F.upper(strip(c))
    expr = None
    for category, words in OUTCOME_RULES:
        cond = None
        for word in words:
            hit = text.contains(word)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, category) if expr is None else expr.when(cond, category)
    return expr.otherwise(OTHER_OUTCOME)


def contains_dropout_word(c: ColumnOrName) -> Column:
    """True when the text contains a dropout keyword; null for null text."""
    cond = None
    for word in DROPOUT_KEYWORDS:
        hit = _col(c).contains(word)
        cond = hit if cond is None else (cond | hit)
    return cond


def dropout_flag(status: ColumnOrName) -> Column:
    """1 when the upper-cased status names a dropout, else 0 (null gives 0).

    Accents are not removed, so ``DESISTÊNCIA`` does not count.
    """
    return F.when(contains_dropout_word(F.upper(_col(status))), 1).otherwise(0).cast("int")


def parse_number(c: ColumnOrName, decimal_comma: bool = False) -> Column:
    """Parse a plain decimal number; anything else gives null.

    With ``decimal_comma`` every ',' becomes '.' first, so ``7,5`` is 7.5 and
    ``1.234,5`` is null.
    """
    text = _col(c)
    if decimal_comma:
        text = F.translate(text, ",", ".")
    text = strip(text)
    return F.when(text.rlike(NUMBER_PATTERN), text.cast("double"))


def is_unparsable_number(c: ColumnOrName, decimal_comma: bool = False) -> Column:
    """True for a non-null text that :func:`parse_number` rejects."""
    return _col(c).isNotNull() & parse_number(c, decimal_comma).isNull()


def parse_int(c: ColumnOrName) -> Column:
    """Parse a stripped integer text; other texts and overflow give null."""
    text = strip(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def true_text_flag(c: ColumnOrName) -> Column:
    """1 for the exact text ``True``, else 0 (null included)."""
    return F.when(_col(c) == "True", 1).otherwise(0).cast("int")


def t_text_flag(c: ColumnOrName) -> Column:
    """1 for ``t`` after stripping and lower-casing, else 0 (null included)."""
    return F.when(F.lower(strip(c)) == "t", 1).otherwise(0).cast("int")


def is_blank(c: ColumnOrName) -> Column:
    """True for null or for text that is empty after stripping."""
    return _col(c).isNull() | (strip(c) == "")
