"""Column expressions shared by the analyses.

Every helper returns a native Spark ``Column``: the work runs inside the
JVM, mostly within whole-stage code generation, and never row by row in
Python. Array helpers use Spark's higher-order functions so that
per-record logic (a patent's majority classification letter, a record's
mean ML relevance) needs no explode and no shuffle.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from impactlens.functions import rules

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# -- arrays -----------------------------------------------------------------


def array_length(a: ColumnOrName) -> Column:
    """Number of elements, duplicates and NULL elements included; NULL for a NULL array."""
    return F.array_size(_col(a)).cast("long")


def size_or_zero(a: ColumnOrName) -> Column:
    """Number of elements, counting a NULL array as empty."""
    return F.coalesce(F.array_size(_col(a)), F.lit(0)).cast("long")


def zero_to_null(a: ColumnOrName) -> Column:
    """Number of elements, with an empty or NULL array giving NULL (an empty list is unknown)."""
    return F.nullif(size_or_zero(a), F.lit(0).cast("long"))


def join_names(a: ColumnOrName, sep: str = rules.NAME_SEPARATOR) -> Column:
    """Join an array of strings in array order, skipping NULLs; NULL when nothing is left."""
    arr = _col(a)
    return F.when(F.array_size(F.array_compact(arr)) > 0, F.array_join(arr, sep))


# -- concepts ---------------------------------------------------------------


def _in_vocabulary(vocabulary: Sequence[str]):
    terms = list(vocabulary)
    return lambda c: c.getField("concept").isin(terms)


def has_vocabulary_concept(concepts: ColumnOrName, vocabulary: Sequence[str] = rules.ML_VOCABULARY) -> Column:
    """True when some element's concept is a vocabulary term (exact match)."""
    return F.coalesce(F.exists(_col(concepts), _in_vocabulary(vocabulary)), F.lit(False))


def concept_relevance(concepts: ColumnOrName, vocabulary: Sequence[str] = rules.ML_VOCABULARY) -> Column:
    """Mean relevance of the elements whose concept is a vocabulary term.

    Elements with a NULL relevance are skipped; NULL when no matching
    element has a relevance. A term listed twice counts twice.
    """
    in_vocab = _in_vocabulary(vocabulary)
    scored = F.transform(
        F.filter(_col(concepts), lambda c: in_vocab(c) & c.getField("relevance").isNotNull()),
        lambda c: c.getField("relevance"),
    )
    total = F.aggregate(scored, F.lit(0.0), lambda acc, r: acc + r)
    return F.when(F.array_size(scored) > 0, total / F.array_size(scored))


# -- dates ------------------------------------------------------------------

_DAY_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MONTH_FORM = r"^[0-9]{4}-[0-9]{2}\z"
_YEAR_FORM = r"^[0-9]{4}\z"


def _parse_day(s: Column, strict: bool) -> Column:
    return F.to_date(s, "yyyy-MM-dd") if strict else F.try_to_date(s, "yyyy-MM-dd")


def partial_date(s: ColumnOrName, strict: bool = False) -> Column:
    """Normalise a variable-precision publication date.

    Exactly ``yyyy-MM`` gives the first of that month and exactly
    ``yyyy-MM-dd`` that day; a year alone, any other length or padding gives
    NULL. A month or day that does not exist gives NULL, or raises when
    ``strict``.
    """
    s = _col(s)
    return (
        F.when(s.rlike(_DAY_FORM), _parse_day(s, strict))
        .when(s.rlike(_MONTH_FORM), _parse_day(F.concat(s, F.lit("-01")), strict))
    )


def date_precision(s: ColumnOrName) -> Column:
    """``day``, ``month`` or ``none``, matching what :func:`partial_date` resolves."""
    s = _col(s)
    return (
        F.when(s.rlike(_DAY_FORM) & F.try_to_date(s, "yyyy-MM-dd").isNotNull(), F.lit("day"))
        .when(
            s.rlike(_MONTH_FORM) & F.try_to_date(F.concat(s, F.lit("-01")), "yyyy-MM-dd").isNotNull(),
            F.lit("month"),
        )
        .otherwise(F.lit("none"))
    )


def lenient_date(s: ColumnOrName) -> Column:
    """Convert a patent or dataset date string after trimming surrounding spaces.

    ``yyyy-MM-dd`` (a real day) gives that day, ``yyyy-MM`` the first of the
    month and ``yyyy`` the first of January; anything else gives NULL.
    """
    t = F.trim(_col(s))
    return (
        F.when(t.rlike(_DAY_FORM), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(_MONTH_FORM), F.try_to_date(F.concat(t, F.lit("-01")), "yyyy-MM-dd"))
        .when(t.rlike(_YEAR_FORM), F.try_to_date(F.concat(t, F.lit("-01-01")), "yyyy-MM-dd"))
    )


def date_form(s: ColumnOrName) -> Column:
    """Classify a raw date string as ``day``, ``month``, ``year``, ``null`` or ``malformed``.

    Only exact forms count; padding makes a value malformed.
    """
    s = _col(s)
    return (
        F.when(s.isNull(), F.lit("null"))
        .when(s.rlike(_DAY_FORM) & F.try_to_date(s, "yyyy-MM-dd").isNotNull(), F.lit("day"))
        .when(
            s.rlike(_MONTH_FORM) & F.try_to_date(F.concat(s, F.lit("-01")), "yyyy-MM-dd").isNotNull(),
            F.lit("month"),
        )
        .when(s.rlike(_YEAR_FORM), F.lit("year"))
        .otherwise(F.lit("malformed"))
    )


def year_diff(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Calendar-year boundaries crossed between two dates (2020-12-31 to 2021-01-01 is 1)."""
    return (F.year(_col(later)) - F.year(_col(earlier))).cast("long")


def year_end(year: int) -> Column:
    return F.lit(datetime.date(year, 12, 31))


def in_force_at_year_end(start: ColumnOrName, end: ColumnOrName, year: int) -> Column:
    """1 when ``start <= year-12-31 < end``, else 0 (also when a date is NULL)."""
    cut = year_end(year)
    return F.when((_col(start) <= cut) & (_col(end) > cut), F.lit(1)).otherwise(F.lit(0)).cast("long")


def active_flags(start: ColumnOrName, end: ColumnOrName, years: Iterable[int] = rules.COHORT_YEARS) -> dict[str, Column]:
    """``active_Y`` columns, one per year end."""
    return {f"active_{y}": in_force_at_year_end(start, end, y) for y in years}


# -- division ---------------------------------------------------------------


def divide(numerator: ColumnOrName, denominator: ColumnOrName, strict: bool = False) -> Column:
    """Floating division; NULL for a zero denominator unless ``strict``, which raises."""
    n, d = _col(numerator).cast("double"), _col(denominator).cast("double")
    return n / d if strict else F.try_divide(n, d)


# -- patents ----------------------------------------------------------------


def status_group(status: ColumnOrName) -> Column:
    """Legal status to ``Active``, ``Pending`` or ``Patent unknown`` (exact match)."""
    s = _col(status)
    expr = None
    for label, members in rules.STATUS_GROUPS:
        cond = s.isin(list(members))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(rules.UNKNOWN_STATUS))


def jurisdiction_group(code: ColumnOrName) -> Column:
    """Patent office code to its group; anything else, NULL included, is ``Other``."""
    c = _col(code)
    expr = None
    for office, label in rules.JURISDICTION_GROUPS:
        expr = F.when(c == office, F.lit(label)) if expr is None else expr.when(c == office, F.lit(label))
    return expr.otherwise(F.lit(rules.OTHER_JURISDICTION))


def cpc_section_name(code: ColumnOrName) -> Column:
    """Classification section letter to its subject name; NULL for other letters."""
    c = _col(code)
    expr = None
    for letter, name in rules.CPC_SECTIONS:
        expr = F.when(c == letter, F.lit(name)) if expr is None else expr.when(c == letter, F.lit(name))
    return expr


def majority_letter(codes: ColumnOrName) -> Column:
    """The most frequent first character among the non-NULL codes, with its count.

    Returns ``struct<type_code string, n_codes bigint>``; ties go to the lowest
    character in code-point order; NULL when there is no non-NULL code. Done
    per record with array functions, so it needs no shuffle.
    """
    letters = F.transform(F.filter(_col(codes), lambda c: c.isNotNull()), lambda c: F.substring(c, 1, 1))
    ranked = F.transform(
        F.array_distinct(letters),
        lambda letter: F.struct(
            (-F.size(F.filter(letters, lambda x: x == letter))).alias("neg_count"),
            letter.alias("code"),
        ),
    )
    best = F.array_min(ranked)
    return F.when(
        best.isNotNull(),
        F.struct(
            best.getField("code").alias("type_code"),
            (-best.getField("neg_count")).cast("long").alias("n_codes"),
        ),
    )


# -- datasets ---------------------------------------------------------------


def normalised_licence(name: ColumnOrName) -> Column:
    """Licence name upper-cased with every '-' replaced by a space, nothing trimmed."""
    return F.replace(F.upper(_col(name)), F.lit("-"), F.lit(" "))


def licence_severity(name: ColumnOrName) -> Column:
    """Licence text to a rank from 1 (open) to 8 (unrecognised); NULL for a NULL name."""
    norm = normalised_licence(name)
    expr = None
    for rank, patterns in rules.LICENCE_RULES:
        cond = None
        for p in patterns:
            cond = norm.like(p) if cond is None else cond | norm.like(p)
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr.when(norm.isNull(), F.lit(None)).otherwise(F.lit(rules.UNRECOGNISED_LICENCE)).cast("long")


def accessibility(severity: ColumnOrName) -> Column:
    """Severity 1-2 gives 4, 3-4 gives 3, 5-6 gives 2, 7-8 gives 1; NULL stays NULL."""
    s = _col(severity)
    expr = None
    for highest, score in rules.ACCESSIBILITY_BANDS:
        expr = F.when(s <= highest, F.lit(score)) if expr is None else expr.when(s <= highest, F.lit(score))
    return expr.cast("long")


def quartile_score(x: ColumnOrName, q25: ColumnOrName, q50: ColumnOrName, q75: ColumnOrName) -> Column:
    """1 below q25, 2 below q50, 3 below q75, 4 at or above q75; NULL without cuts.

    A value equal to a cut scores in the higher band.
    """
    x, a, b, c = _col(x), _col(q25), _col(q50), _col(q75)
    return (
        F.when(x < a, F.lit(1))
        .when((x >= a) & (x < b), F.lit(2))
        .when((x >= b) & (x < c), F.lit(3))
        .when(x >= c, F.lit(4))
        .cast("long")
    )


def combined_score(relevance_score: ColumnOrName, impact_score: ColumnOrName) -> Column:
    """Mean of two scores with halves rounded up (1 and 4 give 3)."""
    return F.round((_col(relevance_score) + _col(impact_score)) / F.lit(2.0)).cast("long")


def segment_label(combined: ColumnOrName, access: ColumnOrName) -> Column:
    """One of six dataset segments from the combined and accessibility scores."""
    c, a = _col(combined), _col(access)
    accessible = a >= 3
    return (
        F.when((c == 4) & accessible, F.lit(rules.GOLD_STAR))
        .when((c == 3) & accessible, F.lit(rules.SILVER_STAR))
        .when(c.isin(3, 4) & (a < 3), F.lit(rules.DIFFICULT_TO_ACCESS))
        .when((c < 3) & accessible, F.lit(rules.ACCESSIBLE_BUT_IRRELEVANT))
        .when((c < 3) & (a == 2), F.lit(rules.NOT_VERY_PROMISING))
        .when((c < 3) & (a == 1), F.lit(rules.NOT_WORTHWHILE))
    )


def url_host(url: ColumnOrName) -> Column:
    """Lower-cased host of a URL: after the first '://' and before '/', ':', '?' or '#'."""
    u = _col(url)
    return F.when(
        F.instr(u, "://") > 0, F.lower(F.regexp_extract(u, r"://([^/:?#]*)", 1))
    )
