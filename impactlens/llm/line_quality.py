"""Line-first cleaning: rules judge each line, and a text that loses too much of itself is rejected."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Phrases of page furniture by language; a line that holds one of any language, in any case, is removed.
BOILERPLATE = {
    "en": (
        "all rights reserved",
        "terms of use",
        "terms of service",
        "privacy policy",
        "cookie policy",
        "use cookies",
        "enable javascript",
        "subscribe to our newsletter",
        "sign up for our newsletter",
        "click here to",
    ),
    "de": (
        "alle rechte vorbehalten",
        "nutzungsbedingungen",
        "datenschutzerklärung",
        "verwendet cookies",
        "verwenden cookies",
        "javascript aktivieren",
        "newsletter abonnieren",
        "klicken sie hier",
    ),
    "fr": (
        "tous droits réservés",
        "conditions d'utilisation",
        "politique de confidentialité",
        "utilise des cookies",
        "utilisons des cookies",
        "activer javascript",
        "abonnez-vous à notre newsletter",
        "cliquez ici pour",
    ),
    "es": (
        "todos los derechos reservados",
        "condiciones de uso",
        "política de privacidad",
        "utiliza cookies",
        "utilizamos cookies",
        "activar javascript",
        "suscríbete a nuestro boletín",
        "haga clic aquí",
    ),
}

#: Lines of at most this many words without punctuation are a menu when this many or more follow each other.
MENU_WORDS = 3
MENU_LINES = 5

#: A line with this many separators is a menu or a breadcrumb trail.
NAVIGATION_SEPARATORS = 3
NAVIGATION = r"\s(?:\||>|»|·|/)\s"

#: A text is rejected when the removed lines hold more than this share of its word characters.
MAX_REMOVED_SHARE = 0.5

#: A longer line without a single mark of punctuation is not prose.
UNPUNCTUATED_WORDS = 40

#: A line with more symbols or exclamation marks than this share of its words is noise.
MAX_MARKS_PER_WORD = 0.5
MARKS = r"[#*$%&|<>]+|!!+"


def _words(text: Column) -> Column:
    return F.filter(F.split(text, WORD_BREAK), lambda w: w != "")


PUNCTUATION = r"[.,;:!?…。！？،؟]"


def _holds_any(text: Column, phrases: Sequence[str]) -> Column:
    lowered, found = F.lower(text), F.lit(False)
    for phrase in phrases:
        found = found | lowered.contains(phrase)
    return found


def line_fails(line: Column) -> Column:
    """Whether a line breaks a rule on punctuation, navigation or symbols."""
    navigation = F.regexp_count(line, F.lit(NAVIGATION)) >= NAVIGATION_SEPARATORS
    breaks = F.regexp_count(line, F.lit(WORD_BREAK))
    unpunctuated = ~line.rlike(PUNCTUATION) & (breaks >= UNPUNCTUATED_WORDS)
    noise = F.regexp_count(line, F.lit(MARKS)) > MAX_MARKS_PER_WORD * (breaks + 1)
    return navigation | unpunctuated | noise


def menu_lines(lines: Column) -> Column:
    """A letter for each line: ``m`` within a run of ``MENU_LINES`` or more short lines without punctuation, else another."""
    short = rf"^\s*\S+(\s+\S+){{0,{MENU_WORDS - 1}}}\s*$"
    kinds = F.array_join(F.transform(lines, lambda x: F.when(x.rlike(short) & ~x.rlike(PUNCTUATION), "s").otherwise("t")), "")
    rest = MENU_LINES - 1
    within = "|".join(f"(?<=s{{{n}}})s(?=s{{{rest - n}}})" for n in range(rest + 1))
    return F.when(kinds.contains("s" * MENU_LINES), F.regexp_replace(kinds, within, "m")).otherwise(kinds)


def quality_rules(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int = 10,
    max_repeated_percent: int = 20,
    max_removed_share: float = MAX_REMOVED_SHARE,
    boilerplate: Mapping[str, Sequence[str]] = BOILERPLATE,
) -> DataFrame:
    """One row per document: its counts, whether the base rules fail it, and whether it is kept.

    Words are runs without white space. ``word_chars`` counts their characters,
    ``n_symbols`` characters of ``#*$%&|<>``, ``n_dup_lines`` lines with a word
    that equal an earlier line, ``n_repeat_words`` words inside five-word
    windows found twice or more in the text. ``base_failed``: under ``min_words``
    words, or over ``max_repeated_percent`` percent of them repeated.
    ``removed_chars`` counts the word characters of the lines that the line
    rules remove; a text that passes the base rules is kept unless they exceed
    ``max_removed_share`` of it. They remove lines with a phrase of
    ``boilerplate``, menus (in one line or as a run of short ones), long lines
    without punctuation and lines full of symbols. A null or empty text has no words and fails.
    Every input row gives a row, repeated ones too; other columns are not read.

    All of it is computed within the row by built-in functions: no shuffle.
    """
    phrases = [phrase for of_language in boilerplate.values() for phrase in of_language]
    text = docs.select(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")).alias("t"))
    words = text.select(
        id_column,
        _words(F.col("t")).alias("w"),
        F.filter(F.split("t", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.length(F.regexp_replace("t", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("t", WORD_BREAK, "")).cast("long").alias("word_chars"),
        _holds_any(F.col("t"), phrases).alias("has_phrase"),  # few do, and only theirs are looked for line by line
    )
    # As arguments, menus and phrases are looked for once a text; inside the function they would be for each line.
    phrased = F.when(F.col("has_phrase"), F.transform("lines", lambda line: _holds_any(line, phrases))).otherwise(F.array().cast("array<boolean>"))
    judged = F.arrays_zip(F.col("lines").alias("line"), F.split(menu_lines(F.col("lines")), "").alias("menu"), phrased.alias("phrased"))
    hashed = words.select(
        id_column,
        F.size("w").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(
            """case when size(w) < 5 then array() else
               transform(sequence(0, size(w) - 5), i -> xxhash64(w[i], w[i + 1], w[i + 2], w[i + 3], w[i + 4])) end"""
        ).alias("grams"),
        F.aggregate(
            F.filter(
                judged,
                lambda x: (x["menu"] == "m") | F.coalesce(x["phrased"], F.lit(False)) | line_fails(x["line"]),
            ),
            F.lit(0).cast("long"),
            lambda total, x: total + F.length(F.regexp_replace(x["line"], WORD_BREAK, "")),
        ).alias("removed_chars"),
    )
    # Only texts with a repeated window pay for sorting their windows.
    ranked = hashed.withColumn(
        "ranked",
        F.expr(
            """case when size(array_distinct(grams)) < size(grams)
               then array_sort(transform(grams, (g, i) -> struct(g as g, i as i))) end"""
        ),
    )
    starts = ranked.withColumn(
        "starts",
        F.expr(
            """sort_array(filter(transform(ranked, (x, j) ->
                 case when (j > 0 and ranked[greatest(j - 1, 0)].g = x.g)
                        or (j < size(ranked) - 1 and ranked[least(j + 1, size(ranked) - 1)].g = x.g)
                      then x.i end), i -> i is not null))"""
        ),
    )
    counted = starts.withColumn(
        "n_repeat_words",
        F.expr(
            """coalesce(aggregate(transform(starts, (s, j) ->
                 case when j = size(starts) - 1 then 5 else least(5, starts[least(j + 1, size(starts) - 1)] - s) end),
                 0L, (total, n) -> total + n), 0L)"""
        ),
    )
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")
    )
    return counted.select(
        id_column,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("removed_chars") <= max_removed_share * F.col("word_chars"))).alias("kept"),
        "removed_chars",
    )
