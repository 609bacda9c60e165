"""Terms that the machine-learning vocabulary may lack.

The vocabulary is a fixed list matched exactly, so other spellings and newer
terms count as not machine learning. Both show in the corpus: the former
resemble a term of the list, the latter keep company with its terms.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from impactlens.functions import columns as C
from impactlens.functions import rules
from impactlens.session import checkpoint_root

#: Terms shorter than this have too many unrelated neighbours one character away.
SHORTEST_MISSPELT = 5


def _plain(text: Column) -> Column:
    return F.replace(F.lower(text), F.lit(" "), F.lit(""))


def variant_of(concept: Column, vocabulary: Sequence[str] = rules.ML_VOCABULARY) -> Column:
    """The term that ``concept`` spells otherwise: in case and spaces, else by one character; NULL if none."""
    same = [F.when(_plain(concept) == _plain(F.lit(term)), F.lit(term)) for term in sorted(vocabulary)]
    near = [
        F.when(F.levenshtein(_plain(concept), _plain(F.lit(term)), 1) == 1, F.lit(term))
        for term in sorted(vocabulary)
        if len(term.replace(" ", "")) >= SHORTEST_MISSPELT
    ]
    return F.coalesce(*same, *near)


def _surprise(count: Column, expected: Column) -> Column:
    return F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)


def vocabulary_candidates(documents: Sequence[DataFrame], vocabulary: Sequence[str] = rules.ML_VOCABULARY) -> DataFrame:
    """Per concept outside the vocabulary: documents holding it, and how strongly it goes with the vocabulary's terms.

    Each frame of ``documents`` has a row per document, with ``concepts``. A
    document is about machine learning if it holds a term of the vocabulary.
    ``association`` is the log-likelihood ratio of "holds the concept" and
    "is about machine learning", which doesn't favour very common concepts as
    plain counts do; it is negative where they avoid each other. Each document
    also counts once under NULL, so one pass over the corpus gives its totals.
    """
    checkpoint_root(documents[0].sparkSession)
    held = [
        d.select(
            F.explode(
                F.array_append(
                    F.array_distinct(F.filter(F.coalesce("concepts.concept", F.array().cast("array<string>")), lambda c: c.isNotNull())),
                    F.lit(None).cast("string"),
                )
            ).alias("concept"),
            C.has_vocabulary_concept("concepts", vocabulary).alias("_is_ml"),
        )
        for d in documents
    ]
    counts = (
        reduce(DataFrame.unionAll, held)
        .groupBy("concept")
        .agg(F.count(F.lit(1)).alias("n_documents"), F.count_if("_is_ml").cast("long").alias("n_ml_documents"))
        .checkpoint()
    )
    total = counts.where("concept is null").first()
    n_all, n_ml = (float(total.n_documents), float(total.n_ml_documents)) if total else (0.0, 0.0)

    holding, both = F.col("n_documents").cast("double"), F.col("n_ml_documents").cast("double")
    cells = [
        (both, holding, n_ml),
        (holding - both, holding, n_all - n_ml),
        (n_ml - both, n_all - holding, n_ml),
        (n_all - n_ml - holding + both, n_all - holding, n_all - n_ml),
    ]
    ratio = 2 * reduce(Column.__add__, [_surprise(n, row * F.lit(column) / F.lit(n_all)) for n, row, column in cells])
    signed = F.when(both < holding * n_ml / F.lit(n_all), -ratio).otherwise(ratio)
    return counts.where(F.col("concept").isNotNull() & ~F.col("concept").isin(list(vocabulary))).select(
        "concept",
        "n_documents",
        "n_ml_documents",
        (F.round(signed, 6) + F.lit(0.0)).alias("association"),
        variant_of(F.col("concept"), vocabulary).alias("variant_of"),
    )
