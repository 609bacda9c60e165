"""Judging URLs by rules, and by character language models of the URLs that the rules decide."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from impactlens.llm.scratch import scratch_table


@dataclass(frozen=True)
class Rule:
    """A host with a path, as in ``example.net/en/``, and whether URLs there are allowed or blocked."""

    place: str
    verdict: str


RULES = (
    Rule("net/", "block"),
    Rule("example.net/en/", "allow"),
    Rule("example.com/de/", "block"),
    Rule("org/fr/", "allow"),
)

#: Characters that a model sees at once: the one it predicts and up to four before it.
ORDER = 5

#: Weight of the shorter context's forecast, in observations.
SMOOTHING = 2.0

#: Forecast of a character that no context knows.
UNIFORM = 1 / 256


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path; both empty for null and where there is no ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def matching_rule(host: Column, path: Column, rules: Sequence[Rule], field: str) -> Column:
    """``field`` of the longest rule that fits the host or a domain above it and the start of the path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: len(rule.place)):
        rule_host, _, rule_path = rule.place.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(f"/{rule_path}")
        found = F.when(fits, F.lit(getattr(rule, field))).otherwise(found)
    return found


def _grams(text: str, shortest: int) -> Column:
    """The substrings that end at each character of ``text`` after its padding, with ``shortest`` to ``ORDER`` characters."""
    return F.expr(
        f"""flatten(transform(sequence({ORDER}, length({text})), i ->
            transform(sequence({shortest}, {ORDER}), n -> substring({text}, i - n + 1, n))))"""
    )


def gram_scores(labelled: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each ``gram`` of ``ORDER`` characters, the log-likelihood of its last one as accepted less that as rejected.

    ``labelled`` has ``text``, ``verdict`` and ``n`` (URLs that read so). Each
    order's forecast is the share observed after its context, smoothed with
    that of the next shorter context; an unseen context leaves that unchanged.
    """
    seen = (
        labelled.select("verdict", "n", F.explode(_grams("text", 1)).alias("gram"))
        .groupBy("gram")
        .agg(
            F.sum(F.when(F.col("verdict") == "allow", F.col("n")).otherwise(0)).alias("allow"),
            F.sum(F.when(F.col("verdict") == "block", F.col("n")).otherwise(0)).alias("block"),
        )
    )
    context = F.expr("substring(gram, 1, length(gram) - 1)")
    contexts = seen.groupBy(context.alias("key")).agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
    counts = seen.select(F.lit(True).alias("whole"), F.col("gram").alias("key"), "allow", "block").unionByName(
        contexts.withColumn("whole", F.lit(False))
    )
    parts = wanted.select("gram", F.explode(F.expr(f"sequence(1, {ORDER})")).alias("n")).select(
        "gram",
        "n",
        F.explode(
            F.expr(
                """array(struct(true as whole, right(gram, n) as key),
                         struct(false as whole, substring(right(gram, n), 1, n - 1) as key))"""
            )
        ).alias("part"),
    )
    orders = (
        parts.select("gram", "n", "part.*")
        .join(counts, ["whole", "key"], "left")
        .groupBy("gram", "n")
        .agg(
            *[
                F.sum(F.when(F.col("whole") == whole, F.coalesce(F.col(verdict), F.lit(0)))).cast("double").alias(f"{name}_{verdict}")
                for verdict in ("allow", "block")
                for whole, name in ((True, "seen"), (False, "context"))
            ]
        )
        .groupBy("gram")
        .agg(F.sort_array(F.collect_list(F.struct("n", "seen_allow", "context_allow", "seen_block", "context_block"))).alias("orders"))
    )

    def forecast(verdict: str) -> Column:
        return F.aggregate(
            "orders",
            F.lit(UNIFORM),
            lambda shorter, x: (x[f"seen_{verdict}"] + SMOOTHING * shorter) / (x[f"context_{verdict}"] + SMOOTHING),
        )

    return orders.select("gram", (F.log(forecast("allow")) - F.log(forecast("block"))).alias("score"))


def best_threshold(scored: DataFrame) -> float:
    """The score that best parts allowed from blocked URLs, both sides counting the same; 0 without either.

    Scores are rounded to hundredths, so their counts are few however many URLs there are.
    """
    rows = scored.groupBy(F.round("score", 2).alias("score"), "verdict").agg(F.sum("n").alias("n")).collect()
    total = {v: sum(r.n for r in rows if r.verdict == v) for v in ("allow", "block")}
    if not all(total.values()):
        return 0.0
    best, threshold, share = 0.0, 0.0, 0.0
    by_score: dict[float, float] = {}
    for row in rows:
        by_score[row.score] = by_score.get(row.score, 0) + (1 if row.verdict == "block" else -1) * row.n / total[row.verdict]
    in_order = sorted(by_score)
    for score, following in zip(in_order, [*in_order[1:], in_order[-1]], strict=True):
        share += by_score[score]
        if share > best:
            best, threshold = share, (score + following) / 2  # the middle of the gap
    return threshold


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per page: ``host``, ``path``, the ``rule`` that decides it (or null), ``verdict`` and ``score``.

    Where no rule fits, the verdict follows the URL's score: how much likelier
    its characters are under a model of the URLs that the rules allow than
    under one of those they block, per character and on a log scale. A fifth
    of the decided URLs is kept from the models and sets the threshold; each
    side's first URL by hash is always fitted, so there are models wherever the
    rules decide URLs both ways. Whole URLs are scored as they are. A null URL
    and one without ``://`` have an empty host and path and score 0. Repeated
    rows are judged alike. Every count covers all pages.
    """
    host, path = host_and_path(F.col(url_column))
    url = F.coalesce(F.col(url_column), F.lit(""))
    split = pages.select(F.col(id_column), host.alias("host"), path.alias("path"), F.concat(F.lit(" " * (ORDER - 1)), url, F.lit(" ")).alias("text"))
    judged = split.select(
        "*",
        matching_rule(F.col("host"), F.col("path"), rules, "place").alias("rule"),
        matching_rule(F.col("host"), F.col("path"), rules, "verdict").alias("ruled"),
    )
    # Equal URLs are scored once.
    texts = scratch_table(
        judged.groupBy("text", F.col("ruled").alias("verdict"))
        .agg(F.count("*").alias("n"))
        .withColumns({"text_id": F.monotonically_increasing_id(), "hash": F.xxhash64("text")}),
        "url-texts",
    )
    decided = texts.where("verdict is not null")
    first = [row[0] for row in decided.groupBy("verdict").agg(F.min("hash")).select("min(hash)").collect()]  # one for each side
    held_back = (F.pmod("hash", F.lit(5)) == 0) & ~F.col("hash").isin(first)
    grams = texts.select("text_id", F.explode(_grams("text", ORDER)).alias("gram"))
    by_gram = scratch_table(gram_scores(decided.where(~held_back), grams.select("gram").distinct()), "gram-scores")
    by_text = grams.join(by_gram, "gram").groupBy("text_id").agg(F.avg("score").alias("score"))
    scores = scratch_table(texts.join(by_text, "text_id").select("text", "score"), "url-scores")
    threshold = best_threshold(decided.where(held_back).join(scores, "text"))
    score = F.coalesce(F.when(F.col("host") != "", F.col("score")), F.lit(0.0))
    return judged.join(scores, "text", "left").select(
        id_column,
        "host",
        "path",
        "rule",
        F.coalesce("ruled", F.when(score < threshold, "block").otherwise("allow")).alias("verdict"),
        score.alias("score"),
    )
