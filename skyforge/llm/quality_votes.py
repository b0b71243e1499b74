"""Quality by weak supervision: rules vote on each document, and their agreement sets their weight.

Every rule votes "good", "bad" or abstains. Expectation-maximisation over the counts of vote
patterns estimates, without labels, how each rule votes on good and on bad documents; a document is
kept when its posterior probability of being good reaches ``keep_at``. Several rules see the same kind of
fault in different ways, so a single false alarm is outvoted while real faults are confirmed. The statistics,
votes and posteriors are column expressions; the driver sees only the pattern counts, at most 3^rules rows.

Null and empty texts have no words: all their counts are 0, and they fail the base test. An empty
table gives an empty result. Repeated rows each get their own, equal, result. Columns other than the
id and the text are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyforge.llm.documents import staged

WORD_BREAK = r"[ \t\n\x0B\f\r]+"
WINDOW = 8  # words; the doubling in text_statistics builds exactly this length
GOOD, BAD, ABSTAIN = "g", "b", "-"

#: Rule: (measure, votes good up to, votes bad from)
RULES = {
    "symbols": ("n_symbols / n_words", 0.05, 0.2),
    "odd_words": ("n_odd_words / n_words", 0.2, 0.4),
    "repeated_words": ("n_repeat_words / n_words", 0.05, 0.2),
    "repeated_lines": ("n_dup_lines / n_lines", 0.1, 0.3),
    "capitals": ("n_capitals / word_chars", 0.1, 0.4),
    "shouting": ("n_shouts / n_words", 0.05, 0.2),
    "digits": ("n_digits / word_chars", 0.1, 0.3),
    "long_sentences": ("n_words / n_sentences", 40.0, 100.0),
    "long_words": ("word_chars / n_words", 12.0, 20.0),
}

_SPACE = r" \t\n\x0B\f\r"
#: A word of letters, with the marks that prose puts around words.
PLAIN_WORD = rf"(?<![^{_SPACE}])[\"'(«„“¿¡]*+[\p{{L}}\p{{M}}'’-]++[.,;:!?…)\"'»“”]*+(?![^{_SPACE}])"
SENTENCE_END = rf"[.!?…][\"')»“”]*+(?![^{_SPACE}])"


def _count(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def _joined(hashes: str, step: int) -> Column:
    """Hashes of runs of words, each joined with the equally long run ``step`` words later. Runs cut
    short by the end of the text equal no others, as they have a length of their own."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with the counts that the rules use."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    df = docs.select(F.col(id_column), text.alias("text"))
    df = df.select(
        id_column,
        F.array_remove(F.split("text", WORD_BREAK), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: F.regexp_like(x, F.lit(r"[^ \t\n\x0B\f\r]"))).alias("lines"),
        F.regexp_replace("text", r"[^#*$%&|<>!0-9\p{Lu}]+", "").alias("marks"),
        F.regexp_count("text", F.lit(PLAIN_WORD)).alias("n_plain_words"),
        (F.regexp_count("text", F.lit(SENTENCE_END)) + 1).cast("long").alias("n_sentences"),  # the last may be open
    )
    df = df.select(
        id_column,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count(F.col("marks"), "#*$%&|<>").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _count(F.col("marks"), r"\p{Lu}").alias("n_capitals"),
        _count(F.col("marks"), "!").alias("n_shouts"),
        _count(F.col("marks"), "0-9").alias("n_digits"),
        (F.size("words") - F.col("n_plain_words")).cast("long").alias("n_odd_words"),
        "n_sentences",
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    others = [c for c in df.columns if c != "hashes"]
    df = df.select(*others, _joined("hashes", 1).alias("hashes"))
    df = df.select(*others, _joined("hashes", 2).alias("hashes"))
    # A window of eight words can only repeat where one of four does.
    df = df.select(*others, F.when(F.size("hashes") > F.size(F.array_distinct("hashes")), _joined("hashes", 4)).alias("windows"))
    # Only texts in which a window repeats pay for the sort that finds where.
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    df = df.select(*others, F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))).alias("placed"))
    df = df.select(*others, F.sort_array(F.transform(
        F.filter("placed", lambda x, i: F.coalesce(F.get("placed", i - 1)["h"] == x["h"], F.lit(False))
                 | F.coalesce(F.get("placed", i + 1)["h"] == x["h"], F.lit(False))),
        lambda x: x["at"])).alias("places"))
    covered = F.aggregate(
        "places", F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, p: F.struct((a["n"] + F.least(F.lit(WINDOW), p - a["last"])).alias("n"), p.alias("last")))
    return df.select(*others, F.coalesce(covered["n"], F.lit(0)).cast("long").alias("n_repeat_words"))


def _votes(rules: dict[str, tuple[str, float, float]]) -> Column:
    """One letter for each rule, in order; a measure without a base (0 / 0) abstains."""
    letters = []
    for measure, good, bad in rules.values():
        value = F.expr(f"try_divide({measure.replace(' / ', ', ')})")
        letters.append(F.when(value >= bad, BAD).when(value <= good, GOOD).otherwise(ABSTAIN))
    return F.concat(*letters)


def estimate_rules(patterns: dict[str, int], rounds: int = 200, trust: float = 0.7, weight: float = 0.01) -> dict[str, float]:
    """The probability that a document with each vote pattern is good.

    Documents are good or bad, and the rules vote independently on each kind. The estimate starts from the
    share of good votes in a pattern. Each round estimates every rule's vote rates on both kinds, hence how far its votes
    can be trusted, then the documents' kinds from all votes. Every rule starts as right in ``trust`` of
    all cases, which counts as much as the share ``weight`` of all documents: this tells good from bad where faults are rare."""
    belongs = {p: (p.count(GOOD) + 1) / (p.count(GOOD) + p.count(BAD) + 2) for p in patterns}
    prior = weight * sum(patterns.values()) + 1
    for _ in range(rounds):
        odds = dict.fromkeys(patterns, 0.0)  # logarithm of good against bad
        for sign, right, wrong in ((1, GOOD, BAD), (-1, BAD, GOOD)):
            members = {p: n * (belongs[p] if sign > 0 else 1 - belongs[p]) for p, n in patterns.items()}
            size = sum(members.values())
            for k in range(len(next(iter(patterns), ""))):
                cast = {right: prior * trust, wrong: prior * (1 - trust) / 2, ABSTAIN: prior * (1 - trust) / 2}
                for p, n in members.items():
                    cast[p[k]] += n
                for p in patterns:
                    odds[p] += sign * math.log(cast[p[k]] / (size + prior))
            for p in patterns:
                odds[p] += sign * math.log(size + 1)
        new = {p: 1 / (1 + math.exp(-max(x, -700.0))) for p, x in odds.items()}
        moved = max((abs(new[p] - belongs[p]) for p in patterns), default=0.0)
        belongs = new
        if moved < 1e-6:
            break
    return belongs


def vote_on_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    rules: dict[str, tuple[str, float, float]] = RULES, keep_at: float = 0.5) -> DataFrame:
    """The statistics of each document, its votes, ``base_failed``, ``probability`` and ``kept``.

    The rules are judged on the documents that pass the base test, as only those depend on them."""
    votes = text_statistics(docs, id_column, text_column).withColumn("votes", _votes(rules))
    votes = votes.withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    votes = staged(votes, "quality-votes")
    good = estimate_rules({r["votes"]: r["n"] for r in votes.groupBy("votes").agg(F.count_if(~F.col("base_failed")).alias("n")).collect()})
    table = docs.sparkSession.createDataFrame(list(good.items()), "votes string, probability double")
    # At most 3^rules short rows, whatever the number of documents.
    return votes.join(F.broadcast(table), "votes", "left").withColumn(
        "kept", ~F.col("base_failed") & (F.col("probability") >= keep_at))
