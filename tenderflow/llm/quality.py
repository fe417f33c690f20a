"""Document quality by weak supervision.

Simple rules look at a text and vote that it is good, vote that it is bad, or abstain.
No rule is trusted outright: expectation-maximisation estimates from the votes alone how
often each rule votes that way on good and on bad texts, and the posterior probability of
a good text replaces a list of filters that all have to pass.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderflow.llm.common import NOT_SPACE, bind, row_of, stored, words_of

WINDOW = 5

# Letters and digits, between the punctuation that prose puts around words.
PLAIN_WORD = (r"^[\p{Ps}\p{Pi}\p{Pf}\"'¿¡]*[\p{L}\p{M}\p{N}]+([-–—'’.,:/。，、：；！？]+[\p{L}\p{M}\p{N}]+)*"
              r"[\p{Pe}\p{Pi}\p{Pf}\"'.,;:!?…。，、！？]*$")

GOOD, ABSTAIN, BAD = 1, 0, -1


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of five consecutive words which occurs at least twice in the text."""
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

    def repeated_starts(ranked: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ranked, i)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(ranked, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["p"]))

    def of_hashes(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("p"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            bind(bind(ranked, repeated_starts), covered))

    def of_words(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW),
                              lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))
        return F.when(F.size(w) > WINDOW, bind(windows, of_hashes)).otherwise(F.lit(0))

    return bind(words, of_words)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: the row itself as ``doc`` and the counts that the rules look at.

    NULL and empty texts have no words and zero counts.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    return (docs.select(row_of(docs), body.alias("_text"), words_of(body).alias("_words"))
            .select("doc",
                    F.size("_words").cast("long").alias("n_words"),
                    F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
                    F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                    bind(F.filter(F.split("_text", "\n", -1), lambda x: x.rlike(NOT_SPACE)),
                         lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                    _repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
                    F.size(F.filter("_words", lambda w: ~w.rlike(PLAIN_WORD))).cast("long").alias("n_odd_words"),
                    F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
                    F.regexp_count("_text", F.lit(r"!")).cast("long").alias("n_shouts"),
                    F.regexp_count("_text", F.lit(r"[.?!;:]")).cast("long").alias("n_stops")))


def votes() -> dict[str, Column]:
    """The rules: +1 says good, -1 says bad, 0 abstains.

    Each leaves a gap between its two thresholds, where it has nothing to say; texts of
    fewer than 20 words give ratios too little to go by, so most rules abstain there.
    Common kinds of junk trip two rules, because a lone bad vote may be the rule's own fault.
    """
    chars, words = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    enough = F.col("n_words") >= 20

    def share(value: Column, good: float, bad: float) -> Column:
        return F.when(enough & (value > bad), BAD).when(enough & (value <= good), GOOD).otherwise(ABSTAIN)

    return {
        "symbols": share(F.col("n_symbols") / chars, 0.01, 0.05),
        "odd_words": share(F.col("n_odd_words") / words, 0.10, 0.30),
        "capitals": share(F.col("n_upper") / chars, 0.10, 0.40),
        "shouting": share(F.col("n_shouts") / words, 0.05, 0.30),
        "repeats": share(F.col("n_repeat_words") / words, 0.05, 0.20),
        "repeated_lines": share(F.col("n_dup_lines") * 20 / words, 0.10, 1.00),
        "long_words": share(chars / words, 9.0, 15.0),
        "sentences": F.when(enough & (F.col("n_words") >= 200) & (F.col("n_stops") == 0), BAD)
                      .when(F.col("n_stops") * 60 >= F.col("n_words"), GOOD).otherwise(ABSTAIN),
        "length": F.when(F.col("n_words") < 5, BAD).when(enough, GOOD).otherwise(ABSTAIN),
    }


@dataclass(frozen=True)
class VoteModel:
    """How often each rule votes bad, among its votes, on good and on bad texts."""

    good_share: float
    bad_if_good: dict[str, float]
    bad_if_bad: dict[str, float]

    def posterior(self) -> Column:
        """Probability of a good text, given the votes in the columns named like the rules."""
        odds = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for rule, g in self.bad_if_good.items():
            b = self.bad_if_bad[rule]
            odds = odds + (F.when(F.col(rule) == BAD, math.log(g / b))
                           .when(F.col(rule) == GOOD, math.log((1 - g) / (1 - b))).otherwise(0.0))
        return 1 / (1 + F.exp(-odds))


def fit(measured: DataFrame, rounds: int = 12, false_rate: float = 0.02, false_votes: float = 100.0,
        true_rate: float = 0.25, true_votes: float = 20.0) -> VoteModel:
    """Estimate the rules' accuracies by expectation-maximisation over all documents.

    Documents with the same votes are counted together first: nine rules with three
    answers leave at most 19,683 rows, whatever the size of the corpus.  Every round is one
    aggregation over them that returns one row of sums.

    Each rule is first taken to fault ``false_rate`` of good texts and ``true_rate`` of bad
    ones.  These guesses say which class is which, and weigh as much as ``false_votes`` and
    ``true_votes`` votes: more votes than that outweigh them, so a rule that often faults
    good texts loses its say.
    """
    rules = votes()
    counted = stored(measured.select(*[v.alias(k) for k, v in rules.items()]).groupBy(*rules).agg(F.count("*").alias("n")).coalesce(1),
                     "vote-counts")
    model = VoteModel(0.8, dict.fromkeys(rules, false_rate), dict.fromkeys(rules, true_rate))
    for _ in range(rounds):
        good = F.col("n") * F.col("_p")
        bad = F.col("n") * (1 - F.col("_p"))
        sums = [F.sum(good).alias("good"), F.sum(bad).alias("bad")]
        for rule in rules:
            for name, weight in (("good", good), ("bad", bad)):
                sums += [F.sum(F.when(F.col(rule) == BAD, weight)).alias(f"{rule}_{name}_bad"),
                         F.sum(F.when(F.col(rule) != ABSTAIN, weight)).alias(f"{rule}_{name}_all")]
        found = counted.withColumn("_p", model.posterior()).agg(*sums).first()

        def rates(name: str, prior: float, weight: float) -> dict[str, float]:
            return {r: ((found[f"{r}_{name}_bad"] or 0) + prior * weight) / ((found[f"{r}_{name}_all"] or 0) + weight) for r in rules}

        model = VoteModel(((found["good"] or 0) + 1) / ((found["good"] or 0) + (found["bad"] or 0) + 2),
                          rates("good", false_rate, false_votes), rates("bad", true_rate, true_votes))
    return model


def judge(measured: DataFrame, model: VoteModel, threshold: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``quality`` (probability of a good text) and ``kept``.

    A text fails outright with fewer than 10 words or more than a fifth of its words in
    repeated windows; any other is kept if its posterior reaches ``threshold``.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (measured.select("*", *[v.alias(k) for k, v in votes().items()])
            .withColumn("quality", model.posterior())
            .select(*measured.columns, failed.alias("base_failed"), "quality",
                    (~failed & (F.col("quality") >= threshold)).alias("kept")))


def quality_rules(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Measure, fit and judge all documents; one row per input row, with the row itself in ``doc``.

    The measures are written once and serve both the fit and the verdicts.  Select the
    columns you need from ``docs`` before the call: they are written along.  An empty
    table gives an empty result; repeated rows are judged alike.
    """
    measured = stored(measure(docs, text), "quality-measures")
    return judge(measured, fit(measured), threshold)


def keep_good(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns unchanged."""
    return quality_rules(docs, text, threshold).filter("kept").select("doc.*")
