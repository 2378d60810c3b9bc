"""Document quality by weak supervision: rules vote or abstain, and their accuracies are learnt.

No labels are used. Each rule votes good (1) or bad (-1) or abstains (0). Expectation
maximisation estimates how often each rule is right and how many documents are good;
a document's quality is then the posterior probability of good given its votes. Votes
take at most 3**len(RULES) = 243 combinations. Spark counts the documents of each,
and the estimation runs on those counts, whose number doesn't grow with the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.llm.text_columns import with_value, words
from plantwatch.plans.workspace import materialize
from plantwatch.sources.tables import read_table

def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


#: The rules, over a document's measures. Between their two limits they abstain.
RULES = {
    "length": lambda m: _vote(m["n_words"] >= 80, m["n_words"] < 50),
    "symbols": lambda m: _vote(m["n_symbols"] * 50 <= m["n_words"], m["n_symbols"] * 10 > m["n_words"]),
    "word_length": lambda m: _vote(
        m["word_chars"].between(m["n_words"] * 3, m["n_words"] * 9), ~m["word_chars"].between(m["n_words"] * 2, m["n_words"] * 14)
    ),
    "repetition": lambda m: _vote(
        (m["n_repeat_words"] * 10 <= m["n_words"]) & (m["n_dup_lines"] * 20 <= m["n_lines"]),
        (m["n_repeat_words"] * 5 > m["n_words"] * 2) | (m["n_dup_lines"] * 3 > m["n_lines"]),
    ),
    "capitals": lambda m: _vote(m["n_capitals"] * 10 <= m["word_chars"], m["n_capitals"] * 10 > m["word_chars"] * 4),
}
#: A sound rule votes bad on at most this share of the good documents.
MOST_GOOD_REJECTED = 0.01
MAX_ROUNDS = 200


def _repeated_words(of: Column) -> Column:
    """Words inside a 3-word window that occurs at least twice."""
    size = F.size(of)
    windows = F.transform(
        of, lambda w, i: F.struct(F.xxhash64(w, F.get(of, i + 1), F.get(of, i + 2)).alias("hash"), i.alias("at"))
    )
    ordered = F.sort_array(F.slice(windows, 1, size - 2))

    def covered(w: Column) -> Column:
        again = F.filter(w, lambda x, i: (x["hash"] == F.get(w, i - 1)["hash"]) | (x["hash"] == F.get(w, i + 1)["hash"]))
        return F.size(F.array_distinct(F.flatten(F.transform(again, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))))

    return F.when(size < 4, 0).otherwise(with_value(ordered, covered))


def measured(docs: DataFrame) -> DataFrame:
    """The documents with the measures of their whole texts that the rules use, in a column ``measures``.

    A null text counts as one without words. A line is a \\n-separated part with a
    word; n_dup_lines counts lines equal to an earlier one.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(w: Column) -> Column:
        joined = F.array_join(w, "")
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(joined).cast("long").alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        )

    def of_lines(x: Column) -> Column:
        return F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))

    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long")
    capitals = F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long")
    measures = F.struct(
        with_value(words(F.col("text")), of_words).alias("w"),
        with_value(lines, of_lines).alias("l"),
        symbols.alias("n_symbols"),
        capitals.alias("n_capitals"),
    )
    return docs.withColumn("measures", measures).withColumn(
        "measures", F.struct("measures.w.*", "measures.l.*", "measures.n_symbols", "measures.n_capitals")
    )


def judged(docs: DataFrame) -> DataFrame:
    """``measured`` documents with a column ``verdict`` of votes, quality, base_failed and kept.

    ``base_failed`` is true under 50 words or if more than half of the words lie in
    repeated 3-word windows; such a document is never kept. The others are kept if
    their quality is at least one half. A document on which every rule abstains has
    the estimated share of good documents as its quality.

    The measured rows are written to the shared checkpoint folder, so that texts are
    measured once; drop columns that aren't needed before.
    """
    m = F.col("measures")
    votes = F.struct(*(rule(m).cast("int").alias(name) for name, rule in RULES.items()))
    base_failed = (m["n_words"] < 50) | (m["n_repeat_words"] * 100 > m["n_words"] * 50)
    voted = materialize(docs.withColumn("votes", votes), "document_votes")
    # Documents already refused would teach the rules only that faults come together.
    counts = {tuple(row["votes"]): row["count"] for row in voted.where(~base_failed).groupBy("votes").count().collect()}
    quality = _posterior(*_estimated(counts))
    verdict = F.struct("votes", quality.alias("quality"), base_failed.alias("base_failed"), (~base_failed & (quality >= 0.5)).alias("kept"))
    return voted.withColumn("verdict", verdict).drop("votes")


Rates = list[dict[int, tuple[float, float]]]


def _posterior(share: float, rates: Rates) -> Column:
    """The probability of good given the votes."""
    odds = F.lit(share / (1 - share))
    for rule, of_vote in zip(RULES, rates, strict=True):
        ratio = F.create_map(*(F.lit(x) for vote, (good, bad) in of_vote.items() for x in (vote, good / bad)))
        odds = odds * ratio[F.col(f"votes.{rule}")]
    return odds / (odds + 1)


def _estimated(counts: dict[tuple[int, ...], int]) -> tuple[float, Rates]:
    """The share of good documents, and each rule's rate of each vote among good and among bad ones.

    Expectation maximisation over the counts of vote combinations. A rule's accuracy is
    held as rates among either kind, since most rules know only one kind of fault.
    """
    share, rates = 0.8, [dict.fromkeys((1, 0, -1), (1.0, 1.0)) for _ in RULES]
    total = sum(counts.values())
    # A first guess that the votes then correct: one vote of bad is likely to be right.
    good = {votes: n * (0.1 if -1 in votes else 0.95) for votes, n in counts.items()}
    for _ in range(MAX_ROUNDS if total else 0):
        before, all_good = share, sum(good.values())
        share = min(max(all_good / total, 0.01), 0.99)
        for i, of_vote in enumerate(rates):
            for vote in of_vote:
                n = sum(c for votes, c in counts.items() if votes[i] == vote)
                n_good = sum(c for votes, c in good.items() if votes[i] == vote)
                # One more document of either kind for each vote keeps the rates above zero.
                rate = (n_good + 1) / (all_good + 3)
                of_vote[vote] = (min(rate, MOST_GOOD_REJECTED) if vote == -1 else rate, (n - n_good + 1) / (total - all_good + 3))
        for votes, n in counts.items():
            odds = share / (1 - share) * math.prod(of[v][0] / of[v][1] for of, v in zip(rates, votes, strict=True))
            good[votes] = n * odds / (odds + 1)
        if abs(share - before) < 1e-6:
            break
    return share, rates


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that are kept, with the columns of ``docs`` only; repeated rows are judged alike."""
    names = docs.columns
    rows = docs.select(F.struct(*names).alias("row"), "text")
    return judged(measured(rows).drop("text")).where("verdict.kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = measured(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged(docs).select(
        "doc_id", *(f"measures.{n}" for n in names), "verdict.base_failed", "verdict.kept", "verdict.quality", "verdict.votes"
    )
