"""Quality filter from noisy rules: rules vote or abstain, and a model of their accuracy decides."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contractgeo.session import materialize

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Each rule compares one measure of a text with two bounds: it votes "good" up to the first, "bad"
# from the second on, and abstains in between. Without a first bound it never vouches for a text.
RULES: dict[str, tuple[str, float | None, float]] = {
    "symbols": ("n_symbols / n_words", None, 0.3),
    "upper_case": ("n_upper / word_chars", None, 0.4),
    "exclamation": ("n_exclaim / n_words", None, 0.3),
    "digits": ("n_digits / word_chars", None, 0.3),
    "repeated_words": ("n_repeat_words / n_words", 0.0, 0.2),
    "repeated_lines": ("n_dup_lines / n_lines", None, 0.4),
    "word_length": ("word_chars / n_words", None, 20.0),
}
GOOD, ABSTAIN, BAD = 0, 1, 2
KEEP_FROM = 0.5

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_upper", "n_exclaim", "n_digits"]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), lambda x: body(x)), F.lit(0))


def repeated_window_words(words: Column, width: int = WINDOW) -> Column:
    """Number of words inside windows of ``width`` words that occur twice or more, first ones included.

    Window hashes are sorted together with their positions, so that equal windows become
    neighbors: time grows as n log n with the length of a text, within one row.
    """
    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - width)
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(width))))

    def sort_keys(found: Column) -> Column:
        # The position replaces the lowest part of each hash; a hash loses two bits so as not to overflow.
        size = F.size(found).cast("long")
        return F.sort_array(F.transform(found, lambda h, i: F.shiftright(h, 2) - F.pmod(F.shiftright(h, 2), size) + i))

    def repeats(found: Column) -> Column:
        def place(key: Column) -> Column:
            return F.pmod(key, F.size(found).cast("long")).cast("int")

        def among(keys: Column) -> Column:
            def same(key: Column, other: Column) -> Column:
                return F.coalesce(F.get(found, place(key)) == F.get(found, place(F.get(keys, other))), F.lit(False))

            return F.sort_array(F.transform(F.filter(keys, lambda key, i: same(key, i - 1) | same(key, i + 1)), place))

        return _let(sort_keys(found), among)

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, i: F.least(F.lit(width), F.coalesce(F.get(starts, i + 1) - p, F.lit(width))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    count = _let(_let(_let(hashes, windows), repeats), covered)
    return F.when(F.size(words) > width, count).otherwise(0).cast("long")


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the ``MEASURES`` of each whole text (longs); a null text counts as empty.

    Existing columns with these names are replaced. ``n_lines`` counts lines with a word and
    ``n_dup_lines`` those equal to an earlier one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def without(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    split = docs.withColumns({
        "_words": F.filter(F.split(text, SPACES), lambda w: w != ""),
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
    })
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": without(r"[#*$%&|<>]+"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": repeated_window_words(F.col("_words")),
        "n_lines": F.size("_lines"),
        "n_upper": without("[A-ZÀ-ÖØ-Þ]+"),
        "n_exclaim": without("!+"),
        "n_digits": without("[0-9]+"),
    }
    return split.withColumns({name: count.cast("long") for name, count in counts.items()}).drop("_words", "_lines")


def vote(name: str) -> Column:
    """The vote of one rule on a measured row; texts without words get no vote."""
    measured, good, bad = RULES[name]
    value = F.expr(f"try_divide({measured.replace(' / ', ', ')})")
    return F.when(value <= (-1 if good is None else good), GOOD).when(value >= bad, BAD).otherwise(ABSTAIN)


def base_failed() -> Column:
    """Whether a measured row is too short or mostly repetition."""
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)


def estimate_accuracies(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> tuple[float, list[list[float]]]:
    """Expectation-maximization over vote patterns and their row counts, without any labels.

    Returns the log odds of a good text before any vote, and for each rule the log odds that each
    vote adds; an abstention adds nothing. Each rule has its own chance of each vote for good and
    for bad texts. The prior
    belief is that a text is bad if any rule says so; it weighs as much as the data in every
    round, which keeps the two classes from turning into some other split of the texts.
    """
    believed = [0.01 if BAD in votes else 0.99 for votes, _ in patterns]
    good = believed
    prior, weights = 0.0, []
    for _ in range(rounds):
        share = [(p + q) / 2 for p, q in zip(good, believed)]
        total = [sum(n * p for (_, n), p in zip(patterns, share)), sum(n * (1 - p) for (_, n), p in zip(patterns, share))]
        prior = math.log((total[0] + 1) / (total[1] + 1))
        weights = []
        for rule in range(len(RULES)):
            seen = [[1 / 3, 1 / 3] for _ in (GOOD, ABSTAIN, BAD)]
            for (votes, n), p in zip(patterns, share):
                seen[votes[rule]][0] += n * p
                seen[votes[rule]][1] += n * (1 - p)
            weights.append([math.log(a / (total[0] + 1)) - math.log(b / (total[1] + 1)) for a, b in seen])
            weights[-1][ABSTAIN] = 0.0
        before = good
        odds = [prior + sum(w[v] for w, v in zip(weights, votes)) for votes, _ in patterns]
        good = [1 / (1 + math.exp(-max(-30.0, min(30.0, x)))) for x in odds]
        if max((abs(a - b) for a, b in zip(good, before)), default=0) < 1e-6:
            break
    return prior, weights


def judge(measured: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``quality`` (probability of a good text) and ``kept`` to measured rows.

    Votes of all rows are counted by pattern, at most 3 to the power of the number of rules, and
    the accuracies are estimated from these counts. ``measured`` is read twice, so pass a written
    table. An empty table stays empty.
    """
    votes = [vote(name).alias(name) for name in RULES]
    counts = measured.select(*votes).groupBy(*RULES).agg(F.count("*").alias("n")).collect()
    patterns = sorted((tuple(row[name] for name in RULES), row["n"]) for row in counts)
    prior, weights = estimate_accuracies(patterns)
    odds = F.lit(prior)
    for name, weight in zip(RULES, weights):
        odds = odds + F.get(F.array(*map(F.lit, weight)), vote(name))
    judged = measured.withColumn("base_failed", base_failed()).withColumn("quality", 1 / (1 + F.exp(-odds)))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= KEEP_FROM))


def keep_good_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that the rules reject; all columns stay as they are."""
    added = [*MEASURES, "base_failed", "quality", "kept"]
    row = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text"))
    measured = materialize(measure(row).drop("text"), "measured")
    return judge(measured).where("kept").drop(*added).select("row.*")
