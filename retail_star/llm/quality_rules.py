"""Quality rules: a learned, ordered list of threshold conditions that reject documents.

Sequential covering over labelled text statistics: a rule grows one condition
at a time by information gain, is pruned on rows held back from growing, and
then the rows it covers leave before the next rule is learned. The list ends
up as one ordered Spark conditional expression over the statistics.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_star.llm.text import packed, saved, unpacked, words

SYMBOLS = "#*$%&|<>"
WINDOW = 3

# What rules may test, each a ratio or size that reads the same for any text length.
FEATURES = {
    "words": "n_words",
    "mean_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Rule:
    """Rejects a document that meets every condition; ``precision`` is the share of bad rows held back."""

    conditions: tuple[Condition, ...]
    precision: float

    def column(self) -> Column:
        out = F.lit(True)
        for c in self.conditions:
            out = out & c.column()
        return out


STATISTICS = ("n_words", "word_chars", "n_symbols", "n_upper", "n_digits", "n_lines", "n_dup_lines", "n_repeat_words")


def with_statistics(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with the counts that rules test, all long: STATISTICS.

    Needs text; a null text counts as empty. Columns of these names are replaced.
    """
    t = F.coalesce(F.col("text"), F.lit(""))
    only = lambda keep: F.length(F.regexp_replace(t, f"[^{keep}]+", "")).cast("long")
    lines = F.filter(F.split(t, "\n"), lambda x: F.btrim(x, F.lit(" \t\x0b\f\r")) != "")
    w, h, d = F.col("_words"), F.col("_windows"), F.col("_repeated")
    out = packed(docs, "text").withColumns({"_words": words(F.col("text")), "_lines": lines})
    out = out.withColumns({
        "n_words": F.size(w).cast("long"),
        "word_chars": F.length(F.array_join(w, "")).cast("long"),
        "n_symbols": only(SYMBOLS),
        "n_upper": only(r"\p{Lu}"),
        "n_digits": only("0-9"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    })
    window = lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(WINDOW)))
    out = out.withColumn("_windows", F.when(F.size(w) >= WINDOW, F.sort_array(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - WINDOW, F.lit(0))),
        lambda i: F.struct(window(i).alias("hash"), i.alias("at"))))))  # one sort brings equal windows together
    same = lambda x, y: F.coalesce(x["hash"] == y["hash"], F.lit(False))
    out = out.withColumn("_repeated", F.sort_array(F.filter(F.transform(
        h, lambda x, i: F.when(same(x, F.get(h, i - 1)) | same(x, F.get(h, i + 1)), x["at"])),
        lambda p: p.isNotNull())))
    covered = F.transform(d, lambda p, i: F.least(F.coalesce(F.get(d, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
    out = out.withColumn("n_repeat_words", F.coalesce(
        F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x), F.lit(0).cast("long")))
    return unpacked(out, docs, ("text",), STATISTICS)


def _gain(bad: float, good: float, before_bad: float, before_good: float) -> float:
    """Information gained per covered bad row, times their number."""
    if not bad:
        return 0.0
    return bad * (log2(bad / (bad + good)) - log2(before_bad / (before_bad + before_good)))


def learn_rules(labelled: DataFrame, bad: str, max_rules: int = 8, max_conditions: int = 3,
                min_precision: float = 0.9, min_cover: int = 5, bins: int = 32) -> list[Rule]:
    """Learn rejecting rules from rows with statistics and a boolean column ``bad``.

    Thresholds lie midway between neighbouring quantiles of the labelled rows. Each step reads one small
    aggregate, at most features x bins x 4 counts. A third of the rows is held
    back to prune a rule and to measure its precision; learning ends at the
    first rule that falls below ``min_precision`` there. No rows or no bad rows: no rules.
    """
    names = list(FEATURES)
    values = labelled.where(F.col(bad).isNotNull()).select(
        F.col(bad).cast("int").alias("bad"), *(F.expr(e).cast("double").alias(n) for n, e in FEATURES.items()))
    values = saved(values.withColumn("held", (F.pmod(F.xxhash64("*"), F.lit(3)) == 0).cast("int")), "labelled")
    steps = [i / bins for i in range(bins + 1)]
    cuts = values.agg(*(F.percentile_approx(n, steps, 10000).alias(n) for n in names)).first()
    if cuts[names[0]] is None:
        return []
    thresholds = {n: [(a + b) / 2 for a, b in pairwise(sorted(set(cuts[n])))] for n in names}
    # bin k holds values above k thresholds, so "above threshold k" is "bin > k"
    binned = values.select("bad", "held", *(
        sum(((F.col(n) > t).cast("int") for t in thresholds[n]), F.lit(0)).alias(n) for n in names))
    binned = saved(binned.groupBy(*binned.columns).count(), "labelled")

    def counts(rows: DataFrame) -> dict:
        long = rows.select("bad", "held", "count", F.posexplode(F.array(*names)).alias("feature", "bin"))
        out: dict = {}
        for r in long.groupBy("feature", "bin", "bad", "held").agg(F.sum("count").alias("n")).collect():
            out.setdefault(names[r.feature], {}).setdefault((r.held, r.bad), {})[r.bin] = r.n
        return out

    rules: list[Rule] = []
    rest = binned
    while len(rules) < max_rules:
        rows, chosen, grown = rest, [], []
        while len(chosen) < max_conditions:
            by = counts(rows)
            if not by:
                break
            total = {k: sum(v.values()) for k, v in by[names[0]].items()}
            all_bad, all_good = total.get((0, 1), 0), total.get((0, 0), 0)
            if all_bad < min_cover or not all_good:
                break
            best = (0.0,)
            for n in names:
                for k, t in enumerate(thresholds[n]):
                    for above in (True, False):
                        cover = {key: sum(c for b, c in v.items() if (b > k) == above) for key, v in by[n].items()}
                        score = _gain(cover.get((0, 1), 0), cover.get((0, 0), 0), all_bad, all_good)
                        if score > best[0] and cover.get((0, 1), 0) >= min_cover:
                            best = (score, Condition(n, above, float(t)), k, cover)
            if len(best) == 1:
                break
            _, condition, k, cover = best
            chosen.append(condition)
            held_bad, held_good = cover.get((1, 1), 0), cover.get((1, 0), 0)
            grown.append((held_bad + 1) / (held_bad + held_good + 2))
            inside = F.col(condition.feature) > k if condition.above else F.col(condition.feature) <= k
            rows = rows.where(inside)
        if not chosen:
            break
        keep = max(range(len(grown)), key=lambda i: (round(grown[i], 3), -i)) + 1
        rule = Rule(tuple(chosen[:keep]), grown[keep - 1])
        if rule.precision < min_precision:
            break
        rules.append(rule)
        covered = F.lit(True)
        for c in rule.conditions:
            k = thresholds[c.feature].index(c.threshold)
            covered = covered & (F.col(c.feature) > k if c.above else F.col(c.feature) <= k)
        rest = rest.where(~covered)
    return rules


def verdict(rules: list[Rule]) -> Column:
    """True for a document that no rule rejects, as one ordered conditional expression."""
    if not rules:
        return F.lit(True)
    out = F.when(rules[0].column(), False)
    for r in rules[1:]:
        out = out.when(r.column(), False)
    return out.otherwise(True)


def base_failed() -> Column:
    """Under 50 words, or more than half of the words in repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def rules_from_labels(docs: DataFrame, labels: DataFrame, sample: int = 20000) -> list[Rule]:
    """Learn from at most ``sample`` labelled documents, those with the smallest hashed ids.

    Labels need doc_id and quality (0 is bad; null is no label). The sample is
    what makes the broadcast and the learner's input bounded.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
    known = known.groupBy("doc_id").agg((F.min("quality") == 0).alias("bad"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    return learn_rules(with_statistics(texts), "bad")


def apply_rules(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Every row of ``docs`` with its statistics, base_failed and kept."""
    return with_statistics(docs.drop("base_failed", "kept")).withColumn("base_failed", base_failed()).withColumn(
        "kept", ~F.col("base_failed") & verdict(rules))


def keep(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows of ``docs`` that neither the base checks nor the rules reject, with their own columns only.

    The verdict passes through a generator, which no filter is pushed below: pushed
    into the statistics, it would compute them again for every use.
    """
    judged = apply_rules(packed(docs, "text"), rules).select("text", "_rest", F.explode(F.array("kept")).alias("kept"))
    return unpacked(judged.where("kept"), docs, ("text",))
