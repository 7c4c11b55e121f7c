"""Keep or reject documents by a decision list that is learned from labels.

The list is an ordered set of rules such as "over 0.4 symbols a word and under
0.2 repeated words: reject". It is found by sequential covering: grow a rule
from the threshold that separates best, add conditions while they help, prune
it on examples held back for that, take out what it covers and start again.
The rules become one Spark expression, so applying them needs no model file.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.llm.runtime import free_name, read_table, ship_package
from pedalstat.llm.words import TextBlock, blocks, mix, span_hashes, window_hashes

#: Characters that prose seldom has.
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_shouts", "n_lines")
#: What rules can look at: ratios of the counts, so that a text's length alone decides little.
FEATURES = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capitals_per_char": ("n_capitals", "word_chars"),
    "shouts_per_word": ("n_shouts", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}
#: Labelled documents that the rules are learned from, at most.
MAX_EXAMPLES = 20_000
#: Texts of fewer words are short.
MIN_WORDS = 50
#: Percent of a text's words that may be repeated ones.
MAX_REPEATED = 50


def text_counts(text: Column) -> Column:
    """A struct of ``COUNTS`` for a text; all are 0 for a null one.

    Words are cut at ASCII blanks. ``n_dup_lines`` counts lines with a word
    that equal an earlier line. ``n_repeat_words`` counts words within a
    three-word window that the text holds twice or more.
    """
    count = F.arrow_udf(_count, "struct<" + ", ".join(f"{c}: long" for c in COUNTS) + ">")
    return count(text)


def _count(texts: pa.Array) -> pa.Array:
    batch = pa.RecordBatch.from_arrays([texts], names=["text"])
    parts = [_block_counts(TextBlock.of(b.column("text"))) for b in blocks(iter([batch]), "text")]
    columns = [np.concatenate([p[i] for p in parts]) if parts else [] for i in range(len(COUNTS))]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(COUNTS))


def _block_counts(text: TextBlock) -> list[np.ndarray]:
    n, data = len(text.bounds) - 1, text.data

    def chars(of: np.ndarray) -> np.ndarray:
        return np.add.reduceat(of, text.bounds[:-1], dtype=np.int64)

    continued = (data & 0xC0) == 0x80
    blank = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    line_ends = np.flatnonzero(data == 0x0A)
    line_starts = np.concatenate(([0], line_ends[:-1] + 1))
    words_before = np.searchsorted(text.starts, np.append(line_starts, len(data)))
    with_word = np.diff(words_before) > 0
    owner = np.searchsorted(text.bounds, line_starts, "right") - 1
    lines = _of_text(span_hashes(data, line_starts, line_ends), owner)[with_word]
    owner = owner[with_word]
    first = np.unique(lines, return_index=True)[1]

    starts = np.flatnonzero(text.whole_windows(3))
    word_owner = np.repeat(np.arange(n), text.words_per_text)
    windows = _of_text(window_hashes(text.word_hashes(), 3)[starts], word_owner[starts])
    _, place, times = np.unique(windows, return_inverse=True, return_counts=True)
    covered = np.zeros(len(text.starts), dtype=bool)
    for k in range(3):
        covered[starts[times[place] > 1] + k] = True

    return [
        text.words_per_text, chars(~continued & ~blank), chars(np.isin(data, np.frombuffer(SYMBOLS, np.uint8))),
        np.bincount(owner, minlength=n) - np.bincount(owner[first], minlength=n),
        np.bincount(word_owner[covered], minlength=n), chars((data >= ord("A")) & (data <= ord("Z"))),
        chars(data == ord("!")), np.bincount(owner, minlength=n)]


def _of_text(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within a text."""
    return mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    limit: float

    def holds(self, x: dict[str, np.ndarray]) -> np.ndarray:
        return x[self.feature] > self.limit if self.above else x[self.feature] <= self.limit

    def column(self, counts: Column) -> Column:
        value = _feature(counts, self.feature)
        return value > self.limit if self.above else value <= self.limit


Rule = tuple[Condition, ...]


def _feature(counts: Column, name: str) -> Column:
    over, under = FEATURES[name]
    return F.coalesce(F.try_divide(counts[over], counts[under]), F.lit(0.0))


def learn_rules(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "quality", max_examples: int = MAX_EXAMPLES) -> list[Rule]:
    """Rules for documents to reject, from labels of 1 (good) and 0 (bad).

    At most ``max_examples`` labelled documents are used, chosen by a hash of
    their id. That bounds what is broadcast and what comes to the driver.
    Null labels and ids are passed over; without labels there are no rules.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.where(f"{id_column} is not null and {label_column} in (0, 1)")
              .select(F.col(id_column).alias("labelled"), F.col(label_column).alias("label"))
              .orderBy(F.xxhash64("labelled"), "labelled", "label").limit(max_examples))
    counts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(
        F.broadcast(chosen), F.col("id") == F.col("labelled")).select("id", "label", text_counts(F.col("text")).alias("counts"))
    rows = counts.select("id", "label", *(_feature(F.col("counts"), f).alias(f) for f in FEATURES)).toPandas()
    rows = rows.sort_values(list(rows.columns))
    x = {f: rows[f].to_numpy(float) for f in FEATURES}
    return cover(x, rows["label"].to_numpy() == 0)


def cover(x: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.95, min_covered: int = 5) -> list[Rule]:
    """Sequential covering of the ``bad`` examples.

    A rule counts only if at least ``min_precision`` of what it covers among
    the examples held back (a third, drawn with a fixed seed) is bad.
    """
    held = np.random.default_rng(0).random(len(bad)) < 1 / 3
    left = np.ones(len(bad), dtype=bool)
    rules: list[Rule] = []
    while (left & bad & ~held).sum() >= min_covered:
        best, most = None, 0
        for feature in x:  # the best opening condition alone can lead to an unsure rule
            rule = _prune(_grow(x, bad, left & ~held, feature), x, bad, left & held)
            covered = left & held & _covers(rule, x)
            right, wrong = (covered & bad).sum(), (covered & ~bad).sum()
            if rule and right > most and right >= min_covered and right >= min_precision * (right + wrong):
                best, most = rule, right
        if best is None:
            break
        rules.append(best)
        left &= ~_covers(best, x)
    return rules


def _covers(rule: Rule, x: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(x.values()))), dtype=bool)
    for condition in rule:
        out &= condition.holds(x)
    return out


def _grow(x: dict[str, np.ndarray], bad: np.ndarray, among: np.ndarray, opening: str) -> Rule:
    """Add the condition with the best information gain while good examples are still covered.

    The first condition is on the feature ``opening``.
    """
    rule: Rule = ()
    while (among & ~bad).any():
        p, n = (among & bad).sum(), (among & ~bad).sum()
        best, gain = None, 0.0
        for feature, values in x.items() if rule else [(opening, x[opening])]:
            for limit in np.unique(np.quantile(values[among], np.linspace(0.005, 0.995, 100))):
                for above in (True, False):
                    condition = Condition(feature, above, float(limit))
                    covered = among & condition.holds(x)
                    q, m = (covered & bad).sum(), (covered & ~bad).sum()
                    found = q * (np.log2(q / (q + m)) - np.log2(p / (p + n))) if q else 0.0
                    if found > gain + 1e-9:
                        best, gain = condition, found
        if best is None:
            break
        rule += (best,)
        among = among & best.holds(x)
    return rule


def _prune(rule: Rule, x: dict[str, np.ndarray], bad: np.ndarray, held: np.ndarray) -> Rule:
    """The leading conditions that do best on the examples held back."""

    def worth(cut: Rule) -> float:
        covered = held & _covers(cut, x)
        p, n = (covered & bad).sum(), (covered & ~bad).sum()
        return (p - n) / (p + n + 2)

    return max((rule[:k] for k in range(1, len(rule) + 1)), key=worth, default=())


def verdict(rules: list[Rule], counts: Column) -> Column:
    """False for the documents that some rule rejects; the first that applies decides."""
    out = None
    for rule in rules:
        applies = F.lit(True)
        for condition in rule:
            applies &= condition.column(counts)
        out = F.when(applies, False) if out is None else out.when(applies, False)
    return F.lit(True) if out is None else out.otherwise(True)


def accepted_documents(docs: DataFrame, labels: DataFrame, text_column: str = "text", **learning) -> DataFrame:
    """The rows of ``docs`` that the learned rules keep, without those of mostly repeated words.

    The limit ``MAX_REPEATED`` holds however few labels there are to learn
    from. It spares texts of under ``MIN_WORDS`` words, where a refrain soon
    makes up half. A null or blank text stays.
    """
    rules = learn_rules(docs, labels, text_column=text_column, **learning)
    counts = free_name(docs, "counts")
    n_words, n_repeated = F.col(counts)["n_words"], F.col(counts)["n_repeat_words"]
    spared = (n_words < MIN_WORDS) | ~_repetitive(n_words, n_repeated, MAX_REPEATED)
    return docs.withColumn(counts, text_counts(F.col(text_column))).where(spared & verdict(rules, F.col(counts))).drop(counts)


def _repetitive(n_words: Column, n_repeated: Column, max_repeated: int) -> Column:
    return 100 * n_repeated > max_repeated * n_words


def document_verdicts(spark: SparkSession, data_dir: str, min_words: int = MIN_WORDS,
                      max_repeated: int = MAX_REPEATED) -> DataFrame:
    """Counts and verdict of each document.

    ``base_failed`` marks texts of under ``min_words`` words or with over
    ``max_repeated`` percent repeated ones. The learned rules judge the rest.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = learn_rules(docs, read_table(spark, data_dir, "labels"))
    failed = (F.col("n_words") < min_words) | _repetitive(F.col("n_words"), F.col("n_repeat_words"), max_repeated)
    return (docs.select("doc_id", text_counts(F.col("text")).alias("counts"))
            .select("doc_id", "counts.*", verdict(rules, F.col("counts")).alias("passed"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & F.col("passed")).alias("kept")))
