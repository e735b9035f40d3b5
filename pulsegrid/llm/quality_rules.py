"""Rule-based quality filtering using a stored ledger of text metrics and failure bitmasks.

Metrics are computed once and policies are evaluated on the bitmasks, so changing the policy or
ablating a rule does not rescan the texts. The rules follow Rae et al. (2021), excluding those that
are specific to English.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    bit_and,
    bit_count,
    bit_or,
    col,
    concat_ws,
    expr,
    get,
    least,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from pulsegrid.llm.documents import (
    WORD_CHARACTER,
    evaluate_once,
    spread,
    stored,
    text_or_empty,
    split_words,
)

WINDOW_WORDS = 5

# Failure condition for each rule. Append only: a rule's position is its bit in stored ledgers.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "few_letters": "2 * n_letters < word_chars",
    "shouting": "2 * n_capitals > n_letters",
}


def rule_mask(*rules: str) -> int:
    """Return the ledger bitmask for the given rules."""
    if unknown := set(rules) - set(RULES):
        raise ValueError(f"Unknown quality rules: {sorted(unknown)}")
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in rules)


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects documents that fail any ``fatal`` rule or more than ``tolerated`` ``minor`` rules."""

    version: int
    fatal: int
    minor: int = 0
    tolerated: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        """Return whether a document with the given failure bitmask passes this policy."""
        n_minor = bit_count(failure_bits.bitwiseAND(self.minor))
        return (failure_bits.bitwiseAND(self.fatal) == 0) & (n_minor <= self.tolerated)


BASE_POLICY = QualityPolicy(1, fatal=rule_mask("too_few_words", "repeated_windows"))
CURRENT_POLICY = QualityPolicy(
    2,
    fatal=BASE_POLICY.fatal | rule_mask("many_symbols", "few_letters", "shouting"),
    minor=rule_mask("odd_word_length", "repeated_lines"),
    tolerated=1,
)


def build_ledger(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write and return a ledger of each row's ``doc_id``, quality metrics and ``failure_bits``.

    The ledger is written to ``path``, which must not exist, or to scratch space by default. Each
    row is measured in full and independently, so null ids and duplicate rows are preserved. Null
    and empty texts have all-zero metrics and fail ``too_few_words``. Other columns are ignored, and
    empty input produces an empty ledger.
    """
    metrics = docs.select(
        "doc_id", spread(evaluate_once(text_or_empty(), _quality_metrics))
    )
    bits = (
        when(expr(condition), rule_mask(rule)).otherwise(0)
        for rule, condition in RULES.items()
    )
    ledger = metrics.withColumn("failure_bits", sum(bits).cast("long"))
    if path is None:
        return stored(ledger, "ledger")
    ledger.write.parquet(path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(path)


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add ``kept``, ``failed_rules`` (comma-separated names) and ``policy_version`` columns."""
    bits = col("failure_bits")
    failed_rules = (
        when(bits.bitwiseAND(rule_mask(rule)) != 0, lit(rule)) for rule in RULES
    )
    return ledger.withColumns(
        {
            "kept": policy.keeps(bits),
            "failed_rules": concat_ws(",", *failed_rules),
            "policy_version": lit(policy.version),
        }
    )


def compute_ablations(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """For each rule, count the documents that fail it and those that disabling it would recover.

    ``always_with`` and ``ever_with`` are bitmasks of the other rules failed by all and by any of
    the rule's failing documents, respectively. Both are null if no document fails the rule. An
    empty ledger produces empty output.
    """
    pattern_counts = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    rows = pattern_counts.select("*", posexplode(lit(list(RULES))).alias("bit", "rule"))
    bits = col("failure_bits")
    other_bits = bits.bitwiseAND(expr("~shiftleft(1L, bit)"))
    fails_rule = bits != other_bits
    is_regained = policy.keeps(other_bits) & ~policy.keeps(bits)
    return rows.groupBy(lit(policy.version).alias("policy_version"), "bit", "rule").agg(
        F.sum(when(fails_rule, col("n_docs")).otherwise(0)).alias("n_failed"),
        F.sum(when(is_regained, col("n_docs")).otherwise(0)).alias("n_regained"),
        F.sum(when(is_regained, col("n_words")).otherwise(0)).alias("words_regained"),
        bit_and(when(fails_rule, other_bits)).alias("always_with"),
        bit_or(when(fails_rule, other_bits)).alias("ever_with"),
    )


def _quality_metrics(text: Column) -> Column:
    def compute_metrics(words: Column, lines: Column) -> Column:
        word_chars = length(array_join(words, ""))
        counts = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": evaluate_once(
                _word_windows(words), _count_words_in_repeats
            ),
            "n_lines": size(lines),
            "n_letters": length(regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    nonblank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER)
    )
    return evaluate_once(
        split_words(text),
        lambda words: evaluate_once(
            nonblank_lines, lambda lines: compute_metrics(words, lines)
        ),
    )


def _word_windows(words: Column) -> Column:
    """Return each sliding window of `WINDOW_WORDS` words as a string, or null if there are none."""

    def build_window(start: Column) -> Column:
        return concat_ws(
            " ", *(words[start + offset] for offset in range(WINDOW_WORDS))
        )

    last_start = size(words) - WINDOW_WORDS
    return when(last_start >= 0, transform(sequence(lit(0), last_start), build_window))


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by duplicate windows, sorting to make duplicates adjacent."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_window, next_window = (
                get(sorted_entries, index + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_window) | (entry["window"] == next_window)

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        window_size = lit(WINDOW_WORDS)
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), window_size)
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    entries = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    has_duplicates = size(array_distinct(windows)) < size(windows)
    count = evaluate_once(
        evaluate_once(sort_array(entries), find_duplicate_starts), count_covered_words
    )
    return when(has_duplicates, count).otherwise(0)
