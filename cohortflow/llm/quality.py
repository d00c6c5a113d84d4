"""Text quality filtering: compute metrics and evaluate rules once, then apply bitmask policies.

The rule results hold every metric and one failure bit per rule. Policy changes and rule ablations
need only these results and never rescan the texts.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm import arrays
from cohortflow.llm.arrays import Ragged
from cohortflow.llm.tasks import ship_library
from cohortflow.operators.shaping import explode_structs, make_struct


class Rule(NamedTuple):
    """A named quality rule with a SQL predicate on the metrics that is true when a text fails."""

    name: str
    fails: str


# A rule's index is its bit position. Persisted results depend on this order, so append new rules.
RULES = (
    Rule("too_few_words", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule("odd_word_length", "word_chars < 3 * n_words OR word_chars > 10 * n_words"),
    Rule("many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule("repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule("few_letters", "100 * n_letter_words < 80 * n_words"),
    Rule("shouting", "100 * n_capital_words > 60 * n_words"),
    Rule("dominant_word", "100 * n_top_word > 30 * n_words"),
    Rule("unfinished_lines", "100 * n_finished_lines < 12 * n_lines"),
    Rule("abusive", "n_insults >= 2 AND 1000 * n_insults >= n_words"),
)
RULE_BITS = {rule.name: 1 << index for index, rule in enumerate(RULES)}

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_finished_lines",
    "n_letter_words",
    "n_capital_words",
    "n_top_word",
    "n_insults",
)

# Markup and table characters, and sentence-ending punctuation.
SYMBOLS = b"#*$%&|<>"
SENTENCE_END_PATTERN = r"""[.!?"'…»”。！？]$"""
# Common English insults. Pass a custom list for other languages or stricter filtering.
INSULTS = tuple(
    """asshole bastard bitch clown cretin disgusting dumbass idiot imbecile jerk loser moron
    pathetic scum scumbag stupid trash worthless""".split()
)


def build_rule_mask(rule_names: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(RULE_BITS[name] for name in set(rule_names))


@dataclass(frozen=True)
class Policy:
    """Rejects a text that fails any ``hard`` rule, or more than ``tolerated`` ``soft`` rules."""

    version: str
    hard: Sequence[str]
    soft: Sequence[str] = ()
    tolerated: int = 1

    def keeps(self, failures: Column) -> Column:
        """Return a predicate that is true when the failure bitmask passes this policy."""
        hard_failures, soft_failures = (
            failures.bitwiseAND(build_rule_mask(names))
            for names in (self.hard, self.soft)
        )
        return (hard_failures == 0) & (F.bit_count(soft_failures) <= self.tolerated)


BASE_POLICY = Policy("v1", hard=("too_few_words", "repeated_phrases"))
PRODUCTION_POLICY = Policy(
    "v2",
    hard=(
        *BASE_POLICY.hard,
        "many_symbols",
        "few_letters",
        "shouting",
        "dominant_word",
        "abusive",
    ),
    soft=("odd_word_length", "repeated_lines", "unfinished_lines"),
)


def _flag_repeated_trigrams(words: Ragged) -> np.ndarray:
    """Return a mask of the words in repeated trigrams. Texts must not share word codes."""
    codes, text_indices = words.values, words.owners
    starts = np.flatnonzero(text_indices[2:] == text_indices[:-2])
    ngram_codes = codes[starts]
    for offset in (1, 2):
        ngram_codes = arrays.factorize(
            ngram_codes * len(codes) + codes[starts + offset]
        )
    repeated_starts = starts[np.bincount(ngram_codes)[ngram_codes] > 1]
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return is_repeated


def _compute_line_metrics(
    texts: Ragged, words: Ragged, ends_sentence: np.ndarray
) -> dict:
    """Count the total, duplicate and sentence-ending lines per text, ignoring blank lines."""
    newlines = np.flatnonzero(texts.values == ord("\n"))
    boundaries = np.unique(np.concatenate((texts.offsets, newlines, newlines + 1)))
    word_offsets = np.searchsorted(words.values, boundaries)
    nonblank = np.flatnonzero(np.diff(word_offsets))
    lines = Ragged(nonblank, np.searchsorted(boundaries[nonblank], texts.offsets))
    line_codes = arrays.factorize(Ragged(texts.values, boundaries).to_binary())[
        nonblank
    ]
    first_indices = arrays.first_occurrence_indices(
        arrays.factorize(lines.owners * len(boundaries) + line_codes)
    )
    return {
        "n_lines": lines.lengths,
        "n_dup_lines": lines.count(first_indices != np.arange(len(first_indices))),
        "n_finished_lines": lines.count(ends_sentence[word_offsets[nonblank + 1] - 1]),
    }


def _compute_metrics(texts: Ragged, insults: Sequence[str]) -> dict[str, np.ndarray]:
    """Compute all metrics for a batch, evaluating word features once per distinct word."""
    words, word_lengths = arrays.find_words(texts)
    word_bytes = Ragged.of_lengths(
        texts.values[~arrays.is_space(texts.values)], word_lengths
    )
    encoded = pc.dictionary_encode(word_bytes.to_binary())
    vocabulary = encoded.dictionary.view(pa.string())
    codes = encoded.indices.to_numpy()

    def map_to_words(vocab_feature: pa.Array) -> np.ndarray:
        return vocab_feature.to_numpy(zero_copy_only=False)[codes]

    text_indices = words.owners
    per_text_codes = arrays.factorize(text_indices * len(vocabulary) + codes)
    top_word_counts = np.zeros_like(words.lengths)
    np.maximum.at(
        top_word_counts, text_indices, np.bincount(per_text_codes)[per_text_codes]
    )
    normalized_vocab = pc.ascii_trim(pc.utf8_lower(vocabulary), "!\"'(),.:;?")
    continuation_bytes = texts.count(texts.values & 0xC0 == 0x80)
    return {
        "n_words": words.lengths,
        "word_chars": np.diff(word_bytes.offsets[words.offsets]) - continuation_bytes,
        "n_symbols": sum(texts.count(texts.values == symbol) for symbol in SYMBOLS),
        "n_repeat_words": words.count(
            _flag_repeated_trigrams(words._replace(values=per_text_codes))
        ),
        "n_letter_words": words.count(
            map_to_words(pc.match_substring_regex(vocabulary, r"\pL"))
        ),
        "n_capital_words": words.count(map_to_words(pc.utf8_is_upper(vocabulary))),
        "n_top_word": top_word_counts,
        "n_insults": words.count(
            map_to_words(pc.is_in(normalized_vocab, pa.array(insults, pa.string())))
        ),
        **_compute_line_metrics(
            texts,
            words,
            map_to_words(pc.match_substring_regex(vocabulary, SENTENCE_END_PATTERN)),
        ),
    }


def evaluate_rules(documents: DataFrame, insults: Sequence[str] = INSULTS) -> DataFrame:
    """Return ``doc_id``, the :data:`METRIC_COLUMNS` and a ``failures`` bitmask, in a single scan.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points. Lines end
    at a line feed and count only if they contain a word. ``n_dup_lines`` counts lines equal to an
    earlier line, and ``n_repeat_words`` counts words in repeated trigrams.

    Rows are evaluated independently, so duplicate rows and null ids are preserved. A null or empty
    text has 0 for every metric and fails ``too_few_words``. Texts are never truncated, other
    columns are ignored, and empty input returns an empty result.
    """

    def compute_metric_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_bytes(batches):
            metrics = _compute_metrics(Ragged.of_bytes(batch["text"]), insults)
            columns = {name: metrics[name] for name in METRIC_COLUMNS}
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    ship_library(documents.sparkSession)
    texts = documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    schema = ", ".join(f"{name} long" for name in ("doc_id", *METRIC_COLUMNS))
    failures_sql = " | ".join(
        f"if({rule.fails}, {RULE_BITS[rule.name]}L, 0L)" for rule in RULES
    )
    return texts.mapInArrow(compute_metric_batches, schema).withColumn(
        "failures", F.expr(failures_sql)
    )


def apply_policy(
    rule_results: DataFrame, policy: Policy = PRODUCTION_POLICY
) -> DataFrame:
    """Add the ``kept`` flag, the policy version as ``policy``, and the ``failed_rules`` names."""
    failures = F.col("failures")
    failed_rules = (
        F.when(failures.bitwiseAND(bit) != 0, name) for name, bit in RULE_BITS.items()
    )
    return rule_results.withColumns(
        {
            "kept": policy.keeps(failures),
            "policy": F.lit(policy.version),
            "failed_rules": F.concat_ws(",", *failed_rules),
        }
    )


def compute_rule_ablations(
    rule_results: DataFrame,
    policies: Sequence[Policy] = (BASE_POLICY, PRODUCTION_POLICY),
) -> DataFrame:
    """Count, per policy and rule, the failing documents and those recovered by removing the rule.

    The input is pre-aggregated by failure bitmask, so its size has little effect on the cost.
    """
    failures = F.col("failures")
    counts_by_mask = rule_results.groupBy("failures").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    ablations = (
        make_struct(
            policy=policy.version,
            rule=name,
            fails=failures.bitwiseAND(bit) != 0,
            kept=policy.keeps(failures),
            kept_without=policy.keeps(failures.bitwiseAND(~bit)),
        )
        for policy in policies
        for name, bit in RULE_BITS.items()
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    is_recovered = F.col("kept_without") & ~F.col("kept")
    return (
        counts_by_mask.select("documents", "words", explode_structs(*ablations))
        .groupBy("policy", "rule")
        .agg(
            sum_if("documents", F.col("kept")).alias("kept_documents"),
            sum_if("documents", F.col("fails")).alias("failing_documents"),
            sum_if("documents", is_recovered).alias("regained_documents"),
            sum_if("words", is_recovered).alias("regained_words"),
        )
    )
