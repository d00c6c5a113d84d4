"""Test quality metrics against a Python reference, and policies and ablations on synthetic text."""

import random
import re
from collections import Counter

from cohortflow.llm import quality, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    read_stored_rows,
    make_dirty_documents,
)
from tests.support import assert_rows_equal, get_executed_plan, collect_tuples

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_metrics(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_and_require_no_shuffle(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab é#\n\r\x0b\x1c ", k=rng.randrange(60)))
        for _ in range(400)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a a",
        "a b c\na b c\r\na b c\n \n \n",
        "ab " * 1_000_000,
    ]
    rule_results_df = quality.evaluate_rules(make_documents(spark, enumerate(texts)))
    expected = [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        rule_results_df.select("doc_id", *quality.METRIC_COLUMNS[:5]), expected
    )
    assert "Exchange" not in get_executed_plan(rule_results_df)


def make_quality_samples():
    words = random_words(random.Random(1), 120)
    lines = [" ".join(words[start : start + 20]) for start in range(0, 120, 20)]
    return {
        "": " ".join(words) + ".",
        "too_few_words": " ".join(words[:49]) + ".",
        "repeated_phrases": " ".join(words[:40] * 2) + ".",
        "odd_word_length": " ".join(word * 4 for word in words) + ".",
        "many_symbols": "## ".join(words) + ".",
        "few_letters": " ".join(f"{word} {i:04}" for i, word in enumerate(words)) + ".",
        "shouting": " ".join(words).upper() + "!",
        "dominant_word": " buy ".join(words) + ".",
        "abusive": " ".join(words) + " you Stupid idiot!",
        "unfinished_lines": "\n".join(lines),
        "repeated_lines,unfinished_lines": "\nmenu\n".join(lines),
    }


def test_each_rule_sets_its_own_bit_and_policies_filter_differently(spark):
    rule_results_df = quality.evaluate_rules(
        make_documents(spark, enumerate(make_quality_samples().values()))
    )
    verdicts_df = quality.apply_policy(rule_results_df).select(
        "doc_id", "failed_rules", "kept", "policy"
    )
    allowed_failures = ("", "odd_word_length", "unfinished_lines")
    assert_rows_equal(
        verdicts_df,
        [
            (doc_id, rules, rules in allowed_failures, "v2")
            for doc_id, rules in enumerate(make_quality_samples())
        ],
    )
    rejected_df = quality.apply_policy(rule_results_df, quality.BASE_POLICY).where(
        "NOT kept"
    )
    assert_rows_equal(rejected_df.select("failures"), [(1,), (2,)])


def test_ablations_count_documents_recovered_by_disabling_each_rule(spark):
    texts = [*make_quality_samples().values(), "TOO SHORT TO KEEP."]
    rule_results_df = quality.evaluate_rules(make_documents(spark, enumerate(texts)))
    ablations = {
        row[:2]: row[2:]
        for row in collect_tuples(quality.compute_rule_ablations(rule_results_df))
    }
    assert len(ablations) == 2 * len(quality.RULES)
    assert ablations["v1", "too_few_words"] == (9, 2, 2, 53)
    assert ablations["v2", "too_few_words"] == (3, 2, 1, 49)
    assert ablations["v1", "shouting"] == (9, 2, 0, 0)
    assert ablations["v2", "unfinished_lines"] == (3, 2, 1, 125)


def test_evaluates_rows_independently_and_handles_empty_input(spark):
    rule_results_df = quality.evaluate_rules(
        make_dirty_documents(spark, {1: "a b", 2: None}, "n_words", "failures")
    )
    verdicts_df = quality.apply_policy(rule_results_df).select(
        "doc_id", "n_words", "kept"
    )
    assert_rows_equal(
        verdicts_df,
        [(*row, False) for row in [(1, 2), (1, 2), (1, 0), (None, 2), (2, 0)]],
    )
    empty_df = quality.evaluate_rules(make_documents(spark, []))
    assert empty_df.isEmpty() and quality.compute_rule_ablations(empty_df).isEmpty()


def test_verdicts_match_sample_labels(spark, sample_tables):
    result_df = queries.judge_quality(spark, sample_tables)
    verdicts = {row.doc_id: row for row in result_df.collect()}
    for doc_id, text in read_stored_rows(sample_tables, "documents", "doc_id", "text"):
        n_words, *_, n_repeated = base_metrics = reference_quality_metrics(text)
        assert verdicts[doc_id][1:7] == (
            *base_metrics,
            n_words < 50 or 2 * n_repeated > n_words,
        )
    languages = dict(read_stored_rows(sample_tables, "documents", "doc_id", "lang"))
    labels = read_stored_rows(sample_tables, "labels", "doc_id", "quality", "toxic")
    labeled_verdicts = [
        (verdicts[n], *label) for n, *label in labels if not verdicts[n].base_failed
    ]
    assert all(
        row.kept == quality_label
        for row, quality_label, toxic in labeled_verdicts
        if not toxic
    )
    # The default abusive terms are English, so only English toxic documents are expected to be dropped.
    toxic_kept_flags = [
        row.kept
        for row, _, toxic in labeled_verdicts
        if toxic and languages[row.doc_id] == "en"
    ]
    assert len(toxic_kept_flags) > 10 and sum(toxic_kept_flags) <= 0.02 * len(
        toxic_kept_flags
    )
    assert not any(row.kept for row in verdicts.values() if row.base_failed)
