"""Tests for the model table checks, using injected errors and a revised extract."""

from cohortflow.jobs.model_inputs import PUBLISHED_SCHEMAS
from cohortflow.operators.model_checks import check_model_tables
from cohortflow.operators.model_tables import ModelTables
from cohortflow.plans.model_tables import model_revisions
from tests.support import assert_rows_equal, make_df, select


def make_model_tables(spark, **rows_by_table):
    return ModelTables(
        **{
            name: make_df(
                spark,
                [dict(zip(schema.names, row)) for row in rows_by_table[name]],
                schema,
            )
            for name, schema in PUBLISHED_SCHEMAS.items()
        }
    )


def make_transitions(offence, first=0.5, last=1.0):
    return [
        ("prison", "release", first, 3, offence),
        ("prison", "release", last, 9, offence),
        ("release", "release", 1.0, 1, offence),
    ]


def test_checks_report_all_injected_errors_without_false_positives(spark):
    admissions = [
        (1, "SOUND", 2.0),
        (2, "NEGATIVE", -1.0),
        (4, "NO EDGES", 1.0),
        (4, "NULL", None),
    ]
    tables = make_model_tables(
        spark,
        outflows=[(*row, "pre-trial", "prison") for row in admissions],
        transitions=[
            *(
                edge
                for name in ("SOUND", "NEGATIVE", "NULL", "TWICE")
                for edge in make_transitions(name)
            ),
            *make_transitions("ABOVE ONE", first=1.5),
            *make_transitions("NOT A NUMBER", first=float("nan")),
            *make_transitions("OPEN", last=0.9),
            *make_transitions("NO WAY ON")[:2],
            *make_transitions("THIN")[1:],
        ],
        total_population=[
            ("prison", 5, 254, name) for name in ("SOUND", "TWICE", "TWICE", "HELD")
        ],
    )
    errors = {
        "impossible_value": ["NEGATIVE", "NULL", "ABOVE ONE", "NOT A NUMBER"],
        "dead_end": ["NO EDGES", "NO WAY ON", "HELD"],
        "repeated_key": ["TWICE"],
        "open_curve": ["OPEN"],
        "missing_month": ["3/2000"],
    }
    expected = [(rule, subject, True) for rule in errors for subject in errors[rule]]
    assert_rows_equal(
        check_model_tables(tables), [*expected, ("single_length_curve", "THIN", False)]
    )


def test_model_revisions_match_separate_before_and_after_runs(spark, awkward_tables):
    query = """
        SELECT crime_type, (mean_months, monthly_admissions, population, implied_population)
        FROM result_of(steady_state_check)
    """
    before, after = (
        dict(select(awkward_tables, query, source))
        for source in ("custody_records", "result_of(merge_record_updates)")
    )
    assert before.keys() != after.keys()
    expected = []
    for offence in before | after:
        *metric_pairs, (old_implied, new_implied) = zip(
            *(run.get(offence, [None] * 4) for run in (before, after))
        )
        expected.append(
            (
                offence,
                *sum(metric_pairs, ()),
                (new_implied or 0.0) - (old_implied or 0.0),
            )
        )
    assert_rows_equal(model_revisions(spark, awkward_tables), expected)
