"""Tests for person record linkage and fuzzy matching of misspelt offences to the lookup table."""

import itertools
import random
import re
import string
from collections import defaultdict
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from cohortflow import session
from cohortflow.models import person_matching
from cohortflow.models.person_matching import match_persons_fuzzy
from cohortflow.operators.linkage import link_persons
from cohortflow.operators.offences import canonical_offences
from cohortflow.plans import offences, people
from tests.brute_force import components, day_of, edit_distance, normalize_text
from tests.support import (
    assert_rows_equal,
    make_df,
    record,
    select,
    make_stays,
    collect_tuples,
)


def read_stored_records(data_dir):
    return pq.read_table(f"{data_dir}/custody_records.parquet").to_pylist()


def reference_record_linkage(records):
    edges = []
    for row in records:
        name = normalize_text(row.get("full_name"))
        dob = day_of(row.get("dob"))
        edges.append((row["record_id"], row["record_id"]))
        if row.get("person_id") is not None:
            edges.append((row["record_id"], row["person_id"]))
        if name and dob:
            edges.append((row["record_id"], (name, dob)))
    clusters = (
        [node for node in component if isinstance(node, str)]
        for component in components(edges)
    )
    return [(record_id, min(ids), len(ids)) for ids in clusters for record_id in ids]


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_exact_linkage_matches_reference_connected_components(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_rows_equal(
        people.link_persons(spark, data_dir),
        reference_record_linkage(read_stored_records(data_dir)),
    )


def test_linkage_is_transitive_across_person_ids_names_and_record_ids(spark):
    rows = []
    for step in range(40):
        rows += [
            record(
                record_id=f"a{step}",
                person_id=step,
                full_name=f"n {step}",
                dob="1/2/1970",
            ),
            record(record_id=f"b{step}", full_name=f"N{step}", dob="1970-01-02"),
            record(record_id=f"b{step}", person_id=step + 1),
        ]
    singletons = [
        ("", "1/2/1970"),
        (" ", "1/2/1970"),
        ("N1", "1/2/70"),
        ("N1", "1/2/70"),
        ("n1", None),
    ]
    rows += [
        record(record_id=f"z{i}", full_name=name, dob=dob)
        for i, (name, dob) in enumerate(singletons)
    ]
    expected = reference_record_linkage(rows)
    assert sorted({size for *_, size in expected}) == [1, 80]
    assert_rows_equal(link_persons(make_df(spark, rows)), expected)


def test_fuzzy_matching_links_records_with_masked_person_ids(spark, sample_tables):
    records = read_stored_records(sample_tables)
    ground_truth = {
        record_id: person for record_id, person, _ in reference_record_linkage(records)
    }
    labelled_ids = {row["record_id"] for row in records if row["person_id"] is not None}
    held_out_ids = set(
        random.Random(0).sample(sorted(labelled_ids), len(labelled_ids) // 5)
    )
    masked = [
        row | {"person_id": None} if row["record_id"] in held_out_ids else row
        for row in records
    ]

    def get_linked_persons(assignments):
        """Map each held-out record to the true persons of the labelled records in its cluster."""
        known_persons = defaultdict(set)
        for record_id, person, *_ in assignments:
            if record_id in labelled_ids and record_id not in held_out_ids:
                known_persons[person].add(ground_truth[record_id])
        return {
            rid: known_persons[person]
            for rid, person, *_ in assignments
            if rid in held_out_ids
        }

    exact_links = get_linked_persons(reference_record_linkage(masked))
    result = collect_tuples(match_persons_fuzzy(make_df(spark, masked)))
    assert sorted(row[0] for row in result) == sorted(ground_truth)
    fuzzy_links = get_linked_persons(result)
    assert all(fuzzy_links[rid] >= exact_links[rid] for rid in held_out_ids)

    # Only score matches whose true person still has a labelled record. Any other match may
    # have found the same person under a reissued ID.
    linkable_persons = {ground_truth[rid] for rid in labelled_ids - held_out_ids}
    missed_ids = [
        rid
        for rid in held_out_ids
        if not exact_links[rid] and ground_truth[rid] in linkable_persons
    ]
    is_correct = [
        fuzzy_links[rid] == {ground_truth[rid]}
        for rid in missed_ids
        if fuzzy_links[rid]
    ]
    assert len(missed_ids) > 100
    assert sum(is_correct) / len(is_correct) > 0.98
    assert sum(is_correct) / len(missed_ids) > 0.85


def generate_noisy_person_records(n_persons):
    """Yield three synthetic records per person, with IDs ``<person>/<n>`` and injected errors."""
    rng = random.Random(0)
    names = ["".join(rng.choices(string.ascii_uppercase, k=7)) for _ in range(500)]
    for person in range(n_persons):
        surname, given_name = rng.sample(names, 2)
        dob = date(1970, 1, 1) + timedelta(rng.randrange(3000))
        demographics = {
            "sex": "MALE",
            "ethnicity": rng.choice("PQR"),
            "county": rng.choice(names[:9]),
        }
        errors = [
            {"full_name": f"{surname[:3]}{surname[4:]}, {given_name}"},
            {"full_name": f"{rng.choice(names)}, {given_name}"},
            {"full_name": f"{surname}, {given_name} JR"},
            {"dob": "UNKNOWN"},
            {"dob": f"20{dob:%y-%m-%d}"},
        ]
        for i, error in enumerate([{}, {}, rng.choice(errors)]):
            [person_id] = rng.choices([person, None, -person - 1], [80, 15, 5])
            identity = {
                "full_name": f"{surname}, {given_name}",
                "dob": str(dob),
                **demographics,
                **error,
            }
            yield record(record_id=f"{person}/{i}", person_id=person_id, **identity)


def test_fuzzy_matching_links_reissued_ids_with_high_precision_and_recall(spark):
    def get_linked_pairs(assignments):
        ids_by_person = defaultdict(list)
        for record_id, person, *_ in sorted(assignments):
            ids_by_person[person].append(record_id)
        return {
            pair
            for ids in ids_by_person.values()
            for pair in itertools.combinations(ids, 2)
        }

    rows = list(generate_noisy_person_records(4000))
    true_pairs = get_linked_pairs(
        (row["record_id"], row["record_id"].split("/")[0]) for row in rows
    )
    exact_pairs = get_linked_pairs(reference_record_linkage(rows))
    fuzzy_pairs = get_linked_pairs(
        collect_tuples(match_persons_fuzzy(make_df(spark, rows)))
    )
    assert exact_pairs <= fuzzy_pairs
    added_pairs = fuzzy_pairs - exact_pairs
    assert len(added_pairs & true_pairs) > 0.95 * len(added_pairs)
    assert len(added_pairs & true_pairs) > 0.85 * len(true_pairs - exact_pairs)


def test_fuzzy_matching_does_not_shuffle_exploded_blocking_keys(
    spark, monkeypatch, capsys
):
    original_store = session._store

    def explain_and_store(df):
        df.toArrow()
        df.explain("formatted")
        return original_store(df)

    rows = list(generate_noisy_person_records(300))
    monkeypatch.setattr(session, "_store", explain_and_store)
    assert match_persons_fuzzy(make_df(spark, rows)).count() == len(rows)
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([^)]+)", capsys.readouterr().out
    )
    assert len(rows) <= max(map(float, shuffle_row_counts)) <= 2 * len(rows)


def test_skewed_placeholder_values_match_regardless_of_task_size(spark, monkeypatch):
    rows = list(generate_noisy_person_records(300))
    for row in rows[:150]:
        row["dob"] = "1/1/1950"
    for row in rows[120:270]:
        row["full_name"] = "DOE, JOHN"
    records = make_df(spark, rows + rows[::7])
    expected = collect_tuples(match_persons_fuzzy(records))
    matched_ids = {record_id for record_id, _, _, rule, _ in expected if rule}
    assert matched_ids & {row["record_id"] for row in rows[:120]}
    assert matched_ids & {row["record_id"] for row in rows[150:270]}
    monkeypatch.setattr(person_matching, "RECORDS_PER_TASK", 100)
    assert_rows_equal(match_persons_fuzzy(records), expected)


def test_fuzzy_matching_links_rare_name_variants_but_not_name_collisions(
    spark, sample_tables
):
    # These people and their misspellings are synthetic test data.
    spellings = [
        "VANDERQUILL",
        "VANDERQUIL",
        "VANDERQUELL",
        "VANDERQUILLE",
        "VANDERQILL",
    ]
    cases = {
        "undated": [("ZORBRUCK, QUILLON", dob) for dob in ("3/4/1961", "", "UNKNOWN")],
        "thrice": [(f"{name}, YSOLDINE", "5/6/1962") for name in spellings[:3]],
        "five times": [(f"{name}, OSWALDO", "7/8/1963") for name in spellings],
        "namesake": [
            ("COMMONER, JOHN", f"{n + 1}/{n + 2}/195{n}" * (n < 9)) for n in range(11)
        ],
    }
    demographics = {"sex": "MALE", "ethnicity": "X", "county": "NOWHERE"}
    synthetic_rows = [
        record(record_id=f"~{label}/{n:02}", full_name=name, dob=dob, **demographics)
        for label, variants in cases.items()
        for n, (name, dob) in enumerate(variants)
    ]
    result_df = match_persons_fuzzy(
        make_df(spark, read_stored_records(sample_tables) + synthetic_rows)
    )
    ids = [row["record_id"] for row in synthetic_rows]
    expected = [(rid, rid if "namesake" in rid else f"{rid[:-2]}00") for rid in ids]
    assert_rows_equal(
        result_df.where("record_id LIKE '~%'").select("record_id", "person_key"),
        expected,
    )


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])
def test_suggested_keys_match_brute_force_search(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    lookup = dict(select(data_dir, "FROM offence_minimums"))
    expected = []
    for key, stay_count in select(data_dir, "FROM result_of(offence_frequency)"):
        if key not in lookup:
            distance, closest_key = min(
                (edit_distance(normalize_text(key), normalize_text(k)), k)
                for k in lookup
            )
            suggestion = (
                (closest_key, distance, lookup[closest_key])
                if distance <= 2
                else (None, None, None)
            )
            expected.append((key, stay_count, *suggestion))
    assert_rows_equal(offences.suggest_minimum_keys(spark, data_dir), expected)


def test_canonical_offences_corrects_typos_but_preserves_degrees_and_classes(spark):
    # The misspellings are synthetic test data.
    canonical_key = "KILN SABOTAGE 1ST|D"
    expected = [
        (canonical_key, 200, canonical_key),
        (" kiln  Sabotage 1st|d", 90, canonical_key),
        ("KILN SABOTGE 1ST|D", 20, canonical_key),
        ("KILN SAOBTAGE 1ST|D", 1, canonical_key),
        ("KLN SABOTGE 1ST|D", 1, "KLN SABOTGE 1ST|D"),
        ("KILT SABOTAGE 1ST|D", 30, "KILT SABOTAGE 1ST|D"),
        ("KILN SABOTAGE 2ST|D", 1, "KILN SABOTAGE 2ST|D"),
        ("KILN SABOTAGE 1ST|E", 1, "KILN SABOTAGE 1ST|E"),
        ("|", 1, "|"),
    ]
    rows = [
        record(crime1=key.split("|")[0], class1=key.split("|")[1])
        for key, stay_count, _ in expected
        for _ in range(stay_count)
    ]
    assert_rows_equal(canonical_offences(make_stays(spark, rows)), expected)


def test_canonical_spellings_independently_match_lookup_suggestions(
    spark, sample_tables
):
    canonical = dict(
        collect_tuples(offences.canonical_offences(spark, sample_tables).drop("stays"))
    )
    assert all(canonical[spelling] == spelling for spelling in canonical.values())
    suggestions = collect_tuples(
        offences.suggest_minimum_keys(spark, sample_tables).dropna()
    )
    assert len(suggestions) > 30
    for key, _, suggestion, *_ in suggestions:
        same_class = normalize_text(key).split("|")[-1] == suggestion.split("|")[-1]
        assert (canonical[key] == suggestion) == same_class
