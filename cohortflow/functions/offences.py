"""Column expressions for deriving offences from a record's charge slots."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortflow.conventions import SLOTS
from cohortflow.functions.text import ColumnOrName, is_non_empty, or_blank

Slots = Sequence[tuple[str, str]]

CHARGE_SLOTS: Slots = tuple((f"crime{slot}", f"class{slot}") for slot in SLOTS)


def build_offence_key(description: ColumnOrName, felony_class: ColumnOrName) -> Column:
    """Build the composite key ``description|class``, since a description can have two classes."""
    return F.concat(or_blank(description), F.lit("|"), or_blank(felony_class))


def extract_offence_class(key: ColumnOrName) -> Column:
    """Extract the class after the key's last ``|``, since the description may also contain one."""
    return F.substring_index(key, "|", -1)


def most_serious_offence(slots: Slots = CHARGE_SLOTS) -> tuple[Column, Column]:
    """Return the description and class of the slot with the lexicographically smallest class.

    Ties go to the earliest slot. The first slot is always eligible, so it is selected whenever its
    class is blank. Among the other slots, the first blank class excludes that slot and all later
    ones.
    """
    descriptions, classes = ([F.col(name) for name in names] for names in zip(*slots))
    selected_slot = F.lit(1)
    for index, candidate_class in enumerate(classes[1:], start=1):
        is_eligible = [felony_class != "" for felony_class in classes[1 : index + 1]]
        is_more_serious = [
            candidate_class < earlier_class for earlier_class in classes[:index]
        ]
        selected_slot = F.when(
            reduce(and_, is_eligible + is_more_serious), index + 1
        ).otherwise(selected_slot)
    return or_blank(F.elt(selected_slot, *descriptions)), or_blank(
        F.elt(selected_slot, *classes)
    )


def collect_offence_keys(slots: Slots = CHARGE_SLOTS) -> Column:
    """Return the sorted, distinct offence keys of slots with both a description and a class."""
    keys = [
        F.when(
            is_non_empty(description) & is_non_empty(felony_class),
            build_offence_key(description, felony_class),
        )
        for description, felony_class in slots
    ]
    return F.sort_array(
        F.array_distinct(F.array_remove(F.array(*map(or_blank, keys)), ""))
    )
