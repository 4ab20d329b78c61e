"""Test jobs against hand-calculated results, using the small network dataset plus a few extra rows.

In April 2017, dealer A is paid 722.50: commission 212.50, tire tier 150, top-dealer bonus 300 and tires 60. B and D
appear in the payout with null totals, because B sold no tires and D sold only tires. C is ineligible; E is terminated.
"""

from dataclasses import dataclass, field
from datetime import date

import pytest

from forecourt import Programme, Store
from forecourt.jobs import JOBS
from forecourt.plans.audits.keys import KEY_FINDINGS
from tests.builders import bag, make_sale, write_tables
from tests.small_network import SMALL_NETWORK

APRIL = date(2017, 4, 1)
LATE = "2017-05-11 00:00:00"
APRIL_FILTER = "month_start = DATE '2017-04-01'"
APRIL_END = date(2017, 4, 30)
MAY = date(2017, 5, 1)
SINGLE_WINNER_OPTIONS = {"programme": Programme(top_dealer_places=1)}
# C moves to West (superseding a move to East), is renamed, then is deleted. The last event has an invalid change type.
DEALER_CHANGE_EVENTS = [
    (1, "2017-01-01", "upsert", "C", "Cedar", "East", None),
    (2, "2017-01-01", "upsert", "C", "Cedar", "West", None),
    (3, "2017-03-01", "upsert", "C", "Cypress", "West", None),
    (4, MAY, "delete", "C", None, None, None),
    (5, "2017-06-01", "UPSERT", "C", "Cedar", "North", None),
]


@dataclass(frozen=True)
class WorkedExample:
    rows: list[tuple]
    added: dict[str, list[tuple]] = field(default_factory=dict)
    options: dict = field(default_factory=dict)
    where: str = "true"


def write_network_with_extra_rows(input_dir, extra_rows: dict[str, list[tuple]]) -> str:
    tables = {
        name: SMALL_NETWORK.get(name, []) + extra_rows.get(name, [])
        for name in SMALL_NETWORK | extra_rows
    }
    return write_tables(input_dir, **tables)


def test_key_audit_stores_key_violations(spark, tmp_path):
    extra_rows = {
        "sales_ledger": [make_sale("Z", "P1", APRIL, 1)] * 2,
        "dealer_entity": [("A", "Ash", "North", None)],
    }
    JOBS["input_key_audit"](
        spark, write_network_with_extra_rows(tmp_path, extra_rows), tmp_path / "out"
    )
    findings_df = (
        Store(spark, tmp_path / "out").read(KEY_FINDINGS).drop("calendardate", "month")
    )
    assert set(bag(findings_df)) == {
        ("sales_ledger", "unknown_dealer", "Z", None, 2),
        ("part_catalog", "repeated_key", None, "P2", 2),
        ("dealer_entity", "repeated_key", "A", None, 2),
        ("dealer_entity", "conflicting_key", "A", None, 2),
    }
