"""Estimates, cards by state and rate changes, against exact counts in plain Python."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime
from fractions import Fraction

import pytest

from ratebook import catalog
from ratebook.config import DEFAULT_AS_OF
from ratebook.plans import billing
from ratebook.sources.tables import read_sources
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def location(request):
    return f"{data_dir()}/{request.param}"


@pytest.fixture(scope="module")
def means(spark, location):
    """Sorted provider means of each procedure."""
    rates = defaultdict(lambda: defaultdict(list))
    for r in catalog.resolved_rates(spark, location).collect():
        rates[r.procedure_code][r.provider_id].append(Fraction(r.rate))
    return {code: sorted(float(sum(v) / len(v)) for v in by.values()) for code, by in rates.items()}


def near_rank(value, ordered, wanted):
    """Whether the value is one of the list, at a rank close enough to the wanted one."""
    ranks = [k for k, mean in enumerate(ordered, 1) if mean == pytest.approx(value, abs=1e-9)]
    return any(abs(k - wanted) <= 0.01 * len(ordered) + 1 for k in ranks)


def test_medians_and_deciles_lie_near_their_ranks(spark, location, means):
    medians = {r.procedure_code: r for r in catalog.approx_network_median(spark, location).collect()}
    assert medians.keys() == means.keys()
    for code, row in medians.items():
        assert row.providers == len(means[code])
        assert near_rank(row.approx_median, means[code], len(means[code]) / 2)
    deciles = defaultdict(dict)
    for r in catalog.approx_rate_deciles(spark, location).collect():
        deciles[r.procedure_code][r.decile] = r.value
    assert deciles.keys() == means.keys()
    for code, values in deciles.items():
        assert sorted(values) == list(range(1, 10))
        assert [values[d] for d in range(1, 10)] == sorted(values.values())
        assert all(near_rank(v, means[code], d * len(means[code]) / 10) for d, v in values.items())


def test_patient_estimates(spark, location):
    patients, lines = defaultdict(set), defaultdict(int)
    src = read_sources(spark, location)
    for r in billing.paid_lines(src, DEFAULT_AS_OF, extra=("beneficiary_id",)).collect():
        patients[r.provider_id].add(r.beneficiary_id)
        lines[r.provider_id] += 1
    found = {r.provider_id: r for r in catalog.approx_patients_per_provider(spark, location).collect()}
    assert {k: r.lines for k, r in found.items()} == lines
    close = [abs(found[k].approx_patients - len(p)) <= 0.05 * len(p) for k, p in patients.items()]
    assert sum(close) >= 0.95 * len(close)


def test_rollup_equals_single_cards(spark, location):
    rows = defaultdict(set)
    for r in catalog.network_kpis_rollup(spark, location).collect():
        rows[r.state].add(tuple(r)[1:])
    assert rows["ALL"] == {tuple(r) for r in catalog.network_kpis(spark, location).collect()}
    for state in sorted(s for s in rows if s not in (None, "ALL"))[:2]:
        assert rows[state] == {tuple(r) for r in catalog.slice_model(spark, location, states=(state,)).collect()}


def test_changes_between_two_dates(spark, location):
    def singles(as_of):
        rows = catalog.resolved_rates_single(spark, location, as_of=as_of).collect()
        return {(r.provider_id, r.procedure_code, r.occupation_norm, r.age_band): (r.rate, r.min_priority) for r in rows}

    old, new = singles(datetime(2024, 1, 1)), singles(DEFAULT_AS_OF)
    none = None, None
    expected = set()
    for key in old.keys() | new.keys():
        (a, p), (b, q) = old.get(key, none), new.get(key, none)
        if (a, p) != (b, q):
            expected.add((*key, a, b, p, q, "ADDED" if key not in old else "REMOVED" if key not in new else "CHANGED"))
    found = [tuple(r) for r in catalog.rate_drift(spark, location).collect()]
    assert set(found) == expected and len(found) == len(expected)
