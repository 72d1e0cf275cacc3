"""Billing window, paid-line rules, ages and the summary grain."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from ratebook.functions.claims import window_bounds, window_months
from ratebook.plans import billing
from tests.builders import PAST, D, procedure, provider, sources

AS_OF = datetime(2024, 3, 15, 12, 0)


def claim(cid, **kw):
    row = dict(claim_id=cid, batch_id=cid, original_batch_id=None, regime_code=1,
               regime_label="Internação Hospitalar", beneficiary_id=1, payee_provider_id=1,
               status=4, received_at=datetime(2024, 3, 1))
    row.update(kw)
    return row


def line(lid, cid=1, **kw):
    row = dict(line_id=lid, claim_id=cid, procedure_id=10, grade_type="Honorários", occupation=None,
               service_at=datetime(2024, 1, 10), paid_qty=D(1), paid_amount=D(100))
    row.update(kw)
    return row


def claim_sources(spark, lines, claims=None, beneficiaries=None, providers=None, holds=None):
    return sources(
        spark,
        claim_lines=lines,
        claims=claims or [claim(1)],
        beneficiaries=beneficiaries or [dict(beneficiary_id=1, enrolment_no="1", birth_date=date(1980, 5, 1))],
        providers=providers or [provider(1)],
        provider_holds=holds or [],
        procedures=[procedure(10, "2.01.01.001")],
    )


def test_window_bounds():
    start, end = window_bounds(AS_OF)
    assert start == datetime(2023, 3, 1) and end == datetime(2024, 2, 29)
    assert window_months(AS_OF)[0] == (2023, 3) and window_months(AS_OF)[-1] == (2024, 2)
    assert len(window_months(datetime(2024, 1, 5))) == 12


def test_window_edges(spark):
    lines = [
        line(1, service_at=datetime(2023, 3, 1, 0, 0)),
        line(2, service_at=datetime(2024, 2, 29, 0, 0)),
        line(3, service_at=datetime(2023, 2, 28, 23, 0)),
        line(4, service_at=datetime(2024, 2, 29, 10, 0)),
    ]
    kept = billing.paid_claim_lines(claim_sources(spark, lines), AS_OF)
    assert sorted(r.line_id for r in kept.collect()) == [1, 2]


def test_paid_line_rule_and_grades(spark):
    lines = [
        line(1, paid_qty=D(1), paid_amount=D(-5)),
        line(2, paid_qty=D(0), paid_amount=D(5)),
        line(3, paid_qty=D(0), paid_amount=D(0)),
        line(4, grade_type="materiais  "),
        line(5, grade_type=None),
        line(6, grade_type=" Medicamentos"),
    ]
    kept = billing.paid_claim_lines(claim_sources(spark, lines), AS_OF)
    assert sorted(r.line_id for r in kept.collect()) == [1, 2, 6]


def test_provider_type_and_resubmission(spark):
    for prov in (provider(1, provider_type=None), provider(1, provider_type=21), provider(1, category=16)):
        assert billing.paid_claim_lines(claim_sources(spark, [line(1)], providers=[prov]), AS_OF).count() == 0
    resub = [claim(1, original_batch_id=9)]
    assert billing.paid_claim_lines(claim_sources(spark, [line(1)], claims=resub), AS_OF).count() == 0


def test_age_counts_year_boundaries(spark):
    bens = [dict(beneficiary_id=1, enrolment_no="1", birth_date=date(2006, 12, 31)),
            dict(beneficiary_id=2, enrolment_no="2", birth_date=None)]
    claims = [claim(1, beneficiary_id=1), claim(2, beneficiary_id=2)]
    lines = [line(1, 1, service_at=datetime(2024, 1, 1)), line(2, 2, service_at=datetime(2024, 1, 1))]
    rows = billing.paid_claim_lines(claim_sources(spark, lines, claims, bens), AS_OF).collect()
    assert {(r.age, r.age_band) for r in rows} == {(18, "ADULTO"), (None, "ADULTO")}


def test_hidden_age_grain_and_repeats(spark):
    bens = [dict(beneficiary_id=1, enrolment_no="1", birth_date=date(1994, 1, 1)),
            dict(beneficiary_id=2, enrolment_no="2", birth_date=date(1984, 1, 1))]
    claims = [claim(1, beneficiary_id=1), claim(2, beneficiary_id=2), claim(2, beneficiary_id=2)]
    lines = [line(1, 1), line(2, 2), line(2, 2)]
    rows = billing.billing_summary(claim_sources(spark, lines, claims, bens), AS_OF).collect()
    assert [(r.age_band, r.paid_amount) for r in rows] == [("ADULTO", Decimal("100.00"))] * 2
    assert rows[0].regime == "INTERNAÇÃO HOSPITALAR"


def test_leave_and_termination_remove_lines(spark):
    leave = [dict(hold_id=1, provider_id=1, hold_kind="LEAVE", valid_from=None, valid_to=AS_OF)]
    term = [dict(hold_id=2, provider_id=1, hold_kind="PROCESS", process_type="D", valid_from=PAST, valid_to=None)]
    future_term = [dict(hold_id=3, provider_id=1, hold_kind="PROCESS", process_type="D",
                        valid_from=datetime(2030, 1, 1), valid_to=None)]
    assert billing.paid_claim_lines(claim_sources(spark, [line(1)], holds=leave), AS_OF).count() == 0
    assert billing.paid_claim_lines(claim_sources(spark, [line(1)], holds=term), AS_OF).count() == 0
    assert billing.paid_claim_lines(claim_sources(spark, [line(1)], holds=future_term), AS_OF).count() == 1


def test_audit_accounts_for_every_line(spark):
    lines = [line(1), line(2, paid_qty=D(0), paid_amount=D(0)), line(3, cid=99), line(4, procedure_id=77)]
    audit = {r.reason: r.lines for r in billing.claim_quality_audit(claim_sources(spark, lines), AS_OF).collect()}
    assert audit == {"BILLED": 1, "ZERO_PAYMENT": 1, "ORPHAN_CLAIM": 1, "ORPHAN_PROCEDURE": 1}
