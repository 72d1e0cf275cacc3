"""Runnable jobs: each takes a Spark session and the folder of raw extracts.

Every function reads the twelve extracts (one Parquet dataset per table)
under ``location`` and returns the job's result as a lazy DataFrame; jobs
that load the reporting model also write it (see ``ratebook.plans.model``).
``as_of`` defaults to a late-2024 evaluation instant and may be a datetime
or an ISO string.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ratebook.config import DEFAULT_AS_OF
from ratebook.operators import eligibility
from ratebook.operators.materialize import materialize
from ratebook.plans import analytics as an
from ratebook.plans import billing as bl
from ratebook.plans import comparisons as cp
from ratebook.plans import forecast as fc
from ratebook.plans import impact as im
from ratebook.plans import lineage as ln
from ratebook.plans import lookups as lk
from ratebook.plans import model as md
from ratebook.plans import measures as ms
from ratebook.plans import rates as rt
from ratebook.plans import reports as rp
from ratebook.plans import selection as sl
from ratebook.plans import tiers as tr
from ratebook.sources import ingest as ig
from ratebook.sources.tables import Sources, read_sources
from ratebook.streaming import claims as sc
from ratebook.streaming import contracts as scr


def _ts(as_of) -> datetime:
    return datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of


def _src(spark: SparkSession, location: str) -> Sources:
    return read_sources(spark, location)


def _rates(src: Sources, as_of) -> DataFrame:
    return rt.dealt_rates(src, _ts(as_of))


def _billing(src: Sources, as_of) -> DataFrame:
    return bl.billing_summary(src, _ts(as_of))


# --- candidate rates by tier ------------------------------------------------

def regime_item_rates(spark, location, as_of=DEFAULT_AS_OF):
    """Tier 1: itemised contract prices for a care regime."""
    return tr.regime_item_rates(_src(spark, location), _ts(as_of))


def regime_range_rates(spark, location, as_of=DEFAULT_AS_OF):
    """Tier 2: code range over a generic price list, per care regime."""
    return tr.regime_range_rates(_src(spark, location), _ts(as_of))


def package_rates(spark, location, as_of=DEFAULT_AS_OF):
    """Tier 3: one rate per item of each negotiated package."""
    return tr.package_rates(_src(spark, location), _ts(as_of))


def item_rates_base(spark, location, as_of=DEFAULT_AS_OF):
    """Tier 4 before the consultation fallback."""
    return tr.item_rates_base(_src(spark, location), _ts(as_of))


def item_rates(spark, location, as_of=DEFAULT_AS_OF):
    """Tier 4 with the consultation fallback to active specialties."""
    return tr.item_rates(_src(spark, location), _ts(as_of))


def range_rates(spark, location, as_of=DEFAULT_AS_OF):
    """Tier 5: generic price list by code range, no regime."""
    return tr.range_rates(_src(spark, location), _ts(as_of))


def active_specialties(spark, location, as_of=DEFAULT_AS_OF):
    """Current clinical specialties of each eligible provider."""
    return tr.active_specialties(_src(spark, location), _ts(as_of))


def candidate_rates(spark, location, as_of=DEFAULT_AS_OF):
    """All candidate rates of the five tiers in one shape."""
    return tr.candidate_rates(_src(spark, location), _ts(as_of))


# --- resolution ---------------------------------------------------------------

def resolved_rates(spark, location, as_of=DEFAULT_AS_OF):
    """The applicable rate per provider, procedure, occupation and age band."""
    return rt.resolved_rates(_src(spark, location), _ts(as_of))


def resolved_rates_single(spark, location, as_of=DEFAULT_AS_OF):
    """Resolved rates with exactly one row per rate key."""
    return rt.single_rates(_rates(_src(spark, location), as_of))


def ambiguous_rate_keys(spark, location, as_of=DEFAULT_AS_OF):
    """Rate keys that resolve to more than one row, with the spread of rates."""
    return rp.ambiguous_rate_keys(_rates(_src(spark, location), as_of))


def rate_key_lineage(spark, location, as_of=DEFAULT_AS_OF):
    """The contracts, price-list items and unit-value versions behind each applicable rate."""
    return ln.rate_key_lineage(_src(spark, location), _ts(as_of))


def contract_outcomes(spark, location, as_of=DEFAULT_AS_OF):
    """What becomes of each contract: it applies, is overridden, or gives no rate, and why."""
    return ln.contract_outcomes(_src(spark, location), _ts(as_of))


def tier_coverage(spark, location, as_of=DEFAULT_AS_OF):
    """Candidates, NULL rates and winners contributed by each tier."""
    src = _src(spark, location)
    candidates = materialize(tr.candidate_rates(src, _ts(as_of)))
    return rp.tier_coverage(spark, candidates, rt.resolve(candidates, src.occupation_map))


# --- eligibility and lookups --------------------------------------------------

def eligible_providers(spark, location, as_of=DEFAULT_AS_OF):
    """Which providers pass each tier's and billing's policy at ``as_of``."""
    src = _src(spark, location)
    return eligibility.eligibility_flags(src.providers, src.provider_holds, _ts(as_of))


# --- billing --------------------------------------------------------------------

def enrich_claim_lines(spark, location):
    """Claim lines with their claim, batch, procedure, patient and payee."""
    return bl.enrich_claim_lines(_src(spark, location))


def paid_claim_lines(spark, location, as_of=DEFAULT_AS_OF):
    """Paid, eligible lines of the twelve closed months, with age band."""
    return bl.paid_claim_lines(_src(spark, location), _ts(as_of))


def billing_summary(spark, location, as_of=DEFAULT_AS_OF):
    """Paid quantity and amount per provider, procedure, occupation, age, month, regime."""
    return _billing(_src(spark, location), as_of)


def claim_quality_audit(spark, location, as_of=DEFAULT_AS_OF):
    """Raw claim lines counted by the first reason they miss billing."""
    return bl.claim_quality_audit(_src(spark, location), _ts(as_of))


# --- measures -------------------------------------------------------------------

def provider_rates(spark, location, as_of=DEFAULT_AS_OF):
    return ms.provider_rates(_rates(_src(spark, location), as_of))


def negotiated_rate(spark, location, as_of=DEFAULT_AS_OF):
    return ms.negotiated_rate(_rates(_src(spark, location), as_of))


def network_mean(spark, location, as_of=DEFAULT_AS_OF):
    return ms.network_mean(_rates(_src(spark, location), as_of))


def network_median(spark, location, as_of=DEFAULT_AS_OF):
    return ms.network_median(_rates(_src(spark, location), as_of))


def network_min(spark, location, as_of=DEFAULT_AS_OF):
    return ms.network_min(_rates(_src(spark, location), as_of))


def network_max(spark, location, as_of=DEFAULT_AS_OF):
    return ms.network_max(_rates(_src(spark, location), as_of))


def providers_above_mean(spark, location, as_of=DEFAULT_AS_OF):
    return ms.providers_above_mean(_rates(_src(spark, location), as_of))


def lowest_rate_provider(spark, location, as_of=DEFAULT_AS_OF):
    src = _src(spark, location)
    return ms.lowest_rate_provider(_rates(src, as_of), src.providers)


def highest_rate_provider(spark, location, as_of=DEFAULT_AS_OF):
    src = _src(spark, location)
    return ms.highest_rate_provider(_rates(src, as_of), src.providers)


def compare_to_network(spark, location, as_of=DEFAULT_AS_OF):
    return ms.compare_to_network(_rates(_src(spark, location), as_of))


def network_kpis(spark, location, as_of=DEFAULT_AS_OF):
    """Dashboard card per procedure."""
    src = _src(spark, location)
    return ms.network_kpis(_rates(src, as_of), src.providers)


def provider_ranking(spark, location, as_of=DEFAULT_AS_OF):
    src = _src(spark, location)
    return ms.provider_ranking(_rates(src, as_of), src.providers)


def total_visits(spark, location, as_of=DEFAULT_AS_OF):
    return rp.total_visits(_billing(_src(spark, location), as_of))


def total_paid(spark, location, as_of=DEFAULT_AS_OF):
    return rp.total_paid(_billing(_src(spark, location), as_of))


def rate_with_production(spark, location, as_of=DEFAULT_AS_OF):
    src = _src(spark, location)
    return rp.rate_with_production(_rates(src, as_of), _billing(src, as_of), True)


def rate_without_production(spark, location, as_of=DEFAULT_AS_OF):
    src = _src(spark, location)
    return rp.rate_with_production(_rates(src, as_of), _billing(src, as_of), False)


# --- reports --------------------------------------------------------------------

def rate_vs_volume(spark, location, as_of=DEFAULT_AS_OF):
    src = _src(spark, location)
    return rp.rate_vs_volume(_rates(src, as_of), _billing(src, as_of))


def rate_by_state(spark, location, as_of=DEFAULT_AS_OF):
    src = _src(spark, location)
    return rp.rate_by_state(_rates(src, as_of), src.providers)


def rate_by_regime(spark, location, as_of=DEFAULT_AS_OF):
    return rp.rate_by_regime(_rates(_src(spark, location), as_of))


def rate_by_negotiation_type(spark, location, as_of=DEFAULT_AS_OF):
    return rp.rate_by_negotiation_type(_rates(_src(spark, location), as_of))


def rate_by_specialty(spark, location, as_of=DEFAULT_AS_OF):
    src = _src(spark, location)
    return rp.rate_by_specialty(_rates(src, as_of), tr.active_specialties(src, _ts(as_of)))


def consultation_rates_by_occupation(spark, location, as_of=DEFAULT_AS_OF):
    return rp.consultation_rates_by_occupation(_rates(_src(spark, location), as_of))


def state_procedure_kpis(spark, location, as_of=DEFAULT_AS_OF):
    src = _src(spark, location)
    return rp.state_procedure_kpis(_rates(src, as_of), src.providers)


def _select(job, spark, location, as_of, chosen: sl.Selection) -> DataFrame:
    src = _src(spark, location)
    return job(chosen, _rates(src, as_of), _billing(src, as_of), src.providers,
               tr.active_specialties(src, _ts(as_of)))


def slice_model(spark, location, as_of=DEFAULT_AS_OF, states=("SP",), production=sl.EVERY, **values):
    """Dashboard card per procedure under a user's selection.

    ``values`` are further lists of a ``Selection``, such as ``negotiation_types``
    or ``specialties``; what is not given is not restricted.
    """
    return _select(sl.slice_model, spark, location, as_of,
                   sl.Selection(states=states, production=production, **values))


def selection_kpis(spark, location, as_of=DEFAULT_AS_OF, **values):
    """Rate and volume measures of a ``Selection``, in total and by each value of every dimension."""
    return _select(sl.selection_kpis, spark, location, as_of, sl.Selection(**values))


def network_kpis_rollup(spark, location, as_of=DEFAULT_AS_OF):
    src = _src(spark, location)
    return rp.network_kpis_rollup(_rates(src, as_of), src.providers)


def monthly_volume(spark, location, as_of=DEFAULT_AS_OF):
    return rp.monthly_volume(spark, _billing(_src(spark, location), as_of), _ts(as_of))


def top_providers(spark, location, as_of=DEFAULT_AS_OF, k=10):
    src = _src(spark, location)
    return rp.top_providers(_rates(src, as_of), _billing(src, as_of), src.providers, k)


def production_share(spark, location, as_of=DEFAULT_AS_OF):
    src = _src(spark, location)
    return rp.production_share(_rates(src, as_of), _billing(src, as_of))


def dim_production(spark, location, as_of=DEFAULT_AS_OF):
    src = _src(spark, location)
    return rp.dim_production(src.providers, _billing(src, as_of))


def age_band_mix(spark, location, as_of=DEFAULT_AS_OF):
    return rp.age_band_mix(_billing(_src(spark, location), as_of))


def monthly_paid_by_regime(spark, location, as_of=DEFAULT_AS_OF):
    return rp.monthly_paid_by_regime(_billing(_src(spark, location), as_of))


def provider_concentration(spark, location, as_of=DEFAULT_AS_OF):
    return rp.provider_concentration(_billing(_src(spark, location), as_of))


def renegotiation_targets(spark, location, as_of=DEFAULT_AS_OF):
    src = _src(spark, location)
    return rp.renegotiation_targets(_rates(src, as_of), _billing(src, as_of))


def link_facts(spark, location, as_of=DEFAULT_AS_OF):
    src = _src(spark, location)
    return rp.link_facts(_rates(src, as_of), bl.billing_with_norm(src, _ts(as_of)))


def billed_vs_negotiated(spark, location, as_of=DEFAULT_AS_OF):
    return rp.billed_vs_negotiated(link_facts(spark, location, as_of))


def unpriced_billing(spark, location, as_of=DEFAULT_AS_OF):
    return rp.unpriced_billing(link_facts(spark, location, as_of))


def billing_link_causes(spark, location, as_of=DEFAULT_AS_OF):
    """Why billed activity finds no negotiated rate, and which rate comes nearest."""
    src = _src(spark, location)
    return rp.billing_link_causes(_rates(src, as_of), bl.billing_with_norm(src, _ts(as_of)), src.rate_contracts)


# --- lookups and audits ---------------------------------------------------------

def dim_providers(spark, location):
    """Provider dimension: identity, location, legal type and category."""
    return lk.dim_providers(_src(spark, location))


def dim_procedures(spark, location):
    """Procedure dimension."""
    return lk.dim_procedures(_src(spark, location))


def normalize_occupation(spark, location):
    """Normal form of every occupation met in contracts and claim lines."""
    return lk.normalize_occupation(_src(spark, location))


def expand_code_ranges(spark, location):
    """Range contracts expanded to the list items inside their code range."""
    return lk.expand_code_ranges(_src(spark, location))


def contract_expiry_watch(spark, location, as_of=DEFAULT_AS_OF, horizon_days=90):
    """Contracts ending within ``horizon_days`` after ``as_of``."""
    return lk.contract_expiry_watch(_src(spark, location), _ts(as_of), horizon_days)


def unit_value_status(spark, location, as_of=DEFAULT_AS_OF):
    """Whether each contract has a current unit value per unit kind."""
    return lk.unit_value_status(_src(spark, location), _ts(as_of))


def rate_drift(spark, location, from_ts="2024-01-01T00:00:00", to_ts=DEFAULT_AS_OF):
    """Rate keys whose applicable rate or tier changed between two instants."""
    return lk.rate_drift(_src(spark, location), _ts(from_ts), _ts(to_ts))


def approx_network_median(spark, location, as_of=DEFAULT_AS_OF):
    """Approximate network median per procedure from a quantile sketch."""
    return lk.approx_network_median(_rates(_src(spark, location), as_of))


def approx_rate_deciles(spark, location, as_of=DEFAULT_AS_OF):
    """Approximate deciles of provider mean rates per procedure."""
    return lk.approx_rate_deciles(_rates(_src(spark, location), as_of))


def late_claims_by_month(spark, location, as_of=DEFAULT_AS_OF):
    """Paid activity per month and the part of it that arrived late."""
    return bl.late_claims_by_month(_src(spark, location), _ts(as_of))


def approx_patients_per_provider(spark, location, as_of=DEFAULT_AS_OF):
    """Approximate distinct patients per provider in the window."""
    return bl.approx_patients_per_provider(_src(spark, location), _ts(as_of))


# --- what rates mean in money ------------------------------------------------------

def repricing_impact(spark, location, from_ts=DEFAULT_AS_OF, to_ts="2027-01-01T00:00:00"):
    """Paid volume of the closed months at the rates of two dates, to size a renegotiation."""
    src = _src(spark, location)
    return im.repricing_impact(_billing(src, from_ts), _rates(src, from_ts), _rates(src, to_ts))


def specialty_rate_gap(spark, location, as_of=DEFAULT_AS_OF):
    """Distance of each provider's rate from the median of its specialty."""
    src = _src(spark, location)
    return im.specialty_rate_gap(_rates(src, as_of), tr.active_specialties(src, _ts(as_of)))


def claim_price_check(spark, location, as_of=DEFAULT_AS_OF):
    """Paid lines below, within or above what the provider's rates support."""
    src = _src(spark, location)
    return im.claim_price_check(bl.paid_claim_lines(src, _ts(as_of)), _rates(src, as_of))


def paid_change_drivers(
    spark, location, from_ts="2024-01-01T00:00:00", to_ts="2025-01-01T00:00:00", full_last_day=True
):
    """Why each procedure's paid amount changed: volume, price or a shift between providers."""
    return im.paid_change_drivers(_src(spark, location), _ts(from_ts), _ts(to_ts), full_last_day)


# --- analytics ------------------------------------------------------------------

def unit_value_impact(spark, location, as_of=DEFAULT_AS_OF, pct=5):
    """What raising each unit-value table by ``pct`` percent adds to the cost of the billed volume."""
    src = _src(spark, location)
    return im.unit_value_impact(src, _billing(src, as_of), _ts(as_of), pct)


def package_vs_itemised(spark, location, as_of=DEFAULT_AS_OF):
    """Whether a package costs more or less than its items at the provider's other contracts."""
    return cp.package_vs_itemised(_src(spark, location), _ts(as_of))


def cheaper_nearby_providers(spark, location, as_of=DEFAULT_AS_OF):
    """What the billed volume would save at the cheapest active provider of the same city."""
    src = _src(spark, location)
    return cp.cheaper_nearby_providers(src, _rates(src, as_of), _billing(src, as_of), _ts(as_of))


def provider_price_index(spark, location, as_of=DEFAULT_AS_OF):
    """One price level per provider against the network, over like procedures."""
    src = _src(spark, location)
    return cp.provider_price_index(_rates(src, as_of), _billing(src, as_of))


def paid_completion_forecast(spark, location, as_of=DEFAULT_AS_OF):
    """What each recent month will have paid once its late claims are in."""
    return fc.paid_completion_forecast(_src(spark, location), _ts(as_of))


def paid_amount_anomalies(spark, location, as_of=DEFAULT_AS_OF):
    """Robust scores of paid lines whose amount per unit is unusual."""
    return an.paid_amount_anomalies(bl.paid_claim_lines(_src(spark, location), _ts(as_of)))


def expected_rate_model(spark, location, as_of=DEFAULT_AS_OF):
    """Rates against a model of the expected rate; far-above rates flagged."""
    src = _src(spark, location)
    return an.expected_rate_model(_rates(src, as_of), src.providers, tr.active_specialties(src, _ts(as_of)))


def provider_peer_clusters(spark, location, as_of=DEFAULT_AS_OF, k=5):
    """Providers grouped into peer sets by the shape of their rate profiles."""
    return an.provider_peer_clusters(_rates(_src(spark, location), as_of), k=k)


# --- model loads (write below ``target``, default: the model folder) ------------

def _target(spark, location, target):
    return target or md.default_target(spark, location)


def ingest_sources(spark, location, target=None):
    """Land every raw extract with its declared schema; per-table counts."""
    return ig.ingest_sources(spark, location, f"{_target(spark, location, target)}/landing")


def load_resolved_rates(spark, location, as_of=DEFAULT_AS_OF, target=None):
    """Publish a new version of the resolved-rates fact."""
    return md.load_resolved_rates(_src(spark, location), _ts(as_of), _target(spark, location, target))


def load_billing_summary(spark, location, as_of=DEFAULT_AS_OF, target=None):
    """Replace the billing fact's window, month partitions by month."""
    return md.load_billing_summary(_src(spark, location), _ts(as_of), _target(spark, location, target))


def merge_billing_months(spark, location, as_of=DEFAULT_AS_OF, target=None, previous_as_of=None):
    """Incremental billing load over a table loaded one month earlier.

    When the target holds no billing load yet, a full load at
    ``previous_as_of`` (default: one month before ``as_of``) is made first.
    """
    src = _src(spark, location)
    tgt = _target(spark, location, target)
    as_of = _ts(as_of)
    if md.latest_load_or_none(spark, tgt, "billing") is None:
        prev = _ts(previous_as_of) if previous_as_of else md.month_before(as_of)
        md.load_billing_summary(src, prev, tgt)
    return md.merge_billing_months(src, as_of, tgt)


def refresh_model(spark, location, as_of=DEFAULT_AS_OF, target=None):
    """Materialise the whole reporting model for one ``as_of``."""
    return md.refresh_model(_src(spark, location), _ts(as_of), _target(spark, location, target))


def publish_reports(spark, location, as_of=DEFAULT_AS_OF, target=None):
    """Load the model, then write the data of all dashboard visuals from that one load."""
    target = _target(spark, location, target)
    md.refresh_model(_src(spark, location), _ts(as_of), target)
    return md.publish_reports(spark, target)


def last_refresh(spark, location, as_of=DEFAULT_AS_OF, target=None):
    """When the model was last loaded, as a label; an unloaded model is loaded first."""
    target = _target(spark, location, target)
    if not md.has_loads(spark, target):
        md.refresh_model(_src(spark, location), _ts(as_of), target)
    return md.last_refresh(spark, target)


def backfill_billing_history(spark, location, first="2024-01", last="2024-12", target=None):
    """Billing summaries at each month start, one partition per month."""
    return md.backfill_billing_history(_src(spark, location), first, last,
                                       _target(spark, location, target))


def rate_snapshot_history(spark, location, first="2024-01", last="2024-12", target=None):
    """Resolved rates at each month start, one partition per month."""
    return md.rate_snapshot_history(_src(spark, location), first, last,
                                    _target(spark, location, target))


def model_csv_roundtrip(spark, location, as_of=DEFAULT_AS_OF, target=None):
    """Resolved rates exported as sample-shaped CSV and read back typed."""
    return md.model_csv_roundtrip(_src(spark, location), _ts(as_of), _target(spark, location, target))


def load_model_csv(spark, location, as_of=DEFAULT_AS_OF, target=None):
    """The whole model written as CSV files, loaded from them and checked for orphans."""
    root = md.write_model_files(_src(spark, location), _ts(as_of), _target(spark, location, target))
    return md.check_model_files(spark, root)


# --- streaming ------------------------------------------------------------------

def stream_paid_claim_lines(spark, location, as_of=DEFAULT_AS_OF, target=None):
    """Running paid totals per provider and service month from a line stream."""
    return sc.stream_paid_claim_lines(_src(spark, location), _ts(as_of),
                                      _target(spark, location, target))


def stream_monthly_volume(spark, location, as_of=DEFAULT_AS_OF, target=None):
    """Monthly paid volume of the closed months from a line stream."""
    return sc.stream_monthly_volume(_src(spark, location), _ts(as_of),
                                    _target(spark, location, target))


def stream_contract_rates(spark, location, as_of=DEFAULT_AS_OF, target=None):
    """Resolved rates kept current from a stream of contract rows."""
    return scr.stream_contract_rates(_src(spark, location), _ts(as_of),
                                     _target(spark, location, target))
