"""Business constants and defaults used by the pricing and billing jobs.

Every job takes ``as_of`` explicitly so that a run is repeatable; the other
values are the insurer's business rules and can be overridden per call.
"""

from __future__ import annotations

from datetime import datetime

# Default evaluation instant of the jobs (a late-2024 reference date).
DEFAULT_AS_OF = datetime(2024, 11, 15, 12, 0, 0)

# Provider categories whose contracts are priced.
RATE_CATEGORIES = (1, 2, 3, 16)
# Provider categories whose claims are billed (16 is priced but never billed).
BILLING_CATEGORIES = (1, 2, 3)
# Provider type excluded from billing.
EXCLUDED_PROVIDER_TYPE = 21
# Claim status of a paid claim.
PAID_STATUS = 4

# Procedure code of the medical consultation, the only code priced per
# occupation and the one that falls back to the provider's specialties.
CONSULTATION_CODE = "1.01.01.012"
# Patients younger than this are paediatric (age band PED).
ADULT_AGE = 18
PEDIATRIC_BAND = "PED"
ADULT_BAND = "ADULTO"

# Non-clinical specialties that never count as a provider specialty.  They are
# compared ignoring case and trailing blanks; the first name has two blanks
# after the dash.
EXCLUDED_SPECIALTIES = (
    "MAT/MED -  MATERIAIS E MEDICAMENTOS",
    "HOSPITAL",
    "MATERNIDADE",
    "SAUDE EM CASA",
    "TERAPIA INTENSIVA",
    "MEDICINA INTENSIVA",
    "ALIMENTACAO PARENTERAL E ENTERAL",
    "VACINAS",
)

# Claim-line grades that are not billed (materials and drugs), compared
# ignoring case and trailing blanks.
EXCLUDED_GRADES = ("MATERIAIS", "MEDICAMENTOS")

# Care-regime labels of the itemised and range contracts by regime code.
REGIME_LABELS = {
    1: "AMBULATORIAL",
    2: "DOMICILIAR",
    3: "INTERNAÇÃO HOSPITALAR",
    4: "INTERNAÇÃO EM CASA",
    5: "HOSPITAL DIA",
}

# Contract tiers, most specific first; the tier number is the priority.
TIER_REGIME_ITEM = 1
TIER_REGIME_RANGE = 2
TIER_PACKAGE = 3
TIER_ITEM = 4
TIER_RANGE = 5
TIERS = (1, 2, 3, 4, 5)

# Negotiation type of a resolved rate: packages versus open-account pricing.
PACKAGE_TYPE = "PACOTE"
OPEN_ACCOUNT_TYPE = "CONTA ABERTA"

# Production flag labels of the provider dimension.
HAS_PRODUCTION = "Sim"
NO_PRODUCTION = "Não"

# Twelve closed months make up the billing window.
BILLING_MONTHS = 12
# A claim line is late when received more than this many days after service.
LATE_DAYS = 60

# Hold kinds and the process type that marks a termination.
LEAVE = "LEAVE"
PROCESS = "PROCESS"
TERMINATION = "D"
