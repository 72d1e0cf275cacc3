"""Declared schemas of the twelve raw extracts.

Reading with a declared schema makes a type change in an extract fail the
job instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
TS = T.TimestampNTZType()
DATE = T.DateType()
QTY = T.DecimalType(12, 4)
PCT = T.DecimalType(5, 2)
PAID = T.DecimalType(18, 2)
RATE = T.DecimalType(18, 6)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PACKAGE_ITEM = _struct(
    ("generated_procedure_id", ID),
    ("fee_qty", QTY),
    ("cost_qty", QTY),
    ("fee_table_id", ID),
    ("cost_table_id", ID),
)

SCHEMAS: dict[str, T.StructType] = {
    "procedures": _struct(
        ("procedure_id", ID), ("procedure_code", STR), ("description", STR), ("inactive", STR)
    ),
    "unit_tables": _struct(("table_id", ID), ("unit_kind", STR), ("description", STR)),
    "unit_values": _struct(
        ("version_id", ID),
        ("table_id", ID),
        ("unit_kind", STR),
        ("unit_value", QTY),
        ("valid_from", TS),
        ("valid_to", TS),
    ),
    "price_list_items": _struct(
        ("item_id", ID),
        ("price_list_id", ID),
        ("procedure_id", ID),
        ("fee_qty", QTY),
        ("cost_qty", QTY),
        ("film_qty", QTY),
        ("valid_to", TS),
    ),
    "occupation_map": _struct(("occupation", STR), ("occupation_norm", STR)),
    "providers": _struct(
        ("provider_id", ID),
        ("tax_id", STR),
        ("provider_name", STR),
        ("state", STR),
        ("city", STR),
        ("legal_type", STR),
        ("category", INT),
        ("category_name", STR),
        ("provider_type", INT),
        ("accredited_at", TS),
        ("deaccredited_at", TS),
        ("blocked_at", TS),
    ),
    "provider_holds": _struct(
        ("hold_id", ID),
        ("provider_id", ID),
        ("hold_kind", STR),
        ("process_type", STR),
        ("valid_from", TS),
        ("valid_to", TS),
    ),
    "provider_specialties": _struct(
        ("link_id", ID),
        ("provider_id", ID),
        ("specialty_id", ID),
        ("specialty", STR),
        ("valid_from", TS),
        ("valid_to", TS),
    ),
    "rate_contracts": _struct(
        ("contract_id", ID),
        ("tier", INT),
        ("provider_id", ID),
        ("procedure_id", ID),
        ("regime_code", INT),
        ("price_list_id", ID),
        ("code_from", STR),
        ("code_to", STR),
        ("occupation", STR),
        ("max_age", INT),
        ("fee_qty", QTY),
        ("cost_qty", QTY),
        ("film_qty", QTY),
        ("fee_pct", PCT),
        ("cost_pct", PCT),
        ("film_pct", PCT),
        ("fee_table_id", ID),
        ("cost_table_id", ID),
        ("film_table_id", ID),
        ("valid_from", TS),
        ("valid_to", TS),
        ("package_items", T.ArrayType(PACKAGE_ITEM, True)),
    ),
    "beneficiaries": _struct(("beneficiary_id", ID), ("enrolment_no", STR), ("birth_date", DATE)),
    "claims": _struct(
        ("claim_id", ID),
        ("batch_id", ID),
        ("original_batch_id", ID),
        ("regime_code", INT),
        ("regime_label", STR),
        ("beneficiary_id", ID),
        ("payee_provider_id", ID),
        ("status", INT),
        ("received_at", TS),
    ),
    "claim_lines": _struct(
        ("line_id", ID),
        ("claim_id", ID),
        ("procedure_id", ID),
        ("grade_type", STR),
        ("occupation", STR),
        ("service_at", TS),
        ("paid_qty", PAID),
        ("paid_amount", PAID),
    ),
}


def columns_of(table: str, *names: str, **renamed: str) -> T.StructType:
    """Some columns of an extract, with their types; ``renamed`` maps new names to stored ones."""
    stored = SCHEMAS[table]
    return _struct(*[(n, stored[n].dataType) for n in names], *[(n, stored[o].dataType) for n, o in renamed.items()])


# Tables whose repeated key means a re-delivered, identical row.
REDELIVERED = {
    "price_list_items": "item_id",
    "provider_holds": "hold_id",
    "provider_specialties": "link_id",
    "rate_contracts": "contract_id",
    "claims": "claim_id",
    "claim_lines": "line_id",
}

RATE_TABLES = (
    "rate_contracts",
    "providers",
    "provider_holds",
    "provider_specialties",
    "procedures",
    "price_list_items",
    "unit_tables",
    "unit_values",
    "occupation_map",
)
CLAIM_TABLES = ("claim_lines", "claims", "beneficiaries")
RAW_TABLES = RATE_TABLES + CLAIM_TABLES

# Output schemas of the model facts.
CANDIDATE_COLUMNS = (
    "provider_id",
    "procedure_code",
    "occupation",
    "max_age",
    "regime",
    "priority",
    "rate",
    "age_band",
)

RESOLVED_SCHEMA = _struct(
    ("provider_id", ID),
    ("procedure_code", STR),
    ("occupation", STR),
    ("occupation_norm", STR),
    ("age_band", STR),
    ("regime", STR),
    ("min_priority", INT),
    ("negotiation_type", STR),
    ("rate", RATE),
)
RESOLVED_COLUMNS = tuple(RESOLVED_SCHEMA.fieldNames())

BILLING_SCHEMA = _struct(
    ("provider_id", ID),
    ("procedure_code", STR),
    ("occupation", STR),
    ("age_band", STR),
    ("year", INT),
    ("month", INT),
    ("regime", STR),
    ("paid_qty", PAID),
    ("paid_amount", PAID),
)
BILLING_COLUMNS = tuple(BILLING_SCHEMA.fieldNames())
