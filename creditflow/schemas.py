"""Declared schemas of the raw credit tables and the model vocabularies.

The raw tables arrive as Parquet with upper-case column names.  Each job
reads only the columns declared here, so a renamed or retyped column fails
fast instead of silently producing nulls.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


L, D, S, I = LongType(), DoubleType(), StringType(), IntegerType()

APPLICATION = _schema(
    ("SK_ID_CURR", L), ("TARGET", I), ("NAME_CONTRACT_TYPE", S), ("CODE_GENDER", S),
    ("CNT_CHILDREN", L), ("AMT_INCOME_TOTAL", D), ("AMT_CREDIT", D), ("AMT_ANNUITY", D),
    ("AMT_GOODS_PRICE", D), ("NAME_INCOME_TYPE", S), ("OCCUPATION_TYPE", S),
    ("ORGANIZATION_TYPE", S), ("DAYS_BIRTH", L), ("DAYS_EMPLOYED", L), ("EXT_SOURCE_2", D),
    ("EXT_SOURCE_3", D), ("DEF_60_CNT_SOCIAL_CIRCLE", D), ("AMT_REQ_CREDIT_BUREAU_DAY", D),
    ("AMT_REQ_CREDIT_BUREAU_YEAR", D),
)

PREVIOUS_APPLICATION = _schema(
    ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("NAME_CONTRACT_TYPE", S), ("AMT_ANNUITY", D),
    ("AMT_APPLICATION", D), ("AMT_CREDIT", D), ("AMT_GOODS_PRICE", D),
    ("FLAG_LAST_APPL_PER_CONTRACT", S), ("NFLAG_LAST_APPL_IN_DAY", L),
    ("NAME_CONTRACT_STATUS", S), ("DAYS_DECISION", L), ("NAME_PORTFOLIO", S),
)

INSTALLMENTS_PAYMENTS = _schema(
    ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("NUM_INSTALMENT_VERSION", D),
    ("NUM_INSTALMENT_NUMBER", L), ("DAYS_INSTALMENT", D), ("DAYS_ENTRY_PAYMENT", D),
    ("AMT_INSTALMENT", D), ("AMT_PAYMENT", D),
)

BUREAU = _schema(
    ("SK_ID_BUREAU", L), ("SK_ID_CURR", L), ("CREDIT_ACTIVE", S), ("CREDIT_CURRENCY", S),
    ("DAYS_CREDIT", L), ("CREDIT_DAY_OVERDUE", L), ("DAYS_CREDIT_ENDDATE", D),
    ("AMT_CREDIT_MAX_OVERDUE", D), ("CNT_CREDIT_PROLONG", L), ("AMT_CREDIT_SUM", D),
    ("AMT_CREDIT_SUM_DEBT", D), ("AMT_CREDIT_SUM_OVERDUE", D), ("CREDIT_TYPE", S),
)

BUREAU_BALANCE = _schema(("SK_ID_BUREAU", L), ("MONTHS_BALANCE", L), ("STATUS", S))

SCORING_REQUESTS = _schema(
    ("request_id", S), ("sent_at", TimestampType()), ("received_at", TimestampType()),
    ("channel", S), ("payload", S),
)

# The five raw credit tables, in the order the feature build reads them.
CREDIT_TABLES: dict[str, StructType] = {
    "application": APPLICATION,
    "previous_application": PREVIOUS_APPLICATION,
    "installments_payments": INSTALLMENTS_PAYMENTS,
    "bureau": BUREAU,
    "bureau_balance": BUREAU_BALANCE,
}

TABLES: dict[str, StructType] = {**CREDIT_TABLES, "scoring_requests": SCORING_REQUESTS}

# Model vocabularies.  These fix the feature names of the trained models, so
# they are part of the model contract rather than learned from each batch.
# Income types of the application form.
INCOME_TYPES = [
    "Businessman", "Commercial associate", "Maternity leave", "Pensioner",
    "State servant", "Student", "Unemployed", "Working",
]
# Occupation types of the application form.
OCCUPATION_TYPES = [
    "Accountants", "Cleaning staff", "Cooking staff", "Core staff", "Drivers", "HR staff",
    "High skill tech staff", "IT staff", "Laborers", "Low-skill Laborers", "Managers",
    "Medicine staff", "Private service staff", "Realty agents", "Sales staff", "Secretaries",
    "Security staff", "Waiters/barmen staff",
]
# Categories of earlier applications.
CONTRACT_TYPES = ["Cash loans", "Consumer loans", "POS", "Revolving loans"]
PORTFOLIOS = ["Cards", "Cars", "Cash", "POS"]
CONTRACT_STATUSES = ["Approved", "Canceled", "Refused", "Unused offer"]
# Categories of credit-bureau records.
CREDIT_ACTIVE_STATES = ["Active", "Bad debt", "Closed", "Sold"]
CREDIT_CURRENCIES = ["currency 1", "currency 2", "currency 3", "currency 4"]
CREDIT_TYPES = [
    "Another type of loan", "Car loan", "Cash loan (non-earmarked)", "Consumer credit",
    "Credit card", "Interbank credit", "Loan for business development",
    "Loan for purchase of shares (margin lending)", "Loan for the purchase of equipment",
    "Loan for working capital replenishment", "Microloan", "Mobile operator loan",
    "Mortgage", "Real estate loan", "Unknown type of loan",
]
# Monthly bureau statuses that mean a payment is overdue.
BAD_STATUSES = ["1", "2", "3", "4", "5"]
# Text that spells a missing value, compared ignoring case.
NULL_TOKENS = ["nan", "nat", "none", "null"]
# Placeholder that DAYS_EMPLOYED holds for applicants who are not employed.
DAYS_EMPLOYED_SENTINEL = 365243
