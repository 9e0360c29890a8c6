"""Declared schemas of the raw inputs and the clean tables.

Every reader in the library passes one of these schemas instead of letting
Spark infer one, so a scan never makes an extra pass over the data and a
malformed file cannot change a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw card transactions as they land.
RAW_TRANSACTION = _struct(
    ("TRANSACTION_ID", _L), ("YEAR", _L), ("MONTH", _L), ("DAY", _L),
    ("CREDIT_CARD_NO", _S), ("CUST_SSN", _L), ("BRANCH_CODE", _L),
    ("TRANSACTION_TYPE", _S), ("TRANSACTION_VALUE", _D), ("RECEIVED_AT", _TS),
)

# Raw customer records as delivered.
RAW_CUSTOMER = _struct(
    ("SSN", _L), ("FIRST_NAME", _S), ("MIDDLE_NAME", _S), ("LAST_NAME", _S),
    ("CREDIT_CARD_NO", _S), ("STREET_NAME", _S), ("APT_NO", _S), ("CUST_CITY", _S),
    ("CUST_STATE", _S), ("CUST_COUNTRY", _S), ("CUST_ZIP", _S), ("CUST_PHONE", _L),
    ("CUST_EMAIL", _S), ("LAST_UPDATED", _S),
)

# Raw branch directory rows.
RAW_BRANCH = _struct(
    ("BRANCH_CODE", _L), ("BRANCH_NAME", _S), ("BRANCH_STREET", _S), ("BRANCH_CITY", _S),
    ("BRANCH_STATE", _S), ("BRANCH_ZIP", _L), ("BRANCH_PHONE", _S), ("LAST_UPDATED", _S),
)

# Requested changes to customer fields.
CUSTOMER_EDIT = _struct(
    ("SSN", _L), ("FIELD", _S), ("NEW_VALUE", _S), ("SEQ", _L), ("CHANGED_AT", _TS),
)

# Loan applications; Credit_History is the only numeric column.
LOAN_APPLICATION = _struct(
    ("Application_ID", _S), ("Gender", _S), ("Married", _S), ("Dependents", _S),
    ("Education", _S), ("Self_Employed", _S), ("Credit_History", _L),
    ("Property_Area", _S), ("Income", _S), ("Application_Status", _S),
)

# Log of HTTP fetches of loan-application pages.
LOAN_RESPONSE = _struct(
    ("url", _S), ("fetched_at", _TS), ("status_code", _I), ("body", _S), ("error", _S),
)

# Raw JSON Lines from the landing folder, one row per line.
FEED_LINE = _struct(("feed", _S), ("file_name", _S), ("line_no", _L), ("line", _S))

# Log of transaction files delivered to the landing folder, one row per delivery with its lines.
FEED_DELIVERY = _struct(("delivery_id", _L), ("file_name", _S), ("delivered_at", _TS), ("line_count", _L), ("lines", T.ArrayType(_S)))

# Clean tables, in output column order.
CLEAN_CUSTOMER = _struct(
    ("SSN", _I), ("FIRST_NAME", _S), ("MIDDLE_NAME", _S), ("LAST_NAME", _S),
    ("CREDIT_CARD_NO", _S), ("FULL_STREET_ADDRESS", _S), ("CUST_CITY", _S),
    ("CUST_STATE", _S), ("CUST_COUNTRY", _S), ("CUST_ZIP", _S), ("CUST_PHONE", _S),
    ("CUST_EMAIL", _S), ("LAST_UPDATED", _TS),
)

CLEAN_BRANCH = _struct(
    ("BRANCH_CODE", _I), ("BRANCH_NAME", _S), ("BRANCH_STREET", _S), ("BRANCH_CITY", _S),
    ("BRANCH_STATE", _S), ("BRANCH_ZIP", _S), ("BRANCH_PHONE", _S), ("LAST_UPDATED", _TS),
)

CLEAN_TRANSACTION = _struct(
    ("CUST_CC_NO", _S), ("TIMEID", _S), ("CUST_SSN", _I), ("BRANCH_CODE", _I),
    ("TRANSACTION_TYPE", _S), ("TRANSACTION_VALUE", _D), ("TRANSACTION_ID", _L),
    ("RECEIVED_AT", _TS),
)

# Customer columns that a change request may set.
EDITABLE_CUSTOMER_FIELDS = (
    "FIRST_NAME", "MIDDLE_NAME", "LAST_NAME", "CREDIT_CARD_NO", "FULL_STREET_ADDRESS",
    "CUST_CITY", "CUST_STATE", "CUST_COUNTRY", "CUST_ZIP", "CUST_PHONE",
)

# Names under which the card ETL stores its three clean tables.
CUSTOMER_TABLE = "CDW_SAPP_CUSTOMER"
BRANCH_TABLE = "CDW_SAPP_BRANCH"
TRANSACTION_TABLE = "CDW_SAPP_CREDIT_CARD"
LOAN_TABLE = "CDW_SAPP_loan_application"

# Feed schemas: the raw schema of each landing feed, without arrival columns.
FEED_SCHEMAS = {
    "transaction": T.StructType([f for f in RAW_TRANSACTION.fields if f.name != "RECEIVED_AT"]),
    "customer": RAW_CUSTOMER,
    "branch": RAW_BRANCH,
}
