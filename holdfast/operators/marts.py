"""The warehouse models. Each is a SQL query over ``{source}``, so it can be defined as a view."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.functions.view_sql import (
    cents,
    decimal_cents,
    decimal_value,
    finite_or_null,
)

# The mart's customer feature columns, excluding the keys and label.
MART_FEATURES = (
    "tenure_months",
    "monthly_charges",
    "total_charges",
    "avg_monthly_spend",
    "is_long_contract",
    "is_electronic_check",
    "is_paperless_billing",
    "has_fiber_internet",
    "has_online_security",
    "has_tech_support",
    "has_streaming_tv",
    "has_streaming_movies",
)

STAGING_SQL = f"""
SELECT
    {{keys}},
    customerid AS customer_id,
    CASE churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS churn,
    tenure AS tenure_months,
    {cents("monthlycharges")} AS monthly_charges,
    {decimal_cents("totalcharges")} AS total_charges,
    contract,
    paperlessbilling AS paperless_billing,
    paymentmethod AS payment_method,
    internetservice AS internet_service,
    onlinesecurity AS online_security,
    onlinebackup AS online_backup,
    deviceprotection AS device_protection,
    techsupport AS tech_support,
    streamingtv AS streaming_tv,
    streamingmovies AS streaming_movies,
    phoneservice AS phone_service,
    multiplelines AS multiple_lines,
    gender,
    seniorcitizen,
    partner,
    dependents,
    (monthly_charges IS NULL AND monthlycharges IS NOT NULL)
        OR (total_charges IS NULL AND totalcharges IS NOT NULL) AS cast_failed
FROM {{source}}
"""

MART_SQL = """
SELECT
    {keys},
    customer_id,
    churn,
    tenure_months,
    monthly_charges,
    total_charges,
    if(tenure_months > 0, double(total_charges) / tenure_months, NULL) AS avg_monthly_spend,
    if(contract IN ('One year', 'Two year'), 1, 0) AS is_long_contract,
    if(payment_method ILIKE '%electronic check%', 1, 0) AS is_electronic_check,
    if(paperless_billing = 'Yes', 1, 0) AS is_paperless_billing,
    if(internet_service = 'Fiber optic', 1, 0) AS has_fiber_internet,
    if(online_security = 'Yes', 1, 0) AS has_online_security,
    if(tech_support = 'Yes', 1, 0) AS has_tech_support,
    if(streaming_tv = 'Yes', 1, 0) AS has_streaming_tv,
    if(streaming_movies = 'Yes', 1, 0) AS has_streaming_movies
FROM {source}
"""

CONTRACT_TYPE_CODE = (
    "CASE WHEN contract ILIKE '%two year%' THEN 2 "
    "WHEN contract ILIKE '%one year%' THEN 1 ELSE 0 END"
)

LENIENT_STAGING_SQL = f"""
SELECT
    {{keys}},
    customerid AS customer_id,
    tenure,
    {finite_or_null("monthlycharges")} AS monthly_charges,
    {decimal_value("totalcharges")} AS total_charges,
    if(churn IN ('Yes', '1', 'true', 'TRUE'), 1, 0) AS churn_flag,
    contract,
    paymentmethod AS payment_method,
    internetservice AS internet_service
FROM {{source}}
"""

LENIENT_MART_SQL = f"""
SELECT
    {{keys}},
    customer_id,
    tenure,
    monthly_charges,
    total_charges,
    churn_flag,
    {CONTRACT_TYPE_CODE} AS contract_type_code,
    CASE
        WHEN internet_service ILIKE '%fiber%' THEN 2
        WHEN internet_service ILIKE '%dsl%' THEN 1
        ELSE 0
    END AS internet_service_code
FROM {{source}}
"""


def query(model_sql: str, source: str) -> str:
    """Render a model's SQL to read from the given catalog table or view."""
    return model_sql.format(keys="cust_key", source=source)


def apply(model_sql: str, df: DataFrame, *extra_keys: str) -> DataFrame:
    """Run a model on a DataFrame, passing ``extra_keys`` through alongside the customer key."""
    keys = ", ".join(["cust_key", *extra_keys])
    return df.sparkSession.sql(model_sql.replace("{keys}", keys), source=df)


def build_mart_from_extract(raw_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Build one mart row for each row of a raw extract, bypassing the catalog."""
    return apply(MART_SQL, apply(STAGING_SQL, raw_df, *extra_keys), *extra_keys)
