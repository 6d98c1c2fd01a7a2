"""Standard customer table columns. Cleaning handles any additional columns by data type."""

KEY = "cust_key"
MODEL = "model_name"
LABEL = "churn_flag"
INDICATORS = "indicators"

IDENTIFIERS = (KEY, "customerid")

BILLING_COLUMNS = ("tenure", "monthlycharges", "totalcharges")
NUMERIC_COLUMNS = (*BILLING_COLUMNS, "seniorcitizen", "treatment", "churn_score")

CATEGORY_COLUMNS = (
    "contract",
    "internetservice",
    "paymentmethod",
    "gender",
    "paperlessbilling",
    "partner",
    "dependents",
    "phoneservice",
    "multiplelines",
    "onlinesecurity",
    "onlinebackup",
    "deviceprotection",
    "techsupport",
    "streamingtv",
    "streamingmovies",
)


def leaks_label(name: str) -> bool:
    """Return whether a column is the churn label or is derived from it (target leakage)."""
    return name == "churn" or name.startswith("churn_")
