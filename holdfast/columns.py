"""Column names shared across layers."""

PANEL_KEY = ("cutoff_date", "customer_id")

# Model input features, in order. The panel's other features are largely redundant with these.
MODEL_FEATURES = (
    "net_revenue_obs",
    "avg_revenue_per_line_obs",
    "recency_days_obs",
    "tenure_days_obs",
    "invoice_count_30d",
    "invoice_count_90d",
    "txn_count_30d",
    "net_revenue_30d",
    "avg_days_between_invoices",
    "return_ratio_obs",
)

LABELS = ("churn_label", "revenue_pred_window")

# Panel columns excluded from the model inputs. Any other numeric column is a feature.
NON_FEATURE_COLUMNS = (
    *PANEL_KEY,
    *LABELS,
    "last_purchase_date_obs",
    "first_purchase_date_obs",
    "txn_count_obs",
    "invoice_count_obs",
    "gross_revenue_obs",
    "return_revenue_obs",
    "active_days_obs",
    "txn_count_90d",
    "net_revenue_90d",
)

MODEL_SCORES = ("churn_prob", "spend_prob", "pred_revenue_if_spend")

EXPECTED_VALUES = ("expected_revenue", "expected_clv", "expected_loss")

# Trailing window lengths, in days, for the *_30d and *_90d columns.
TRAILING_DAYS = (30, 90)
