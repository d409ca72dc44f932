"""Model-based jobs for imputation, forecasting and anomaly detection."""
