"""Statistical models for imputation, forecasting and anomaly detection."""
