"""Data quality audits, alerts and reviews, and analysis of the validation rules."""
