"""Models for field imputation, posting clustering, forecasting and sign-in wall detection."""
