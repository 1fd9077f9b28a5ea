"""Audit log models: role clustering, user similarity, anomaly detection, denial risk and volume forecasting."""
