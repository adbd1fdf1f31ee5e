"""Models trained on fleet history for vehicle positioning, forecasting and anomaly detection."""
