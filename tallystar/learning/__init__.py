"""Models trained on order lines: forecasting, risk scoring, clustering, recommendations and outlier detection."""
