"""The KPI catalog, the scorecard and the management reports."""
