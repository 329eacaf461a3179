"""Machine learning models for forecasting, clustering and scoring."""
