"""MLlib churn models: training, scoring, persistence and feature importance."""
