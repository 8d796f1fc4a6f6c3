"""Single-series forecasting models. ``operators.per_series`` runs them on all series across the cluster."""
