"""Fitted models: portfolio optimizers and walk-forward forecasts."""
