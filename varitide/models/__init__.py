"""Fitted models: growth rates, forecasts, classification, clustering and date estimation."""
