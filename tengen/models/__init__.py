"""Fitted models: ratings, mixtures, predictors and clusters."""
