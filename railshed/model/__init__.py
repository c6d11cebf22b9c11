"""Training, inference and evaluation for the models that predict whether a station is busy."""
