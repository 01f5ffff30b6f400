"""Training, tuning, selection and inference for the regression models."""
