"""Column expressions for timestamps, arithmetic, order-book measures and evaluation metrics."""
