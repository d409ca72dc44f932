"""Models for imputing missing classes, weights and months, forecasting, and finding peers."""
