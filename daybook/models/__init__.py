"""Models for forecasting and for imputing missing values in the logs and the configuration."""
