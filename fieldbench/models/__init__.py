"""Model fitting, scoring and tuning as distributed jobs."""
