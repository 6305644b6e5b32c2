"""Multi-step plans: one run's extraction, and applying captured runs to the stored tables in time order."""
