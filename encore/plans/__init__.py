"""Feature-building stages and the runnable jobs."""
