"""Models trained on the event log. Spark aggregates events into the counts used for fitting."""
