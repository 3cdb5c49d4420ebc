"""Jobs that train models on the event log and report evaluation metrics."""
