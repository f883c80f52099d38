"""Batch jobs on the raw topic: cleaning, quarantining rejected messages, and drift detection."""
