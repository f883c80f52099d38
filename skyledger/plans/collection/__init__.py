"""Collector plans: poll the catalog locations, publish the provider's replies, and monitor API call health."""
