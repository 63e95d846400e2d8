"""Read-only summaries of feeds, deliveries and the warehouse."""
