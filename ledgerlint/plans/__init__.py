"""The subscription models: staging, reconciliation, issue tables, per-user state, batches and history."""
