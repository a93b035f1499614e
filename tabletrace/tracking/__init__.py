"""Runtime lineage tracking: each tracked write emits a plan and an execution event."""
