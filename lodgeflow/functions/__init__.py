"""Column expressions and small per-row helpers (Arrow-batched) used by the jobs."""
