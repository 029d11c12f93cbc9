"""DataFrame operators of the reconciliation and monitoring workload."""
