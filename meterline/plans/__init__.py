"""End-to-end plans: billing events, storage samples, ledger upkeep, audits and reports."""
