"""DataFrame operators: cleaning, snapshots, change detection, SCD2, audits, reports and models."""
