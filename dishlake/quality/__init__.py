"""Data quality: quarantine, profiling, reconciliation and order anomaly detection."""
