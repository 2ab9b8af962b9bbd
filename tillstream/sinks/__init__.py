"""Writers: idempotent per-batch logs, versioned file tables and JDBC."""
