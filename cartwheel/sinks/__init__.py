"""Writers: CSV and text reports, and keyed Parquet tables that merge idempotently."""
