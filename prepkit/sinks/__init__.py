"""Writers with explicit save modes: single sorted CSV, Parquet append, JSON staging,
catalog tables and date-partitioned exports."""
