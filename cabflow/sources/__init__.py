"""Readers: raw trip tables, monthly CSV/Parquet files, the seed, the lake, the catalog."""
