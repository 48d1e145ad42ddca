"""Writers: JDBC tables, the monthly and daily Parquet lakes, catalog tables and views."""
