"""Multi-step jobs, such as building the star schema and running a full refresh from CSV files."""
