"""Data quality checks and audits that find table issues and measure their impact on reports."""
