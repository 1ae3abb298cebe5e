"""Data quality audits and validation for stored series and raw API responses."""
