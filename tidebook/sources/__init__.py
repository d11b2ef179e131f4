"""Reading raw data with explicit schemas, and publishing tables and exports."""
