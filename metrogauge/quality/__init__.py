"""Data quality audits. Each returns its findings as a DataFrame instead of failing the job."""
