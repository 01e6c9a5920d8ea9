"""Data quality audits for deliveries, diagnosis codes and the catalog."""
