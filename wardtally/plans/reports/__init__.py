"""Diagnosis reports, their underlying tables and derived views."""
