"""Reusable DataFrame-to-DataFrame stages shared by the reports."""
