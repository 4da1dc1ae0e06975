"""Salon chain pipelines: export cleaning, missed-booking analysis and inventory reports."""
