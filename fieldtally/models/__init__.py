"""Scoring, segmentation and forecasting models built on payment data."""
