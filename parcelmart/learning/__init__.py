"""Prediction, segmentation and forecasting models trained on delivery data."""
