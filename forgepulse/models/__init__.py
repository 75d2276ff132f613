"""Activity models: automation detection, segmentation, retention, recommendation and forecasting."""
