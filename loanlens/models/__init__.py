"""Risk scoring, segmentation, forecasting and provisioning models trained on the portfolio."""
