"""Models trained on campaign data: segmentation, forecasting, recommendations and risk scoring."""
