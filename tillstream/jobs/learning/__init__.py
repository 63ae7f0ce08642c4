"""Machine learning jobs: classification, recommendations, forecasting and segmentation."""
