"""Models trained on sales data: price prediction, demand forecasting and dealer segmentation."""
