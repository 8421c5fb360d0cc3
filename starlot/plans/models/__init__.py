"""Jobs for statistical estimation and prediction."""
