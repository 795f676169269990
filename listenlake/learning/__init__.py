"""Models trained on listening history: churn, completion, recommendations and segmentation."""
