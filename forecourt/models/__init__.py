"""Models trained on dealer history: churn, late payments, segmentation and billing trends."""
