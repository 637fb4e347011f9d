"""Machine learning models for fee prediction, address segmentation and transaction anomaly detection."""
