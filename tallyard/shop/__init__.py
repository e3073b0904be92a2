"""Online shop pipelines: behavior, order and payment events, real-time reports and fraud detection."""
