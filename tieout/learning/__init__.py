"""Models for triaging findings: scoring, record linkage and failure segmentation."""
