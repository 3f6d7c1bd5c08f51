"""The warehouse jobs: typed layer, checks, star schema, segmentation and reports."""
