"""Models trained on the detail layer. Data that scales with users or videos stays in DataFrames."""
