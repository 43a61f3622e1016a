"""The daily warehouse: its four layers and the jobs that load, audit, repair and export them."""
