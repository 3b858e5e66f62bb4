"""The star schema: four dimension tables, two fact tables, and the jobs that maintain them."""
