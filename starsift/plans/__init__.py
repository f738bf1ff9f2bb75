"""The logical plans of the two core jobs: cleaning recipes, prepared datasets and reports."""
